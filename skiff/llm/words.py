"""Word hashes and byte classes of whole Arrow text batches, computed with NumPy.

A batch of texts is one UTF-8 buffer. Splitting it into words, hashing every word and
counting characters are array operations over that buffer, so no Python code runs per
word. Separators are ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20_240_817)
#: A random 64-bit value per byte, so that a word's polynomial hash uses all bits.
BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
#: An odd multiplier has an inverse modulo 2**64, which cancels a word's offset in the buffer.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Bytes of text hashed at once; longer documents are still hashed whole, in one piece.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """UTF-8 texts laid end to end; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def chunks(texts: Texts, limit: int = CHUNK_BYTES, most: int = 4096):
    """Runs of at most ``most`` whole texts of about ``limit`` bytes: (first index, end index, Texts)."""
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(texts.bounds, texts.bounds[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), first + most, len(texts))
        low, high = texts.bounds[first], texts.bounds[end]
        yield first, end, Texts(texts.data[low:high], texts.bounds[first : end + 1] - low)
        first = end


@dataclass
class Words:
    """Words of some texts: byte ranges, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] .. first[i + 1] - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of non-separator bytes; a text's end also ends a word."""
    inside = ~separators[texts.data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    if len(before):
        before[0] = False
    edges = texts.bounds[1:-1]
    edges = edges[edges < len(inside)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    if len(after):
        after[-1] = False
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(0, BASE), "down": _powers(0, BASE_INVERSE)}


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    if len(_POWERS["up"]) <= len(data):
        size = max(len(data), CHUNK_BYTES)
        _POWERS["up"], _POWERS["down"] = _powers(size, BASE), _powers(size, BASE_INVERSE)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _POWERS["up"][: len(data)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * _POWERS["down"][starts]
    return mix64(value + (ends - starts).astype(np.uint64))


def _multipliers(n: int) -> np.ndarray:
    return mix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``size`` consecutive word hashes of a text: (hash, text index, first word).

    A text of fewer words, but not none, is one window of all its words.
    """
    factors, counts = _multipliers(size), np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(owner)) + (first[:-1] - (np.cumsum(n) - n))[owner]
    sums = np.zeros(len(values), np.uint64)
    for j in range(min(size, len(values))):
        sums[: len(values) - j] += values[j:] * factors[j]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        low, high = first[text], first[text + 1]
        sums[low] = np.sum(values[low:high] * factors[: high - low], dtype=np.uint64) + np.uint64(high - low)
    return mix64(sums[at]), owner, at
