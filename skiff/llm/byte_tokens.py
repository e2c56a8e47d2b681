"""Encode and decode texts with a byte-level vocabulary of ranked tokens.

A text is cut into pieces, and a piece is encoded from its start: each prefix of its bytes has
exactly one token that can be the last of its encoding, the one that pair merging would leave
beside the last token of what comes before it. That token is stored for every prefix. More
bytes at the end then cost only their own steps, and after a change in the middle the prefixes
before it stay and those behind it follow as soon as they agree again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.session import ship_package

#: How a text is cut into pieces: endings after an apostrophe, words, numbers, signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space inside a line always starts a piece, whatever stands further away.
_SURE_START = regex.compile(r"(?<=\S) (?=\S)")
#: Characters that are cut into pieces at once, and recent pieces and token pairs that a worker keeps.
STRETCH, CACHED_PIECES, CACHED_PAIRS = 1 << 20, 1_000_000, 2_000_000
_NEVER = 1 << 62


class ByteTokens:
    """A vocabulary of byte strings with ranks, in lines of a base64 string and a number."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.spelled = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # Every ending of a token, with the token it is or -1.
        self.endings = {token[i:]: -1 for token in self.ranks for i in range(1, len(token))} | self.ranks
        self._spines: dict[int, tuple[list, list]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces = _Pieces(self)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging its bytes does not lead to it."""
        parts = [bytes([b]) for b in self.spelled[token]]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank == _NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        left, right = self.ranks[parts[0]], self.ranks[parts[1]]
        if len(self.spelled[token]) > 2 and max(left, right) > token:
            raise ValueError("tokens must have higher ranks than the tokens they are merged from")
        return left, right

    def _spine(self, token: int) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of ``token`` while its bytes are merged.

        Each entry is a byte string, the rank of the merge that makes it and that of the one
        that ends it.
        """
        if token not in self._spines:
            edges: tuple[list, list] | None = ([], [])
            for side in (0, 1):
                part, until = token, _NEVER
                while edges is not None:
                    single = len(self.spelled[part]) == 1
                    edges[side].append((self.spelled[part], -1 if single else part, until))
                    if single:
                        break
                    halves = self._halves(part)
                    if halves is None:
                        edges = None
                    else:
                        part, until = halves[side], part
            self._spines[token] = edges
        return self._spines[token]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens again.

        It does unless some merge across their border comes before the merges that take its
        parts away. Of equal ranks the left one comes first.
        """
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = not any(
                self.ranks.get(a + b, _NEVER) < a_ends and self.ranks[a + b] <= b_ends and b_starts < a_ends and a_starts <= b_ends
                for a, a_starts, a_ends in self._spine(left)[1] for b, b_starts, b_ends in self._spine(right)[0]
            )
        return known

    def last_tokens(self, data: bytes, last: list[int]) -> list[int]:
        """Extend ``last``, the last token of each prefix of ``data``, to all prefixes.

        It starts as ``[-1]``, for the empty prefix, or as the result for an earlier and shorter
        ``data``.
        """
        endings, pairs = self.endings, self._pairs
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = endings.get(data[start:end])
                if token is None:
                    raise ValueError("the vocabulary lacks a byte")
                if token >= 0:
                    before = last[start]
                    fits = pairs.get((before, token))
                    if fits is None:
                        fits = self._spine(token) is not None and (before < 0 or self.fit(before, token))
                    if fits:
                        last.append(token)
                        break
        return last

    def changed(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> list[int]:
        """The last tokens once ``data[start:end]`` is replaced with ``new``.

        Prefixes that end before the change keep theirs. Behind it, where as many prefixes in a
        row as a token may have bytes agree with the old ones, all others do as well.
        """
        whole, shift = data[:start] + new + data[end:], len(new) - (end - start)
        found, agreed = last[: start + 1], 0
        while len(found) <= len(whole):
            self.last_tokens(whole[: len(found)], found)
            at = len(found) - 1 - shift
            agreed = agreed + 1 if at > end and found[-1] == last[at] else 0
            if agreed >= self.longest:
                return found + last[at + 1 :]
        return found

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in ``last``."""
        out, at = [], len(last) - 1
        while at:
            out.append(last[at])
            at -= len(self.spelled[last[at]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers. Special tokens in it are plain text."""
        if len(self._pieces) >= CACHED_PIECES:
            self._pieces.clear()
        out, at = [], 0
        while at < len(text):
            cut = _SURE_START.search(text, at + STRETCH) if len(text) > at + STRETCH else None
            end = cut.start() if cut else len(text)
            out += map(self._pieces.__getitem__, PIECES.findall(text[at:end] if at or cut else text))
            at = end
        return b"".join(out)

    def encode_edited(self, old: str, ids: np.ndarray, text: str) -> bytes:
        """Ids of ``text``, taken from those of ``old`` outside the stretch where the two differ."""
        most = min(len(old), len(text))
        same = _common(old, text, most)
        start = next((m.start() for m in _SURE_START.finditer(old[:same][::-1])), None)
        start = 0 if start is None else same - 1 - start
        tail = _common(old[::-1], text[::-1], most - same)
        cut = _SURE_START.search(old, len(old) - tail + 1) if tail > 2 else None
        end = cut.start() if cut else len(old)
        ends = np.cumsum(np.array([len(self.spelled[i]) for i in ids.tolist()], np.int64))
        kept = int(np.searchsorted(ends, len(old[:start].encode()), side="right")) if start else 0
        rest = int(np.searchsorted(ends, len(old[:end].encode()), side="right"))
        middle = self.encode(text[start : end + len(text) - len(old)])
        return ids[:kept].astype(np.int32).tobytes() + middle + ids[rest:].astype(np.int32).tobytes()


def _common(a: str, b: str, most: int) -> int:
    """How many characters two texts share from their start, at most ``most``."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class _Pieces(dict):
    """Encoded pieces; a new one is encoded when it is first looked up."""

    def __init__(self, vocabulary: ByteTokens):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data, own = piece.encode(), self.vocabulary
        ids = [own.ranks[data]] if data in own.ranks else own.tokens(own.last_tokens(data, [-1]))
        found = self[piece] = np.array(ids, np.int32).tobytes()
        return found


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.r_[0, np.cumsum([len(x) // 4 for x in encoded])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: columns ``id_col`` and ``ids``, one row for each input row.

    ``ranks`` is the path of a rank file that Spark's driver can read. Null and empty texts
    have no ids. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(_read(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteTokens(content.value)
        for batch in batches:
            ids = _id_lists([vocabulary.encode(x or "") for x in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def encode_edits(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", old_col: str = "old_text", ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Token ids of edited texts, from the ids of the texts before: columns ``id_col`` and ``ids``.

    Only the words around a change are encoded again. The ids equal those of ``encode``. Where
    the old text or its ids are null the whole text is encoded.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(_read(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteTokens(content.value)
        for batch in batches:
            old, ids, new = (batch.column(i) for i in (1, 2, 3))
            found = [
                vocabulary.encode_edited(a, known.values.to_numpy(), b or "") if a is not None and known.is_valid else vocabulary.encode(b or "")
                for a, known, b in zip(old.to_pylist(), ids, new.to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(found)], ["id", "ids"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.col(old_col).cast("string").alias("old"), F.col(ids_col).cast("array<int>").alias("known"),
        F.col(text_col).cast("string").alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ids stand for; null ids give null.

    A column named ``decoded`` is replaced. Ids outside the vocabulary stop the job.
    """
    ship_package(tokens.sparkSession)
    content = tokens.sparkSession.sparkContext.broadcast(_read(ranks))
    source = tokens.drop("decoded")
    at, schema = source.columns.index(ids_col), tokens.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.value.splitlines())}
        spelled = pa.array([ranked.get(i) for i in range(max(ranked) + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column(at)
            taken = spelled.take(ids.values)
            if taken.null_count:
                raise ValueError("an id is not in the vocabulary")
            ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
            data = memoryview(taken.buffers()[2]) if len(taken) else b""
            bounds = ends[ids.offsets.to_numpy()].tolist()
            texts = [bytes(data[a:b]) if valid else None for a, b, valid in zip(bounds, bounds[1:], ids.is_valid().to_pylist(), strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return source.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the bytes they decode to."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
            found = [hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
            decoded = [hashlib.sha256(x).hexdigest() for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(found), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    decoded = decode(encode(docs, ranks), ranks)
    kind = decoded.schema["doc_id"].dataType.simpleString()
    return decoded.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_tokens_of_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of ``documents``, by default with ``default_ranks``."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks or default_ranks())


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
