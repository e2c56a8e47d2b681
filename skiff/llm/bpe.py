"""Encode and decode texts with a stored byte-pair vocabulary.

A word starts as single characters, and its lowest-ranked adjacent pair is merged until
none is left. A segment tree over the ranks of all adjacent pairs holds the next merge at
its root, the leftmost of the lowest rank, and takes each merge as a few point updates, so
that a word of n characters costs n log n steps, however long it is. The trees of many words
are rows of one array and advance together.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.session import ship_package

_NO_PAIR = 1 << 62
#: Symbols of a word that is merged together with others; longer ones have a tree of their own.
LONGEST = 64
#: Texts encoded together.
TEXTS = 500
#: Encodings of recent words that a worker keeps.
CACHED_WORDS = 800_000
_WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(0x100)]


class WordPairs:
    """A vocabulary file with lower-cased words, byte-level characters and a word-end suffix.

    Raises ``ValueError`` for files that normalise, split or merge in another way.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model, steps = spec["model"], (spec.get("normalizer") or {}).get("normalizers", [])
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (
            model.get("type") != "BPE" or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in splits] != ["Split", "ByteLevel"] or not splits[0]["invert"] or spec.get("decoder")
            or model.get("continuing_subword_prefix") or model.get("unk_token") or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
        ):
            raise ValueError("not a lower-case word BPE vocabulary with byte-level characters")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.tokens = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        # Pair of ids in one number: the rank, shifted to make room for a position, and the merged id.
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left] << 32 | self.ids[right]] = rank << 32, self.ids[left + right]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.characters = _byte_characters()
        self.symbols = [self.ids.get(c, -1) for c in self.characters]
        self.last_symbols = [self.ids.get(c + self.suffix, -1) for c in self.characters]
        keys = np.array(list(self.merges), np.int64)
        self.merged_ids = np.array([new for _, new in self.merges.values()], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.cache: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent ids, the lowest rank first and the leftmost of equals, until no pair is left."""
        n = len(ids)
        if n < 2:
            return ids
        find, width = self.merges.get, 1 << (n - 2).bit_length()
        # Leaf i is the pair of symbol i and its right neighbour: its rank, then its position.
        tree = [_NO_PAIR] * (2 * width)
        for i in range(n - 1):
            found = find(ids[i] << 32 | ids[i + 1])
            if found:
                tree[width + i] = found[0] | i
        for i in range(width - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            gone = after[i]
            ids[i] = find(ids[i] << 32 | ids[gone])[1]
            ids[gone] = -1
            last = after[i] = after[gone]
            changed = []
            if last < n:
                before[last] = i
                found = find(ids[i] << 32 | ids[last])
                changed.append((i, found[0] | i if found else _NO_PAIR))
                changed.append((gone, _NO_PAIR))
            else:
                changed.append((i, _NO_PAIR))
            first = before[i]
            if first >= 0:
                found = find(ids[first] << 32 | ids[i])
                changed.append((first, found[0] | first if found else _NO_PAIR))
            for at, value in changed:
                at += width
                tree[at] = value
                while at > 1:
                    beside = tree[at ^ 1]
                    if beside < value:
                        value = beside
                    at >>= 1
                    if tree[at] == value:
                        break
                    tree[at] = value
        return [x for x in ids if x >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of merges where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], len(self.pair_keys))

    def merge_many(self, words: list[list[int]]) -> list[list[int]]:
        """``merge`` for many words of two to ``LONGEST`` symbols, with a row of the tree array for each."""
        m, n = len(words), max(map(len, words))
        lengths = np.array([len(w) for w in words])
        ids = np.full((m, n + 1), -1, np.int64)
        ids[np.arange(n + 1) < lengths[:, None]] = np.concatenate(words)
        width, none = 1 << (n - 2).bit_length(), len(self.pair_keys) * LONGEST
        tree = np.full((m, 2 * width), none, np.int64)
        ranks = self._ranks(ids[:, : n - 1], ids[:, 1:n])
        tree[:, width : width + n - 1] = np.where(ranks * LONGEST < none, ranks * LONGEST + np.arange(n - 1), none)
        for low in (1 << k for k in range(width.bit_length() - 2, -1, -1)):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        after, before = np.tile(np.arange(1, n + 2), (m, 1)), np.tile(np.arange(-1, n), (m, 1))
        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            rank, i = np.divmod(tree[row, 1], LONGEST)
            gone = after[row, i]
            last = np.minimum(after[row, gone], n)
            ids[row, i], ids[row, gone] = self.merged_ids[rank], -1
            after[row, i], before[row, last] = last, i
            first = before[row, i]
            on_right = self._ranks(ids[row, i], ids[row, last])
            on_left = np.where(first >= 0, self._ranks(ids[row, first], ids[row, i]), len(self.pair_keys))
            # Slot 0 of the tree is unused and takes the updates of pairs that do not exist.
            for at, new in (
                (np.where(gone < width, gone + width, 0), np.full(len(row), none)),
                (np.where(i < width, i + width, 0), np.minimum(on_right * LONGEST + i, none)),
                (np.where(first >= 0, first + width, 0), np.minimum(on_left * LONGEST + first, none)),
            ):
                tree[row, at] = new
                for _ in range(width.bit_length() - 1):
                    at = at >> 1
                    tree[row, at] = np.where(at > 0, np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1]), none)
            row = row[tree[row, 1] < none]
        left = ids >= 0
        return [x.tolist() for x in np.split(ids[left], np.cumsum(left.sum(1))[:-1])]

    def _words_of_run(self, run: str) -> list[str | int]:
        """The words of a run of characters without white space, and the ids of added tokens in it."""
        out: list[str | int] = []
        for part in self.added_pattern.split(run) if self.added_pattern and "<" in run else [run]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                # Beyond ASCII each character is lower-cased alone, so a final sigma is like any other.
                lowered = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                out += [lowered] if lowered.isalpha() else self.words.findall(lowered)
        return out

    def _symbols_of_word(self, word: str) -> list[int]:
        data = word.encode()
        ids = [self.symbols[b] for b in data]
        ids[-1] = self.last_symbols[data[-1]]
        return ids if -1 not in ids else [i for i in ids if i >= 0]

    def encode_all(self, texts: list[str]) -> list[array]:
        """Ids of each text. Runs of characters met for the first time are encoded together."""
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        cache, split = self.cache, [_WHITE_SPACE.split(text) for text in texts]
        new = {run: self._words_of_run(run) for run in {run for runs in split for run in runs if run not in cache}}
        known: dict[str, list[int]] = {}
        by_size: dict[int, list[str]] = {}
        for word in {word for words in new.values() for word in words if isinstance(word, str)}:
            known[word] = ids = self._symbols_of_word(word)
            if len(ids) > LONGEST:
                known[word] = self.merge(ids)
            elif len(ids) > 1:
                by_size.setdefault((len(ids) - 2).bit_length(), []).append(word)
        for words in by_size.values():
            known.update(zip(words, self.merge_many([known[word] for word in words]), strict=True))
        for run, words in new.items():
            cache[run] = array("i", [i for word in words for i in ([word] if isinstance(word, int) else known[word])]).tobytes()
        return [array("i", b"".join([cache[run] for run in runs])) for runs in split]


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: columns ``id_col`` and ``ids``, one row for each input row.

    ``vocabulary`` is the path of a tokenizer file that Spark's driver can read. Its added
    tokens are recognised inside texts. Null and empty texts have no ids. Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = WordPairs(content.value)
        for batch in batches:
            ids, ends = array("i"), [0]
            for first in range(0, batch.num_rows, TEXTS):
                for found in pairs.encode_all([x or "" for x in batch.column(1).slice(first, TEXTS).to_pylist()]):
                    ids += found
                    ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``: the tokens of each row's ids with spaces between.

    The vocabulary has no decoder of its own, so word ends and byte characters stay as they
    are stored. Null ids give null.
    """
    ship_package(tokens.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        names = WordPairs(file.read()).tokens
    named = tokens.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])
    schema = tokens.drop("decoded").schema.add("decoded", "string")
    at = tokens.drop("decoded").columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(named.value, pa.string())
        for batch in batches:
            ids = batch.column(at)
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values), mask=ids.is_null()), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], [*batch.schema.names, "decoded"])

    return tokens.drop("decoded").mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text they decode to."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_of_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of ``documents``, by default with ``default_vocabulary``."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
