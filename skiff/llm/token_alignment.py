"""Align the tokens that two vocabularies make of the same texts.

Both encodings end tokens at bytes of one text, so aligning them is merging two sorted lists of
ends. Diagonals across the merge, each found by a binary search, cut it into pieces of equal
work, however long a text is and however its tokens are spread. A piece gives the tokens that
overlap in it and the bytes where both vocabularies end a token; groups that go on in the next
piece are put together from these.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.byte_tokens import ByteTokens, default_ranks
from skiff.llm.store import BROADCAST_BYTES, ROW_BYTES, stored
from skiff.llm.words import chunks, texts_of
from skiff.session import ship_package

#: Token ends merged in one piece, and text aligned at once.
PIECE, CHUNK_BYTES = 1 << 16, 4 << 20


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> np.ndarray:
    """Cut the merge of two sorted lists into pieces of ``size`` items: rows of (items of ``a``, of ``b``) before each cut.

    Of equal items that of ``a`` comes first.
    """
    cuts = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, cuts - len(b)), np.minimum(cuts, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        first = np.zeros(len(cuts), bool)
        first[open_] = a[middle[open_]] <= b[cuts[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return np.c_[low, cuts - low]


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping tokens and groups of two encodings of the same bytes, given by where their tokens end.

    Returns rows of (token of ``a``, token of ``b``), and rows of how many tokens of each come
    before the end of a group, the smallest stretch at whose ends both encodings end a token.
    """
    links, groups = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    cuts = merge_pieces(a, b, size)
    for (i, j), (next_i, next_j) in zip(cuts[:-1], cuts[1:], strict=True):
        own, other = np.arange(i, next_i), np.arange(j, next_j)
        links.append(np.c_[own, j + np.searchsorted(b[j:next_j], a[i:next_i], "left")])
        before = i + np.searchsorted(a[i:next_i], b[j:next_j], "right")
        # Where a token of each ends, the one of a has closed the overlap, in the piece before if need be.
        both = (before > 0) & (a[before - 1] == b[j:next_j]) if len(a) else np.zeros(len(other), bool)
        links.append(np.c_[before[~both], other[~both]])
        groups.append(np.c_[before[both], other[both] + 1])
    return np.concatenate(links), np.concatenate(groups)


class Vocabularies:
    """The two tokenizers, A of ranked bytes and B of pieces with a space before each text."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece

        self.a, self.b = ByteTokens(ranks), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.n_a, self.n_b = max(self.a.spelled) + 1, self.b.vocab_size()
        a = [self.a.spelled.get(i, b"") for i in range(self.n_a)]
        b = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.n_b)
        ]
        self.spelled = [pa.array(x, pa.large_binary()) for x in (a, b)]
        self.lengths = [np.array([len(t) for t in x]) for x in (a, b)]
        # Ids with what follows them in a written group: A's next, B's first, B's next, the next group, the end.
        self.written = pa.array([f"{i}{end}" for n, ends in ((self.n_a, ",|"), (self.n_b, (",", ";", ""))) for end in ends for i in range(n)], pa.large_string())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, the ids of all texts in a row and the number of ids of each text."""
        a = [self.a.encode(f" {x}") if x else b"" for x in texts]
        b = self.b.encode(texts, num_threads=1)
        return [
            (np.frombuffer(b"".join(a), np.int32).astype(np.int64), np.array([len(x) // 4 for x in a], np.int64)),
            (np.array([i for x in b for i in x], np.int64), np.array([len(x) for x in b], np.int64)),
        ]


def _sizes(ranks: bytes, pieces: bytes) -> tuple[int, int]:
    """One more than the largest id of each vocabulary."""
    import sentencepiece

    return max(int(line.split()[1]) for line in ranks.splitlines()) + 1, sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()


def _aligned(texts: list[str], own: Vocabularies) -> list[pa.Array]:
    """Columns for each text: token, group and link counts, the digest of its groups, its pairs of linked ids with their counts."""
    encoded = own.encode(texts)
    expected = [f" {x}".encode() if x else b"" for x in texts]
    same = np.array([bool(x) for x in texts], bool)
    for (ids, counts), spelled, lengths in zip(encoded, own.spelled, own.lengths, strict=True):
        taken = spelled.take(pa.array(ids))
        data = bytes(taken.buffers()[2] or b"") if len(ids) else b""
        bounds = np.r_[0, np.cumsum(lengths[ids])][np.r_[0, np.cumsum(counts)]].tolist()
        same &= np.array([data[p:q] == x for p, q, x in zip(bounds, bounds[1:], expected, strict=False)], bool)
    (a, n_a), (b, n_b) = ((ids[np.repeat(same, counts)], np.where(same, counts, 0)) for ids, counts in encoded)
    links, groups = overlaps(np.cumsum(own.lengths[0][a]), np.cumsum(own.lengths[1][b]))
    owner_a = np.repeat(np.arange(len(texts)), n_a)
    owner = owner_a[links[:, 0]]

    # Each group is written as its tokens of A, then those of B.
    group_a, group_b = (np.searchsorted(groups[:, k], np.arange(len(x)), "right") for k, x in enumerate((a, b)))
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), np.int64)
    last_a[groups[:, 0] - 1], last_b[groups[:, 1] - 1] = True, 1
    last_b[np.cumsum(n_b)[n_b > 0] - 1] = 2
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.r_[0, groups[:, 1]][group_a]] = a + last_a * own.n_a
    order[np.arange(len(b)) + groups[:, 0][group_b]] = b + last_b * own.n_b + 2 * own.n_a
    written = own.written.take(pa.array(order))
    ends = np.frombuffer(written.buffers()[1], np.int64)[: len(order) + 1] if len(order) else np.zeros(1, np.int64)
    data = memoryview(written.buffers()[2]) if len(order) else b""
    bounds = ends[np.r_[0, np.cumsum(n_a + n_b)]].tolist()
    digests = [hashlib.sha256(data[p:q]).hexdigest() if p < q else "" for p, q in zip(bounds, bounds[1:], strict=False)]

    pairs = own.n_a * own.n_b
    found, times = np.unique(owner * pairs + a[links[:, 0]] * own.n_b + b[links[:, 1]], return_counts=True)
    ends = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * pairs).astype(np.int32))
    kind = np.int32 if pairs < 1 << 31 else np.int64
    n_groups = np.bincount(owner_a[groups[:, 0] - 1], minlength=len(texts))
    return [
        *map(pa.array, (n_a, n_b, n_groups.astype(np.int64), np.bincount(owner, minlength=len(texts)).astype(np.int64))), pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(ends, pa.array((found % pairs).astype(kind))), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
    ]


def _most_frequent(counts: DataFrame, limit: int) -> int:
    """The least count, a power of two, that at most ``limit`` rows of ``counts`` reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("bits")).count().collect())
    bits = max(sizes, default=0) + 1
    while bits and sum(n for k, n in sizes.items() if k >= bits - 1) <= limit:
        bits -= 1
    return 1 << bits if bits else 0


def align_tokens(
    docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text", broadcast_rows: int = BROADCAST_BYTES // ROW_BYTES
) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how usual their overlaps are.

    ``ranks`` is a rank file of byte tokens (A), ``pieces`` a piece model that puts a space
    before each text (B); Spark's driver reads both. A reads that space as well. A link is a token
    of A and one of B that share bytes; its count is the number of documents that have its two
    ids linked. Returns ``id_col``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links of the highest count that their id of A has anywhere), ``count_sum`` (over
    all links) and ``groups_sha256``, of the groups written as ``a1,a2|b1;a3|b2,b3``.

    * Null and empty texts, and those that some encoding does not keep byte for byte, have no
      tokens: all numbers are 0 and the digest is empty.
    * Every row is a document, also those that repeat an id or have none.
    * Other columns are ignored. An empty table gives an empty table.

    The ``broadcast_rows`` most frequent pairs of ids are sent to all tasks; links of other
    pairs meet their counts in a shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks, "rb") as first, open(pieces, "rb") as second:
        files = spark.sparkContext.broadcast((first.read(), second.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabularies(*files.value)
        for batch in batches:
            for first, end, _ in chunks(texts_of(batch.column(1)), CHUNK_BYTES, batch.num_rows):
                part = batch.slice(first, end - first)
                columns = _aligned([x or "" for x in part.column(1).to_pylist()], own)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *names])

    n_a, n_b = _sizes(*files.value)
    wide = n_a * n_b >= 1 << 31
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = [texts.schema["id"].dataType.simpleString(), *["long"] * 4, "string", f"array<{'long' if wide else 'int'}>", "array<int>"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(["id", *names], kinds, strict=True))
    aligned = stored(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = stored(
        aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).withColumn("a", F.expr(f"pair div {n_b}")),
        "pair-counts",
    )
    # One row for each id of A, so its size has a bound.
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    judged = stored(counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pairs")
    links = aligned.select("row", F.expr("inline(arrays_zip(pairs, times))")).withColumnRenamed("pairs", "pair")
    usual = _most_frequent(counts, broadcast_rows)
    frequent = F.broadcast(judged.where(F.col("n") >= usual))
    found = links.join(frequent, "pair")
    if usual:
        found = found.unionByName(links.join(frequent, "pair", "left_anti").join(judged.where(F.col("n") < usual), "pair"))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def alignment_of_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte vocabulary and of a piece vocabulary overlap in ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_tokens(docs, ranks or default_ranks(), pieces or default_pieces())


def default_pieces() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
