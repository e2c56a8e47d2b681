"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles over a circle of 2**32 places. A second
one, shifted by one place for each coordinate, ranks them; the smallest rank is that
coordinate of the signature. Two permutations thus give any number of coordinates.

Documents with equal shingle sets are one node. Nodes that agree in a whole band of
coordinates share a bucket, and every member of a bucket is compared with its smallest
member on full shingle sets. Where that leaves a bucket in several parts, its members are
compared with the one of them that has most links, the center. Two members that neither is
like the center can still be like each other. Such pairs are found exactly, without listing
all pairs of a bucket: a set that is like another one, but not like the center, differs from
the center in many of the same shingles as that other set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.components import connected_components
from skiff.llm.store import broadcast_if_small, stored, unused_name
from skiff.llm.words import LOWER, chunks, hash_ranges, mix64, split_words, texts_of, windows
from skiff.session import ship_package

#: Coordinates of a signature.
COORDINATES = 192
#: The chance that a pair just at the threshold shares no bucket.
MISSED = 1e-6
#: Members that tell which differences from a center are usual.
JUDGES = 15
#: Words of 64 bits that tell at least how much two sets differ.
PARITY_WORDS = 8
#: Shingle hashes have 52 bits; the 12 above hold a text's number while a chunk is sorted.
HASH_BITS = np.uint64(52)


def band_rows(percent: int, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """The most coordinates a band may have so that pairs at the threshold are still found."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (coordinates // r) <= missed]
    return max(fits, default=1)


def shingle_sets(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts of one chunk, in order within each text, and their number by text."""
    words = split_words(texts)
    hashes, owner, _ = windows(hash_ranges(LOWER[texts.data], words.starts, words.ends), words.first, size)
    keys = np.sort((owner.astype(np.uint64) << HASH_BITS) | (hashes >> np.uint64(64 - int(HASH_BITS))))
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    counts = np.bincount((keys >> HASH_BITS).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << int(HASH_BITS)) - 1), counts


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation of the circle of 2**32 places."""
    places = places * np.uint32(0x9E3779B1)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x85EBCA77)
    return places


def signatures(shingles: np.ndarray, counts: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of coordinates for each set; every set must have a shingle."""
    places = mix64(shingles).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    out = np.empty((coordinates, len(counts)), np.uint32)
    for k in range(coordinates):
        out[k] = np.minimum.reduceat(_rank(places + np.uint32(k)), starts)
    return out


def _describe(size: int, rows: int):
    """Arrow batches of (id, text, key) to (id, key, n_shingles, node, bands)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(texts_of(batch.column(1))):
                shingles, counts = shingle_sets(texts, size)
                full = np.flatnonzero(counts)
                node, bands = np.zeros(len(counts), np.uint64), np.zeros((0, 0), np.uint64)
                if len(full):
                    starts = np.cumsum(counts[full]) - counts[full]
                    sums = np.add.reduceat(mix64(shingles ^ np.uint64(0x5DEECE66D << 20)), starts)
                    node[full] = mix64(sums + counts[full].astype(np.uint64))
                    found = signatures(shingles, counts[full])
                    bands = np.zeros((len(found) // rows, len(full)), np.uint64)
                    for b in range(len(bands)):
                        bands[b] = b
                        for k in range(b * rows, (b + 1) * rows):
                            bands[b] = mix64(bands[b] ^ found[k]) + np.uint64(k)
                lengths = np.where(counts > 0, len(bands), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        batch.column(2).slice(first, end - first),
                        pa.array(counts, pa.int64()),
                        pa.array(node.view(np.int64), mask=counts == 0),
                        pa.ListArray.from_arrays(
                            pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(bands.T.ravel().view(np.int64))
                        ),
                    ],
                    ["id", "key", "n_shingles", "node", "bands"],
                )

    return run


def parities(shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each set, whether the shingles that fall on each of 64 * ``PARITY_WORDS`` bits are odd in number.

    Two sets differ in at least as many shingles as these bits do.
    """
    bits = np.uint64(1) << (shingles & np.uint64(63))
    words = (shingles >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    full, starts = counts > 0, np.cumsum(counts) - counts
    out = np.zeros((len(counts), PARITY_WORDS), np.uint64)
    if len(shingles):
        for i in range(PARITY_WORDS):
            out[full, i] = np.bitwise_xor.reduceat(np.where(words == i, bits, np.uint64(0)), starts[full])
    ends = np.arange(len(counts) + 1) * PARITY_WORDS
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel().view(np.int64)))


def _sets(size: int):
    """Arrow batches of (node, text) to (node, shingles, parity)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(texts_of(batch.column(1))):
                shingles, counts = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(shingles.view(np.int64))),
                        parities(shingles, counts),
                    ],
                    ["node", "shingles", "parity"],
                )

    return run


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of each pair (u, v): sizes, common shingles, and whether they are similar enough."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"), F.col("parity").alias(f"parity_{name}"))

    return (
        pairs.join(side("v"), "v").join(side("u"), "u")
        .withColumn("common", F.array_intersect("set_u", "set_v"))
        .withColumn("size_u", F.size("set_u").cast("long")).withColumn("size_v", F.size("set_v").cast("long"))
        .withColumn("linked", F.expr(f"100 * size(common) >= {percent} * (size_u + size_v - size(common))"))
    )


def _named(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds to each node ``u`` its component's ``label``, which is the node itself where it has no link."""
    return nodes.join(labels.select(F.col("node").alias("u"), "root"), "u", "left").withColumn("label", F.coalesce("root", "u")).drop("root")


def _pairs_with_centers(pairs: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (u, center) for the members of each neighbourhood (u, v) that is still in several parts."""
    members = _named(pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), "v").distinct()), labels)
    degrees = links.select("u").union(links.select(F.col("v").alias("u"))).groupBy("u").agg(F.count(F.lit(1)).alias("links"))
    centers = (
        members.join(degrees, "u", "left").groupBy("v")
        .agg(F.max(F.struct("links", "u")).alias("most"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").select("v", F.col("most.u").alias("center"))
    )
    return members.join(centers, "v").select("u", F.col("center").alias("v")).where("u <> v").distinct()


def _usual_differences(members: DataFrame) -> DataFrame:
    """What most neighbours of each center differ from it in, judged by about ``JUDGES`` of them.

    It only orders differences; any choice of judges gives the same links in the end.
    """
    judges = members.where(F.pmod(F.xxhash64("u"), F.greatest(F.lit(1), F.floor(F.col("n") / JUDGES))) == 0)
    number = judges.groupBy("center").agg(F.count(F.lit(1)).alias("judges"))
    held = judges.select("center", F.explode("differences").alias("shingle")).groupBy("center", "shingle").agg(F.count(F.lit(1)).alias("held"))
    return held.join(number, "center").where("2 * held > judges").groupBy("center").agg(F.collect_list("shingle").alias("usual"))


def _pairs_beside_centers(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of members compared with one center that can be similar and have no common label yet.

    One of them, ``u``, is not like the center. Let d be the number of shingles by which a
    member differs from the center, s the size of its set and x the number of differences
    that both share. Then the sets differ in d_u + d_v - 2x shingles, which may be at most
    k (s_u + s_v), with k = (100 - percent) / (100 + percent). As d_u alone exceeds what the
    center allows, x has to be about half of d_v. In any common order of differences, the
    first shared one thus stands in the first half of those of ``v``.
    """
    named = _named(compared, labels)
    several = (
        named.groupBy("center").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").select(F.col("center").alias("u"), "n")
    )
    apart = _named(several, labels).select(F.col("u").alias("center"), "n", F.col("label").alias("main"))
    members = stored(named.join(apart, "center"), "members")
    allowed = f"{100 - percent} / {100 + percent}"
    leading = stored(
        members.join(_usual_differences(members), "center", "left")
        .withColumn("usual", F.coalesce("usual", F.array().cast("array<long>"))).withColumn("n_differences", F.size("differences"))
        .withColumn("differences", F.concat(F.array_except("differences", "usual"), F.array_intersect("differences", "usual")))
        .withColumn("half", F.expr(f"floor((n_differences + {allowed} * (size_u - size_center)) / 2 + 1e-6)"))
        .withColumn("most", F.expr(f"if(label = main, half, floor((n_differences + {allowed} * (size_u + size_center)) / 2 + 1e-6))"))
        .withColumn("differences", F.expr("slice(differences, 1, cast(most + 1 as int))"))
        .select("center", "main", "u", "label", "size_u", "n_differences", "half", "parity", F.posexplode("differences").alias("at", "shingle")),
        "leading",
    )
    other = leading.where("at <= half").select(
        "center", "shingle", F.col("u").alias("v"), F.col("label").alias("label_v"), F.col("size_u").alias("size_v"),
        F.col("n_differences").alias("n_v"), F.col("at").alias("at_v"), F.col("parity").alias("parity_v"),
    )
    unlike = " + ".join(f"bit_count(parity[{i}] ^ parity_v[{i}])" for i in range(PARITY_WORDS))
    return (
        leading.where("label <> main").join(other, ["center", "shingle"])
        .where("label <> label_v and (label_v = main or u < v)")
        .where(
            f"{2 * (100 + percent)} * least(n_differences - at, n_v - at_v)"
            f" >= {100 + percent} * (n_differences + n_v) - {100 - percent} * (size_u + size_v)"
        )
        .where(f"{100 + percent} * ({unlike}) <= {100 - percent} * (size_u + size_v)")
        .select("u", "v").distinct()
    )


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after ``links`` are added; only links between different ones need work."""
    ends = _named(_named(links, labels).select(F.col("v").alias("u"), F.col("label").alias("v")), labels)
    between = stored(ends.where("label <> v").select(F.col("label").alias("u"), "v").distinct(), "links-between")
    if between.isEmpty():
        return labels
    return connected_components(labels.select(F.col("node").alias("u"), F.col("root").alias("v")).union(between))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """Columns ``key`` (a hash of id and text), ``id``, ``n_shingles``, ``component_id`` of every row."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("key")
    )
    kind = texts.schema["id"].dataType.simpleString()
    described = stored(
        texts.mapInArrow(
            _describe(shingle, band_rows(percent)), f"id {kind}, key long, n_shingles long, node long, bands array<long>"
        ),
        "signatures",
    )
    filled = described.where("node is not null")
    members = filled.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last")
    pairs = stored(
        members.join(pivots.select("band", "v"), "band").where("node <> v")
        .select(F.col("node").alias("u"), "v").distinct(), "pairs",
    )
    compared_nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    # The text of one row stands for a node, however many rows share it.
    holders = filled.groupBy("node").agg(F.min("key").alias("key")).join(compared_nodes, "node", "left_semi")
    sets = stored(
        texts.join(broadcast_if_small(stored(holders, "holders")), "key").select("node", "text")
        .mapInArrow(_sets(shingle), "node long, shingles array<long>, parity array<long>").dropDuplicates(["node"]),
        "shingles",
    )
    links = stored(_compared(pairs, sets, percent).where("linked").select("u", "v"), "links")
    labels = connected_components(links)
    around = stored(
        _compared(_pairs_with_centers(pairs, links, labels), sets, percent).select(
            "u", F.col("v").alias("center"), "linked", "size_u", F.col("size_v").alias("size_center"), F.col("parity_u").alias("parity"),
            F.concat(F.array_except("set_u", "set_v"), F.array_except("set_v", "set_u")).alias("differences"),
        ),
        "compared-centers",
    )
    labels = _joined(labels, around.where("linked").select("u", F.col("center").alias("v")))
    beside = stored(_pairs_beside_centers(around.drop("linked"), labels, percent), "pairs-beside")
    labels = _joined(labels, stored(_compared(beside, sets, percent).where("linked").select("u", "v"), "links-beside"))
    rooted = (
        described.select("id", "key", "n_shingles", "node").join(labels, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    names = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("first_id"))
    return rooted.join(names, "root", "left").select(
        "key", "id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("component_id"),
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs of non-white-space, with A-Z in lower case. A text of fewer than
    ``shingle`` words, but not none, is one shingle.

    Returns one row for each input row: ``id_col``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id that links reach, its own included) and ``kept``
    (whether it is that document).

    * Null, empty and blank texts have an empty set and are linked with nothing.
    * A row without an id is grouped by its text but never names a group. It is kept only if
      no row of its group has an id.
    * Where an id repeats, each row is judged by its own text, so exact repeats are alike.
    * Other columns are ignored, whatever their names. An empty table gives an empty table.
    * Sets are taken as equal if 64-bit hashes of them are.
    """
    return _grouped(docs, id_col, text_col, shingle, percent).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each group that ``near_duplicates`` finds, the one of smallest id.

    All columns stay. Of rows equal in id and text one stays. Texts without words all stay,
    as they are linked with nothing, and so do different texts of a group without any id.
    """
    row = unused_name(docs, "_row_key")
    kept = (
        _grouped(docs, id_col, text_col, shingle, percent)
        .where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("key").alias(row)).distinct()
    )
    return (
        docs.withColumn(row, F.xxhash64(id_col, text_col))
        .join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles, to keep one text of each."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, percent=85)
