"""Mine the phrases of each language whose words belong together.

Every prefix of a phrase keys a stripe, an associative counter of the words that follow it.
Tasks count the stripes of their own texts, and equal stripes are merged word by word where
they meet. The merged stripes hold all that a score needs: how often a phrase occurs (an
entry), how often its parts do (entries of shorter prefixes), and the most frequent longer
phrase around it.

A phrase is no more frequent than its parts, so stripes grow by one word at a time, and only
phrases whose parts are frequent are counted. Which ones are is told by a bitmap of fixed size:
equal bits of other phrases let more be counted and never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skiff.llm.store import stored
from skiff.llm.words import LOWER, Texts, chunks, hash_ranges, mix64, split_words, texts_of
from skiff.session import ship_package

#: Text whose stripes are merged before they leave a task.
CHUNK_BYTES = 8 << 20
#: Parts of a prefix's stripe, so that words after a very common one are merged by several tasks.
PARTS = 16
#: Bits of the filter of frequent phrases (8 MiB), in rows of the size that Spark's bitmap functions use.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _PIECE_ENDS.copy()
_SEPARATORS[[0x20, 0x09]] = True
_SPACE = np.zeros(256, bool)
_SPACE[0x20] = True


def _phrase_bits(words: list[np.ndarray]) -> np.ndarray:
    """The place in the filter of phrases given by the hashes of their first, second, ... words."""
    factors = mix64(np.arange(1, len(words) + 1, dtype=np.uint64)) | np.uint64(1)
    total = reduce(np.add, (w * f for w, f in zip(words, factors, strict=True)))
    return (mix64(total) % np.uint64(FILTER_BITS)).astype(np.int64)


def _stripes_of(texts: Texts, langs: np.ndarray, names: pa.Array, size: int, parts: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Stripes of some texts: the words after each prefix of ``size - 1`` words, with their counts."""
    data = LOWER[texts.data]
    words = split_words(Texts(data, texts.bounds), _SEPARATORS)
    offsets = np.r_[0, np.cumsum(words.ends - words.starts)]
    # Words are all bytes that are no separators, so leaving those out spells them in a row.
    letters = pa.py_buffer(data[~_SEPARATORS[data]])
    spelled = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), letters).dictionary_encode()
    ids, vocabulary = spelled.indices.to_numpy().astype(np.int64), spelled.dictionary
    spelling = texts_of(vocabulary)
    hashes = hash_ranges(spelling.data, spelling.bounds[:-1], spelling.bounds[1:])
    owner, piece = words.text_of(), np.searchsorted(np.flatnonzero(_PIECE_ENDS[data]), words.starts)
    n = max(len(ids) - size + 1, 0)
    whole = (owner[:n] == owner[size - 1 :]) & (piece[:n] == piece[size - 1 :])
    if frequent is not None:
        own = hashes[ids]
        part = _phrase_bits([own[k : len(own) - size + 2 + k] for k in range(size - 1)]) if n else np.zeros(1, np.int64)
        known = (frequent[part >> 3] >> (part & 7).astype(np.uint8) & 1).astype(bool)
        whole &= known[:n] & known[1 : n + 1]
    at = np.flatnonzero(whole)
    # Prefixes are numbered anew with each word, so that the numbers stay small.
    prefix, first = langs[owner[at]], np.arange(len(at))
    for k in range(size - 1):
        _, first, prefix = np.unique(prefix * len(vocabulary) + ids[at + k], return_index=True, return_inverse=True)
    last = ids[at + size - 1]
    if size == 1:
        kinds, first = np.unique(prefix, return_index=True)
        prefix = np.searchsorted(kinds, prefix)
    part = (hashes % np.uint64(parts)).astype(np.int64)
    codes, counts = np.unique((prefix * parts + part[last]) * max(len(vocabulary), 1) + last, return_counts=True)
    stripe, last = np.divmod(codes, max(len(vocabulary), 1))
    starts = np.flatnonzero(np.r_[True, stripe[1:] != stripe[:-1]]) if len(stripe) else np.zeros(0, int)
    prefix, part = np.divmod(stripe[starts], parts)
    origin = at[first[prefix]]
    prefixes = [vocabulary.take(pa.array(ids[origin + k])) for k in range(size - 1)]
    entries = pa.StructArray.from_arrays([vocabulary.take(pa.array(last)).cast(pa.string()), pa.array(counts.astype(np.int64))], ["word", "n"])
    return pa.RecordBatch.from_arrays(
        [
            names.take(pa.array(langs[owner[origin]])), pa.array(part.astype(np.int32)),
            pc.binary_join_element_wise(*prefixes, pa.scalar(" ", pa.large_string())).cast(pa.string()) if prefixes else pa.array([""] * len(starts), pa.string()),
            pa.ListArray.from_arrays(pa.array(np.r_[starts, len(last)].astype(np.int32)), entries),
        ],
        ["lang", "part", "prefix", "stripe"],
    )


def _filter_of(phrases: DataFrame, size: int) -> np.ndarray:
    """The bitmap of ``phrases``, each of ``size`` words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            words = split_words(texts, _SPACE)
            hashes = hash_ranges(texts.data, words.starts, words.ends).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_bits(list(hashes.T)))], ["place"])

    rows = (
        phrases.select("phrase").mapInArrow(places, "place long")
        .groupBy(F.expr(f"place div {ROW_BITS}").alias("row")).agg(F.bitmap_construct_agg(F.expr(f"place % {ROW_BITS}")).alias("bits"))
    )
    bits = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _merged_stripes(texts: DataFrame, size: int, frequent: DataFrame | None) -> DataFrame:
    """How often each phrase of ``size`` words occurs: ``lang``, ``prefix``, ``word``, ``n``.

    With ``frequent``, the phrases of one word less, other phrases may be left out.
    """
    spark = texts.sparkSession
    bits = None if frequent is None else spark.sparkContext.broadcast(_filter_of(frequent, size - 1))
    parts = PARTS if size > 1 else int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for first, end, part in chunks(texts_of(batch.column(1)), CHUNK_BYTES, batch.num_rows):
                own = langs.indices.to_numpy()[first:end].astype(np.int64)
                found = _stripes_of(part, own, langs.dictionary, size, parts, None if bits is None else bits.value)
                yield from (found.slice(k, 50_000) for k in range(0, found.num_rows, 50_000))

    stripes = texts.mapInArrow(run, "lang string, part int, prefix string, stripe array<struct<word: string, n: long>>")
    return (
        stripes.repartition("lang", "prefix", "part").selectExpr("lang", "prefix", "part", "inline(stripe)")
        .groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n")).drop("part")
    )


def _sub_phrases(words: str, shortest: int, longest: str) -> str:
    """SQL for all runs of ``shortest`` to ``longest`` words of an array of words."""
    return (
        f"flatten(transform(sequence({shortest}, {longest}), m -> "
        f"transform(sequence(1, size({words}) - m + 1), i -> array_join(slice({words}, i, m), ' '))))"
    )


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
    max_words: int = 3, min_count: int = 10, top: int = 2000, subsumed_percent: int = 50,
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words in each language, by how much their words attract each other.

    Texts have A-Z in lower case and are cut into pieces at line breaks and ``.,;:!?``; words
    are what white space separates. With ``a`` the occurrences of a phrase, and ``l`` and ``r``
    those of its two parts at some cut, the score is ``1000000 * a * a / (l * r)`` rounded down,
    at the cut where it is lowest, the first of equals. Phrases of fewer than ``min_count``
    occurrences are left out. So are those inside a longer phrase that is at least
    ``subsumed_percent`` % as frequent.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Equal scores are ordered by ``a``, the larger first, then by phrase.

    * A null language is ``und``; null and empty texts have no words.
    * Repeated rows count as often as they occur. Other columns are ignored.
    * An empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    words = stored(_merged_stripes(texts, 1, None), "words")
    levels = [words.where(F.col("n") >= min_count).select("lang", F.col("word").alias("phrase"), "n")]
    for size in range(2, max_words + 1):
        found = _merged_stripes(texts, size, levels[-1]).where(F.col("n") >= min_count)
        levels.append(stored(found.select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "n"), "phrases"))
    frequent = reduce(DataFrame.unionByName, levels)
    candidates = reduce(DataFrame.unionByName, levels[1:]).withColumn("words", F.split("phrase", " "))

    longer = candidates.where(F.size("words") > 2).select("lang", "n", F.explode(F.expr(_sub_phrases("words", 2, "size(words) - 1"))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    cuts = candidates.select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"), "words"
    ).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"),
    )
    parts = [frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = (
        cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .join(around, ["lang", "phrase"], "left").where("around is null or 100 * around < {} * a".format(subsumed_percent))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # The best of each part of a language are found first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of ``documents``."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
