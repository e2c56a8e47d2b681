"""Find benchmark passages in training documents by winnowing.

A text's fingerprints are the smallest hash of each run of consecutive five-word grams.
Any ten words that two texts share hold the same run of grams, and so a common
fingerprint. Documents that share a fingerprint with a benchmark item are then read again
and compared with it window by window. Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.store import broadcast_if_small, stored

#: Words of a window: a document word is hit if it stands in a window of an item.
WINDOW = 10
#: Words of a hashed gram. A window holds WINDOW - GRAM + 1 of them.
GRAM = 5
_SEPARATORS = "".join(chr(c) for c in [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of digits, letters a-z and characters beyond ASCII, A-Z in lower case."""
    plain = F.translate(
        F.coalesce(text.cast("string"), F.lit("")),
        string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda w: F.xxhash64(w))


def _grams(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none for a shorter text."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<long>"))


def _fingerprints(grams: str) -> Column:
    """The smallest hash of each run of grams that a window holds."""
    run = WINDOW - GRAM + 1
    least = F.transform(F.sequence(F.lit(1), F.size(grams) - run + 1), lambda i: F.array_min(F.slice(grams, i, run)))
    return F.when(F.size(grams) >= run, F.array_distinct(least)).otherwise(F.array().cast("array<long>"))


def _with_marks(texts: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``marks``: fingerprints, and all runs of the lengths of items shorter than a window."""
    marks = texts.withColumn("grams", _grams("words", GRAM)).withColumn("marks", _fingerprints("grams")).drop("grams")
    for size in short:
        marks = marks.withColumn("marks", F.concat("marks", F.array_distinct(_grams("words", size))))
    return marks


def _windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """One row for each run of each size: the other columns, ``at`` (first word), ``size``, ``hash``."""
    keep = [c for c in texts.columns if c != "words"]
    parts = [
        texts.select(*keep, F.lit(size).alias("size"), F.posexplode(_grams("words", size)).alias("at", "hash")) for size in sizes
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _covered(spans: str) -> Column:
    """The number of words in a union of spans (start, end), given in order of their starts."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(spans, start, add)["n"]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document stand in a ten-word window of a benchmark item.

    An item of fewer than ten words, but not none, is one window. Returns one row for each
    input row: ``id_col``, ``n_words``, ``n_hit``, ``items`` (the ids, as strings in order,
    of the items with a window in the document) and ``contaminated`` (``n_hit > 0``).

    * Null and empty texts have no words, as documents and as items.
    * Rows without an id, and rows that share one, are each judged by their own text.
    * An item without an id has the empty string as its id; items that share an id count once.
    * Other columns are ignored.
    """
    return _overlap(docs, benchmark, id_col, text_col, item_col, item_text_col).drop("_row_key")


def _overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str
) -> DataFrame:
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), word_hashes(F.col(item_text_col)).alias("words")
    ).where(F.size("words") > 0)
    short = sorted(r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().collect())
    item_windows = _windows(items, [WINDOW]) if not short else _windows(items.where(F.size("words") >= WINDOW), [WINDOW]).unionByName(
        _windows(items.where(F.size("words") < WINDOW), short).where("at = 0").join(
            items.where(F.size("words") < WINDOW).select("item", F.size("words").alias("size")).distinct(), ["item", "size"]
        )
    )
    item_windows = stored(item_windows.groupBy("size", "hash").agg(F.collect_set("item").alias("items")), "item-windows")
    item_marks = stored(_with_marks(items, short).select(F.explode("marks").alias("mark")).distinct(), "item-marks")

    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(
        _with_marks(texts.withColumn("words", word_hashes(F.col("text"))), short)
        .select("key", "id", F.size("words").cast("long").alias("n_words"), "marks"),
        "fingerprints",
    )
    suspects = stored(
        marked.select("key", F.explode("marks").alias("mark")).join(item_marks, "mark", "left_semi").select("key").distinct(),
        "suspects",
    )
    suspect_words = (
        texts.join(broadcast_if_small(suspects), "key", "left_semi").dropDuplicates(["key"]).select("key", word_hashes(F.col("text")).alias("words"))
    )
    hits = _windows(suspect_words, [WINDOW, *short]).join(item_windows, ["size", "hash"]).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end")))).alias("spans"),
        F.collect_set("items").alias("items"),
    ).select("key", _covered("spans").cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return marked.select("key", "id", "n_words").join(hits, "key", "left").select(
        F.col("key").alias("_row_key"), F.col("id").alias(id_col), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; all columns stay."""
    found = _overlap(docs, benchmark, id_col, text_col, item_col, item_text_col).where("contaminated").select("_row_key")
    return docs.join(found, F.xxhash64(docs[id_col], docs[text_col]) == found["_row_key"], "left_anti")


def benchmark_overlap_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of the ``benchmark`` items, and of how many."""
    found = benchmark_overlap(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
