"""Classify documents with evidence from their text and from the site they come from.

The text classifier learns from labelled documents which words, word beginnings and shapes
of text mark those to reject. Sites and their sections have rates of such documents of their
own. With many documents a rate speaks for itself; with few it is shrunk towards the rate of
the level above: a section's towards its site's, a site's towards that of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.quality_rules import measure
from skiff.llm.store import stored
from skiff.llm.words import LOWER, Texts, chunks, hash_ranges, mix64, split_words, texts_of
from skiff.session import ship_package

#: Labelled documents that the text classifier is fitted on at most.
LABELLED = 5000
#: Bytes of the word beginnings that count as features beside whole words.
PREFIXES = (4, 5, 6)
#: How surely a feature's share of rejects has to differ from the overall one, in nats.
EVIDENCE = 14.0
#: The share of rejects among the texts with a feature from which it is a sign.
SHARE = 0.9
#: Documents that a rate of the level above is worth.
SHRINKAGE = 50.0


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts of a chunk, and the text of each: words, word beginnings, shapes of text."""
    words = split_words(texts)
    starts, ends, owner = words.starts, words.ends, words.text_of()
    parts, owners = [(starts, ends)], [owner]
    for size in PREFIXES:
        longer = ends - starts > size
        parts.append((starts[longer], starts[longer] + size))
        owners.append(owner[longer])
    hashes = hash_ranges(LOWER[texts.data], *(np.concatenate(x) for x in zip(*parts, strict=True)))
    kind = np.repeat(np.arange(len(parts), dtype=np.uint64), [len(x) for x in owners])
    shape = measure(texts)
    n_words, n_letters = np.maximum(shape["n_words"], 1), np.maximum(shape["n_capitals"] + shape["n_small"], 1)
    ratios = [
        shape["n_symbols"] / n_words, shape["n_marks"] / n_words, shape["n_repeat_words"] / n_words, shape["n_capitals"] / n_letters,
        shape["n_dup_lines"] / np.maximum(shape["n_lines"], 1),
    ]
    levels = [mix64((np.minimum(x, 3) * 10).astype(np.uint64) + np.uint64(1000 * (i + 1))) for i, x in enumerate(ratios)]
    return (
        np.concatenate([mix64(hashes + kind), *levels]),
        np.concatenate([*owners, *[np.arange(len(texts))] * len(levels)]),
    )


@dataclass
class TextClassifier:
    """Log odds of rejection: those of the strongest sign in a text, or ``unsigned`` without any."""

    signs: np.ndarray
    log_odds: np.ndarray
    unsigned: float

    def score(self, texts: Texts) -> np.ndarray:
        out = np.full(len(texts), self.unsigned)
        if len(self.signs):
            found, owner = features(texts)
            near = np.zeros(1 << 16, bool)
            near[self.signs & np.uint64(0xFFFF)] = True
            maybe = near[found & np.uint64(0xFFFF)]
            found, owner = found[maybe], owner[maybe]
            at = np.minimum(np.searchsorted(self.signs, found), len(self.signs) - 1)
            same = self.signs[at] == found
            np.maximum.at(out, owner[same], self.log_odds[at[same]])
        return out


def _unlike(found: list[np.ndarray]) -> np.ndarray:
    """Whether each text differs from all earlier ones, told by bands of its smallest feature hashes.

    A word that only copies of one text hold says nothing about other texts, however many
    the copies are.
    """
    seen: set[tuple[int, bytes]] = set()
    out = np.zeros(len(found), bool)
    for i, own in enumerate(found):
        least = np.array([(own * (mix64(np.uint64([k])) | np.uint64(1))).min() for k in range(48)]) if len(own) else np.zeros(0)
        keys = {(k, least[k : k + 6].tobytes()) for k in range(0, len(least), 6)}
        out[i] = not keys & seen
        seen |= keys
    return out


def fit_text_classifier(found: list[np.ndarray], rejected: np.ndarray) -> TextClassifier:
    """Learn from the distinct features of labelled texts and from which of them are to be rejected."""
    n, bad = len(rejected), float(rejected.sum())
    prior = np.log((bad + 0.5) / (n - bad + 0.5))
    if not n or not 0 < bad < n:
        return TextClassifier(np.zeros(0, np.uint64), np.zeros(0), float(prior))
    flat = np.concatenate(found)
    signs, at, count = np.unique(flat, return_inverse=True, return_counts=True)
    in_bad = np.bincount(at, np.repeat(rejected.astype(float), [len(x) for x in found]), len(signs))
    share, rate = in_bad / count, bad / n
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(share * np.log(share / rate)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - rate)))
    kept = (share >= SHARE) & (count * surprise > EVIDENCE)
    signed = np.zeros(n, bool)
    signed[np.repeat(np.arange(n), [len(x) for x in found])[kept[at]]] = True
    rest = ~signed
    unsigned = np.log(((rejected & rest).sum() + 0.5) / ((~rejected & rest).sum() + 0.5))
    log_odds = np.log((in_bad[kept] + 0.5) / (count[kept] - in_bad[kept] + 0.5))
    return TextClassifier(signs[kept], log_odds, float(min(unsigned, prior)))


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in chunks(texts_of(batch.column(1))):
            found, owner = features(texts)
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            distinct = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]
            ends = np.r_[0, np.cumsum(np.bincount(owner[distinct], minlength=len(texts)))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[distinct].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], ["rejected", "features"])


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _judged(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, site_col: str, section_col: str, labelled: int
) -> DataFrame:
    """Columns ``key`` (a hash of id and text), ``id``, ``site_rate``, ``section_rate``, ``reject_probability``."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"),
    )
    sample = stored(labels.where("id is not null and rejected is not null").orderBy(F.xxhash64("id"), "id").limit(labelled), "labels")
    table = (
        texts.join(F.broadcast(sample), "id").select("rejected", "text")
        .mapInArrow(_labelled_features, "rejected boolean, features array<long>").limit(2 * labelled).toArrow()
    )
    found, verdicts = [x.values.to_numpy().view(np.uint64) for x in table.column("features")], table.column("rejected").to_pylist()
    unlike = np.flatnonzero(_unlike(found))
    fitted = fit_text_classifier([found[i] for i in unlike], np.array([verdicts[i] for i in unlike], bool))
    model = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.value.score(t) for _, _, t in chunks(texts_of(batch.column(0)))]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([scores, *batch.columns[1:]], ["log_odds", *batch.schema.names[1:]])

    kind = texts.schema["id"].dataType.simpleString()
    scored = stored(
        texts.select("text", "key", "id", "site", "section")
        .mapInArrow(run, f"log_odds double, key long, id {kind}, site string, section string")
        .withColumn("p", 1 / (1 + F.exp(-F.col("log_odds")))),
        "scores",
    )
    sections = scored.groupBy("site", "section").agg(F.sum("p").alias("bad"), F.count(F.lit(1)).alias("n"))
    sites = sections.groupBy("site").agg(F.sum("bad").alias("site_bad"), F.sum("n").alias("site_n"))
    total = sites.agg(((F.sum("site_bad") + 0.5) / (F.sum("site_n") + 1)).alias("rate"))
    rates = stored(
        sections.join(sites, "site").crossJoin(total)
        .withColumn("site_rate", (F.col("site_bad") + SHRINKAGE * F.col("rate")) / (F.col("site_n") + SHRINKAGE))
        .withColumn("section_rate", (F.col("bad") + SHRINKAGE * F.col("site_rate")) / (F.col("n") + SHRINKAGE))
        .select("site", "section", "rate", "site_rate", "section_rate"),
        "rates",
    )
    odds = F.col("log_odds") + _logit(F.col("section_rate")) - _logit(F.col("rate"))
    return scored.join(rates, ["site", "section"]).select(
        "key", "id", "site_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("reject_probability")
    )


def judge_by_text_and_site(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    section_col: str = "lang", labelled: int = LABELLED,
) -> DataFrame:
    """The probability that each document is to be rejected.

    ``labels`` has ``id`` and ``rejected`` (boolean). The text classifier is fitted on at most
    ``labelled`` of its documents, drawn by a hash of the id; rates of sites and sections come
    from all documents.

    Returns ``id_col``, ``site_rate``, ``section_rate``, ``reject_probability`` and ``kept``
    (that probability is below a half), one row for each input row.

    * Null and empty texts are judged as texts without words.
    * Rows without a site or section count under an empty name.
    * Labels without an id or a verdict are ignored. Without any usable label nothing is known
      against a document, and rates alone decide.
    * Other columns are ignored. An empty table gives an empty table.
    """
    found = _judged(docs, labels, id_col, text_col, site_col, section_col, labelled)
    return found.select(
        F.col("id").alias(id_col), "site_rate", "section_rate", "reject_probability", (F.col("reject_probability") < 0.5).alias("kept")
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    section_col: str = "lang", labelled: int = LABELLED,
) -> DataFrame:
    """``docs`` without the documents that ``judge_by_text_and_site`` rejects; all columns stay."""
    rejected = _judged(docs, labels, id_col, text_col, site_col, section_col, labelled).where("reject_probability >= 0.5").select("key")
    return docs.join(rejected, F.xxhash64(docs[id_col], docs[text_col]) == rejected["key"], "left_anti")


def reject_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored labels as ``id`` and ``rejected``: of low quality, or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select(F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))


def site_quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` are neither toxic nor of low quality, by their text and their source."""
    return judge_by_text_and_site(spark.read.parquet(f"{tables_dir}/documents.parquet"), reject_labels(spark, tables_dir))
