"""Judge text quality by weak supervision.

Each rule looks at one property of a text and votes for good, votes for bad or abstains.
No labels are needed: expectation-maximisation over all documents estimates how often each
rule is right, and a document is kept if it is probably good given all votes. One odd
property does not reject a text that the other rules find good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.store import stored
from skiff.llm.words import Texts, WHITE_SPACE, chunks, hash_ranges, split_words, texts_of, windows
from skiff.session import ship_package

REPEAT_WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_SMALL = np.isin(np.arange(256), range(97, 123))
#: Digits, letters, and all characters beyond ASCII.
_ALPHANUMERIC = _CAPITALS | _SMALL | np.isin(np.arange(256), range(48, 58)) | (np.arange(256) >= 0xC0)
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80
FEATURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_small",
    "n_alphanumeric",
)

#: Each rule: a measure, and when it votes for good and for bad. Without a measure it abstains.
RULES = {
    "length": ("n_words", "value >= 30", "value < 10"),
    "word_length": ("try_divide(word_chars, n_words)", "value between 3 and 9", "value < 2 or value > 14"),
    "symbols": ("try_divide(n_symbols, n_words)", "value < 0.05", "value > 0.3"),
    "letters": ("try_divide(n_alphanumeric, word_chars)", "value >= 0.93", "value < 0.88"),
    "exclamations": ("try_divide(n_marks, n_words)", "value < 0.1", "value > 0.5"),
    "capitals": ("try_divide(n_capitals, n_capitals + n_small)", "value < 0.15", "value > 0.5"),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", "value < 0.05", "value > 0.2"),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", "value < 0.1", "value > 0.3"),
}

#: The share of good texts that a rule objects to at most.
MOST_ALARMS = 0.02


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of set flags in each text."""
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def _distinct(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind in its text; values stand in text order."""
    order = np.lexsort((values, owner))
    first = np.ones(len(order), bool)
    first[1:] = (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    out = np.empty(len(order), bool)
    out[order] = first
    return out


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The features of each text."""
    data, bounds, n = texts.data, texts.bounds, len(texts)
    words = split_words(texts)
    new_line = np.zeros(256, bool)
    new_line[10] = True
    lines = split_words(texts, new_line)
    # A line counts if it has a word, that is, a byte other than white space.
    inked = np.r_[0, np.cumsum(~WHITE_SPACE[data])]
    with_word = inked[lines.ends] > inked[lines.starts]
    line_owner = lines.text_of()[with_word]
    line_hashes = hash_ranges(data, lines.starts, lines.ends)[with_word]
    n_lines = np.bincount(line_owner, minlength=n)
    n_distinct = np.bincount(line_owner[_distinct(line_hashes, line_owner)], minlength=n)

    hashes, owner, at = windows(hash_ranges(data, words.starts, words.ends), words.first, REPEAT_WINDOW)
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    cover = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + REPEAT_WINDOW, -1)
    in_repeat = np.cumsum(cover)[: len(words.starts)] > 0
    return {
        "n_words": words.counts(),
        "word_chars": _totals(_NEW_CHARACTER[data] & ~WHITE_SPACE[data], bounds),
        "n_symbols": _totals(_SYMBOLS[data], bounds),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": _totals(in_repeat, words.first),
        "n_lines": n_lines,
        "n_marks": _totals(_MARKS[data], bounds),
        "n_capitals": _totals(_CAPITALS[data], bounds),
        "n_small": _totals(_SMALL[data], bounds),
        "n_alphanumeric": _totals(_ALPHANUMERIC[data], bounds),
    }


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts named in ``FEATURES`` for each row; all are 0 for null and empty texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(texts_of(batch.column(1))):
                found = measure(texts)
                columns = [pa.array(found[name], pa.int64()) for name in FEATURES]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *columns], ["id", *FEATURES])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{name} long" for name in FEATURES)
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def fit_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a text with each pattern of votes is good.

    ``votes`` has a row for each pattern and a column for each rule: 1 for good, -1 for bad,
    0 for abstained; ``counts`` says how many texts have the pattern. Texts are bad in
    different ways, so a bad text is one that some rule objects to, rightly; a good one may
    have objections too, as false alarms. Given the quality, votes are taken as independent.
    Expectation-maximisation estimates each rule's rates of right objections and false alarms,
    starting from the view that texts with an objection are mostly bad. Votes alone cannot
    tell a rule that is often wrong from a common flaw, so false alarms have an upper bound.
    """
    voted, against = (votes != 0).astype(float), (votes < 0).astype(float)
    objected = against.any(1)
    good = np.where(objected, 0.25, 1.0)
    for _ in range(rounds):
        share = (counts @ good + 1) / (counts.sum() + 2)
        # Two counts for each rule keep its rates away from 0 and 1.
        alarms = np.minimum(MOST_ALARMS, ((counts * good) @ against + 0.02) / ((counts * good) @ voted + 2))
        rights = ((counts * (1 - good)) @ against + 0.5) / ((counts * (1 - good)) @ voted + 2)
        fine = np.log(share) + against @ np.log(alarms) + (voted - against) @ np.log(1 - alarms)
        some = 1 - np.exp(voted @ np.log(1 - rights))
        flawed = np.log(1 - share) + against @ np.log(rights) + (voted - against) @ np.log(1 - rights) - np.log(np.maximum(some, 1e-12))
        new = np.where(objected, 1 / (1 + np.exp(np.clip(flawed - fine, -50, 50))), 1.0)
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Features, votes and the probability of good quality of every text.

    Returns ``id_col``, the ``FEATURES``, ``base_failed`` (fewer than ten words, or over a fifth
    of them in repeated runs), ``good_probability`` and ``kept`` (not ``base_failed``, and
    probably good). One row for each input row; a null or empty text fails. Other columns
    are ignored. An empty table gives an empty table.
    """
    votes = [
        F.expr(f"case when {good} then 1 when {bad} then -1 else 0 end".replace("value", measure))
        for measure, good, bad in RULES.values()
    ]
    features = stored(text_features(docs, id_col, text_col).withColumn("votes", F.array(*votes)), "features")
    # Three votes to the power of the rules bound the number of patterns.
    patterns = features.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    good = fit_rules(np.array([p["votes"] for p in patterns]).reshape(-1, len(RULES)), np.array([p["n"] for p in patterns], float))
    judged = docs.sparkSession.createDataFrame(
        [(p["votes"], float(g)) for p, g in zip(patterns, good, strict=True)], "votes array<int>, good_probability double"
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return features.join(F.broadcast(judged), "votes").select(
        id_col, *FEATURES, failed.alias("base_failed"), "good_probability", (~failed & (F.col("good_probability") >= 0.5)).alias("kept")
    )


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` are good enough to train on, by rules that need no labels."""
    judged = judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
