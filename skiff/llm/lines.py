"""Remove lines that many documents repeat, such as menus, notices and licence headers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.store import stored, unused_name

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop lines whose key has ``min_chars`` characters or more and stands in ``min_docs`` documents or more.

    The document of largest id that holds such a line keeps all its copies of it; the other
    documents lose theirs. The lines left are joined in their order.

    Returns ``docs`` with the new text, ``n_lines`` (before dropping) and ``n_dropped``;
    columns of these names are replaced and all others stay.

    * A null or empty text is one empty line and becomes an empty text.
    * A row without an id does not count as a document, but loses the repeated lines.
    * Rows that share an id count as one document.
    """
    row, gone, parts = (unused_name(docs, name) for name in ("_row_key", "_dropped", "_lines"))
    keyed = docs.withColumn(row, F.xxhash64(id_col, text_col))
    lines = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n")
    found = stored(
        keyed.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.posexplode(lines).alias("at", "line"))
        .where(F.length("line") >= min_chars).withColumn("line", line_key("line")).where(F.length("line") >= min_chars)
        .select("row", "id", "at", F.xxhash64("line").alias("line")),
        "lines",
    )
    repeated = stored(
        found.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs).select("line", "keeper"),
        "repeated-lines",
    )
    dropped = (
        found.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("row").alias(row)).agg(F.collect_set("at").alias(gone))
    )
    last = F.size(parts) - 1
    left = F.array_except(F.sequence(F.lit(0), last), gone)
    return (
        keyed.join(dropped, row, "left").withColumn(parts, lines)
        .withColumn("n_lines", F.size(parts).cast("long"))
        .withColumn("n_dropped", F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"))
        .withColumn(
            text_col,
            F.when(F.col(gone).isNull(), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
            .otherwise(F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")),
        )
        .drop(row, gone, parts)
    )


def repeated_lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``documents`` keep once lines that three or more of them share stay in one only."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
