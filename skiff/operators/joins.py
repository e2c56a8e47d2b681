"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# Tasks for each core where a join makes many rows of one, and from how many rows on that counts as many.
TASKS_PER_CORE = 8
MANY_MATCHES = 5
# Number of salt values a hot key is spread over when the small side is too big to broadcast.
SALT_BUCKETS = 64


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast if a count proves it holds at most ``max_rows`` rows.

    The count is one cheap job over a side that is expected to be small (requests,
    models, vocabularies); when it is not, the caller gets the plain frame back and
    falls back to a shuffle join.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def spread_out(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows to several tasks for each core by ``columns``."""
    spark = df.sparkSession
    n = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *columns)


def spread_matches(df: DataFrame, *columns: str, small: DataFrame, on: str) -> DataFrame:
    """:func:`spread_out` if the join with ``small`` on its column ``on`` makes many rows of one.

    Adaptive execution sizes tasks by the rows that go in, so a few tasks would make all
    rows that come out.
    """
    most = small.groupBy(on).count().agg(F.max("count")).first()[0] or 0
    return spread_out(df, *columns) if most >= MANY_MATCHES else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               salt_cols: list[str] | None = None, max_rows: int = BROADCAST_MAX_ROWS,
               buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a large table to a side that is usually small, on keys that may be few and hot.

    Broadcasts the small side when its size is proven; otherwise salts: each big row
    gets one of ``buckets`` salt values from a hash of ``salt_cols`` (or of the join
    keys), and the small side is replicated once per salt, so a key that holds a
    third of the rows is spread over ``buckets`` tasks.
    """
    small_b, is_small = small_side(small, max_rows)
    if is_small:
        return big.join(small_b, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    cols = salt_cols or [c for c in big.columns if c not in keys][:4] or keys
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    rep = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(rep, keys + ["_salt"], how).drop("_salt")
