"""Streaming jobs over the staging status log, the metric log and the tree listings.

Each ``*_update`` function runs one incremental pass (until the available input is
processed, in micro-batches of at most ``max_files_per_trigger`` files when given) with
its state checkpointed under ``state_dir``; calling it again with the same folder
processes only new files. The ``(spark, tables_dir)`` job
functions run a pass from a fresh checkpoint and return the final result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.session import scratch_path
from skiff.streaming.incremental import latest_per_key, read_sink, read_stream, run_until_caught_up


# ---------------------------------------------------------------- staging progress

_PAIR_STATE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dest", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("copied", T.StructType([T.StructField("attempt", T.IntegerType()),
                                          T.StructField("bytes", T.LongType())])),
    T.StructField("last_at", T.TimestampType()),
])


def transfer_progress_update(spark: SparkSession, log_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Fold new status-log files into per-(request, dest, rel_path) state: the greatest-attempt
    copy and the latest finish time."""
    log = read_stream(spark, log_path, max_files_per_trigger)
    updates = log.groupBy("request_id", "dest", "rel_path").agg(
        F.max(F.when(F.col("action") == "copied", F.struct("attempt", "bytes"))).alias("copied"),
        F.max("finished_at").alias("last_at"),
    )
    run_until_caught_up(updates, f"{state_dir}/sink", f"{state_dir}/checkpoint")


def transfer_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files and bytes copied so far per request, from the streamed state."""
    rows = read_sink(spark, f"{state_dir}/sink", _PAIR_STATE)
    keys = ["request_id", "dest", "rel_path"]
    pairs = rows.groupBy(*keys).agg(F.max("copied").alias("copied"), F.max("last_at").alias("last_at"))
    per = pairs.groupBy("request_id").agg(
        F.count("copied").alias("n_copied"),
        F.coalesce(F.sum("copied.bytes"), F.lit(0)).cast("long").alias("bytes_copied"),
        F.max("last_at").alias("last_finished_at"),
    )
    return per.where(F.col("n_copied") > 0)


def transfer_progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live copy progress per request, computed incrementally from the status log."""
    state = scratch_path(spark, "transfer-progress")
    transfer_progress_update(spark, f"{tables_dir}/transfer_log.parquet", state)
    return transfer_progress(spark, state)


# ---------------------------------------------------------------- metrics board

_METRIC_STATE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("latest", T.StructType([T.StructField("step", T.LongType()),
                                          T.StructField("ts", T.TimestampType()),
                                          T.StructField("value", T.DoubleType())])),
])


def metrics_board_update(spark: SparkSession, metrics_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Fold new metric files into the latest rank 0 point per run and key."""
    m = read_stream(spark, metrics_path, max_files_per_trigger).where(F.col("rank") == 0)
    updates = m.groupBy("run_id", "key").agg(F.max(F.struct("step", "ts", "value")).alias("latest"))
    run_until_caught_up(updates, f"{state_dir}/sink", f"{state_dir}/checkpoint")


def metrics_board(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_sink(spark, f"{state_dir}/sink", _METRIC_STATE)
    latest = latest_per_key(rows, ["run_id", "key"], "latest")
    return latest.select("run_id", "key", F.col("latest.step").alias("step"), F.col("latest.value").alias("value"))


def latest_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every metric per run, maintained while metrics stream in."""
    state = scratch_path(spark, "metrics-board")
    metrics_board_update(spark, f"{tables_dir}/run_metrics.parquet", state)
    return metrics_board(spark, state)


# ---------------------------------------------------------------- non-finite losses

_LOSS_STATE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("first_ts", T.TimestampType()),
])


def loss_alerts_update(spark: SparkSession, metrics_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Fold new metric files into the non-finite training losses per run, step and rank."""
    m = read_stream(spark, metrics_path, max_files_per_trigger)
    bad = m.where((F.col("key") == "train_loss") & (F.isnan("value") | (F.abs("value") == F.lit(float("inf")))))
    updates = bad.groupBy("run_id", "step", "rank").agg(F.min("ts").alias("first_ts"))
    run_until_caught_up(updates, f"{state_dir}/sink", f"{state_dir}/checkpoint")


def loss_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_sink(spark, f"{state_dir}/sink", _LOSS_STATE)
    pairs = latest_per_key(rows, ["run_id", "step", "rank"], "first_ts", F.min)
    first = pairs.groupBy("run_id").agg(
        F.min(F.struct("step", "first_ts")).alias("f"), F.count(F.lit(1)).alias("n_nonfinite")
    )
    # first_ts: the earliest time among the non-finite rows of the first step (any rank).
    at_first = pairs.join(first.select("run_id", F.col("f.step").alias("step")), ["run_id", "step"]).groupBy(
        "run_id"
    ).agg(F.min("first_ts").alias("first_ts"))
    return first.join(at_first, "run_id").select(
        "run_id", F.col("f.step").alias("first_step"), "first_ts", "n_nonfinite"
    )


def nonfinite_loss_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose training loss became NaN or infinite, with the first step where it happened."""
    state = scratch_path(spark, "loss-alerts")
    loss_alerts_update(spark, f"{tables_dir}/run_metrics.parquet", state)
    return loss_alerts(spark, state)


# ---------------------------------------------------------------- continuous sync

_VERSION_STATE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("mtime_ms", T.LongType()),
    T.StructField("first", T.StructType([T.StructField("listed_at", T.TimestampType()),
                                         T.StructField("entry_id", T.LongType()),
                                         T.StructField("size", T.LongType())])),
])


def continuous_sync_update(spark: SparkSession, listing_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Fold new listing files into file versions (path, mtime_ms) and record each new version
    for copying exactly once.

    Two queries share the listing stream: a deduplication (state: versions already
    seen) that appends each version to the copy queue the first time it appears, and
    an aggregation keeping each version's earliest listing row.
    """
    entries = read_stream(spark, listing_path, max_files_per_trigger)
    versions = entries.where(~F.col("path").endswith("/") & F.col("mtime_ms").isNotNull())
    updates = versions.groupBy("path", "mtime_ms").agg(F.min(F.struct("listed_at", "entry_id", "size")).alias("first"))
    run_until_caught_up(updates, f"{state_dir}/sink", f"{state_dir}/checkpoint")
    fresh = versions.dropDuplicates(["path", "mtime_ms"]).select("path", "mtime_ms", "size", "listed_at")

    def enqueue(batch: DataFrame, batch_id: int) -> None:
        # Deduplicated versions of one batch id are the same on a replay; a reader keeps
        # one row per (path, mtime_ms).
        batch.write.mode("errorifexists").parquet(f"{state_dir}/copy_queue/batch={batch_id}-{uuid.uuid4().hex[:12]}")

    (
        fresh.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_dir}/queue_checkpoint")
        .foreachBatch(enqueue)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def file_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_sink(spark, f"{state_dir}/sink", _VERSION_STATE)
    first = latest_per_key(rows, ["path", "mtime_ms"], "first", F.min)
    return first.select("path", "mtime_ms", F.col("first.size").alias("size"),
                        F.col("first.listed_at").alias("first_listed_at"))


def continuous_sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct file version seen in the listings, each queued for copying once."""
    state = scratch_path(spark, "continuous-sync")
    continuous_sync_update(spark, f"{tables_dir}/tree_entries.parquet", state)
    return file_versions(spark, state)
