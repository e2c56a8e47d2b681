"""Streaming jobs resume from their checkpoint without double counting."""

import os

from pyspark.sql import functions as F

from skiff.streaming.jobs import (
    latest_metrics_stream, metrics_board, metrics_board_update, transfer_progress, transfer_progress_update,
)


def test_progress_resumes_and_repeats_change_nothing(spark, data_dir, scratch):
    log = spark.read.parquet(os.path.join(data_dir, "sf0.01", "transfer_log.parquet"))
    src = os.path.join(scratch, "log")
    state = os.path.join(scratch, "state")
    halves = log.randomSplit([0.5, 0.5], seed=1)
    halves[0].coalesce(1).write.parquet(os.path.join(src, "part=0"))
    transfer_progress_update(spark, src, state)
    halves[1].coalesce(1).write.parquet(os.path.join(src, "part=1"))
    # The same rows again, as a repeated delivery.
    halves[1].coalesce(1).write.parquet(os.path.join(src, "part=2"))
    transfer_progress_update(spark, src, state)
    transfer_progress_update(spark, src, state)
    got = sorted(transfer_progress(spark, state).collect())
    copied = log.where("action = 'copied'").groupBy("request_id", "dest", "rel_path").agg(
        F.max(F.struct("attempt", "bytes")).alias("c"))
    exp = copied.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_copied"),
                                           F.coalesce(F.sum("c.bytes"), F.lit(0)).alias("bytes_copied"))
    last = log.groupBy("request_id").agg(F.max("finished_at").alias("last_finished_at"))
    exp = sorted(exp.join(last, "request_id").collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in exp]


def test_metrics_board_matches_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    got = sorted(latest_metrics_stream(spark, folder).collect())
    m = spark.read.parquet(os.path.join(folder, "run_metrics.parquet")).where("rank = 0")
    exp = sorted(m.groupBy("run_id", "key").agg(F.max(F.struct("step", "ts", "value")).alias("l"))
                 .select("run_id", "key", "l.step", "l.value").collect())
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert a[:3] == b[:3] and (a[3] == b[3] or (a[3] != a[3] and b[3] != b[3]))
    state = os.path.join(scratch, "board")
    metrics_board_update(spark, os.path.join(folder, "run_metrics.parquet"), state)
    metrics_board_update(spark, os.path.join(folder, "run_metrics.parquet"), state)
    assert metrics_board(spark, state).count() == len(exp)


def test_loss_alerts_in_one_file_micro_batches(spark, data_dir, scratch):
    from skiff.streaming.jobs import loss_alerts, loss_alerts_update

    m = spark.read.parquet(os.path.join(data_dir, "odd", "run_metrics.parquet"))
    src = os.path.join(scratch, "metrics")
    m.repartition(5).write.parquet(src)
    state = os.path.join(scratch, "alerts")
    loss_alerts_update(spark, src, state, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in loss_alerts(spark, state).collect())
    bad = m.where((F.col("key") == "train_loss") & (F.isnan("value") | (F.abs("value") == float("inf"))))
    pairs = bad.groupBy("run_id", "step", "rank").agg(F.min("ts").alias("ts"))
    first = pairs.groupBy("run_id").agg(F.min("step").alias("first_step"), F.count(F.lit(1)).alias("n"))
    exp = first.join(pairs, "run_id").where(F.col("step") == F.col("first_step")).groupBy(
        "run_id", "first_step", "n").agg(F.min("ts").alias("first_ts"))
    assert got == sorted((r.run_id, r.first_step, r.first_ts, r.n) for r in exp.collect())
