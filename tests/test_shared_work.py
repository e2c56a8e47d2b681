"""Requests over the same files share their work, and still each get their own rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from skiff.operators.listing import current_listing, entries_under
from skiff.plans import staging

N = 40


@pytest.fixture
def tables(spark, tmp_path):
    """A tree of 40 files, six syncs of it with different caps, and markers for half of the files and a lost one."""
    day = datetime(2026, 1, 1)
    spark.createDataFrame(
        [(i, "s3a://b/", f"s3a://b/in/f{i:02d}", 100 + i, i, day) for i in range(N)],
        "entry_id long, root string, path string, size long, mtime_ms long, listed_at timestamp",
    ).write.parquet(f"{tmp_path}/tree_entries.parquet")
    spark.createDataFrame(
        [(r, "sync", "s3a://b/in" + "/" * (r % 2), "s3a://c/out", None, "s3a://d/ck", None if r % 2 else False, r, 0) for r in range(1, 7)],
        "request_id long, mode string, source_path string, destination string, destinations array<string>, checkpoint string,"
        "full_refresh boolean, max_paths long, max_bytes long",
    ).write.parquet(f"{tmp_path}/copy_requests.parquet")
    spark.createDataFrame(
        [(i, "s3a://d/ck", f"s3a://d/ck/f{i:02d}.last-modified-time.txt", str(i), day) for i in [*range(N // 2), 99]],
        "mark_id long, checkpoint string, marker_path string, content string, written_at timestamp",
    ).write.parquet(f"{tmp_path}/sync_marks.parquet")
    return str(tmp_path)


def tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_entries_of_many_requests_come_from_many_tasks(spark, tables):
    listing = current_listing(spark.read.parquet(f"{tables}/tree_entries.parquet"))
    found = entries_under(listing, spark.read.parquet(f"{tables}/copy_requests.parquet"), ["request_id"])
    assert found.count() == 6 * N
    assert tasks_with_rows(found) > 8


def test_task_balance_lists_shared_files_once(spark, tables, monkeypatch):
    listed = []
    real = staging._balance
    monkeypatch.setattr(staging, "_balance", lambda files, caps: listed.append(files.count()) or real(files, caps))
    rows = staging.copy_task_balance(spark, tables).collect()
    assert {(r.request_id, r.n_tasks, r.max_files) for r in rows} == {(r, -(-N // r), r) for r in range(1, 7)}
    assert listed == [N]


def test_task_balance_packs_files_once_for_equal_caps(spark, tables, monkeypatch):
    requests = spark.read.parquet(f"{tables}/copy_requests.parquet")
    again = spark.createDataFrame(requests.collect(), requests.schema).withColumn("request_id", F.col("request_id") + 10)
    again.write.mode("append").parquet(f"{tables}/copy_requests.parquet")
    packed = []
    real = staging._balance
    monkeypatch.setattr(staging, "_balance", lambda files, caps: packed.append(caps.count()) or real(files, caps))
    rows = staging.copy_task_balance(spark, tables).collect()
    assert {(r.request_id, r.n_tasks, r.max_files) for r in rows} == {(r + more, -(-N // r), r) for r in range(1, 7) for more in (0, 10)}
    assert len(rows) == 12 and packed == [6]
