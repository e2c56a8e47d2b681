"""Incremental jobs with Structured Streaming.

Each job reads a growing table as a file stream, keeps per-key state in Spark's
state store (checkpointed under a folder the caller names, so a stopped job resumes
where it left off), and writes the keys a micro-batch updated to a sink table, one
new folder per batch attempt. Every per-key state is monotone (a max or a min), so
reading the sink and taking the max (or min) per key gives the same answer however
often batches were replayed: restarts never double count, and since a replay adds
a folder instead of overwriting one, nothing written earlier is ever removed.

``run_until_caught_up`` processes everything available and stops (a scheduled
incremental run); the same query with a processing-time trigger runs continuously.
Late rows are never dropped: no watermark is set, because every late row counts.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.session import checkpoint_root
from skiff.sources.files import filesystem_for


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a glob
    that matches only that file (the source lists folders, not files)."""
    fs, local = filesystem_for(path)
    if fs.get_file_info(local).type == pafs.FileType.File:
        head, base = os.path.split(path.rstrip("/"))
        return f"{head}/[{base[0]}]{base[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (folder or file) as a stream, with the schema read from its footers."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_until_caught_up(updates: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Run a streaming aggregation in update mode until all available input is processed.

    Every micro-batch's updated keys go to a new folder ``<sink>/batch=<id>-<attempt>``;
    a replay adds a folder with the same keys, which the max/min per key absorbs.
    """
    checkpoint_root(updates.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{sink}/batch={batch_id}-{uuid.uuid4().hex[:12]}")

    w = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows written to a sink so far (an empty frame before the first batch)."""
    fs, local = filesystem_for(sink)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).select(*schema.fieldNames())


def latest_per_key(rows: DataFrame, keys: list[str], value_col: str, pick=F.max) -> DataFrame:
    """Collapse replayed or repeated updates of a key: the monotone state's extreme value."""
    return rows.groupBy(*keys).agg(pick(value_col).alias(value_col))
