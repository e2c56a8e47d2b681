"""Copying files as they arrive on a stream, so that a stop loses nothing and copies nothing twice.

Spark's checkpoint remembers which input was handed over. It hands the last batch over again
if the job stopped before that was noted; the record of finished batches tells such repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.session import ship_package
from skiff.sources.files import filesystem_for, list_tree, read_contents
from skiff.streaming.incremental import read_stream


def _finished(state_dir: str, batch: str = "") -> list[str]:
    """Folders with the names of files that finished batches copied; of all batches, or of one."""
    root = f"{state_dir}/copied/{batch}".rstrip("/")
    fs, local = filesystem_for(root)
    found = fs.get_file_info(pafs.FileSelector(local, recursive=True, allow_not_found=True))
    return [f"{root}{i.path.removeprefix(local).removesuffix('/_SUCCESS')}" for i in found if i.base_name == "_SUCCESS"]


def _write_arrived(dest: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem_for(dest)
        for batch in batches:
            for rel_path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                body, path = content.as_buffer() or pa.py_buffer(b""), f"{base}/{rel_path}"
                # A task that ran before and was lost has left whole files; they stay as they are.
                there = fs.get_file_info(path)
                if there.type == pafs.FileType.File and there.size == body.size:
                    with fs.open_input_stream(path) as file:
                        if file.read() == body.to_pybytes():
                            continue
                folder, _, name = path.rpartition("/")
                fs.create_dir(folder, recursive=True)
                unfinished = f"{folder}/.{name}-{uuid.uuid4().hex}"
                with fs.open_output_stream(unfinished) as file:
                    file.write(body)
                fs.move(unfinished, path)
            yield batch.select([0])

    return run


def copy_batch(files: DataFrame, batch_id: int, dest: str, state_dir: str) -> None:
    """Write a batch of arrived ``files`` (rel_path, content) below ``dest``, unless that batch was finished before.

    A null content gives an empty file. A path that arrives again in a later batch gets the new content.
    """
    if _finished(state_dir, str(batch_id)):
        return
    ship_package(files.sparkSession)
    files.select("rel_path", "content").mapInArrow(_write_arrived(dest), "rel_path string").write.parquet(
        f"{state_dir}/copied/{batch_id}/{uuid.uuid4().hex}")


def copy_arrived(spark: SparkSession, arrivals: str, dest: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Copy everything that arrived in the Parquet folder ``arrivals`` since the last call with the same ``state_dir``."""
    query = read_stream(spark, arrivals, max_files_per_trigger).writeStream.foreachBatch(
        lambda files, batch_id: copy_batch(files, batch_id, dest, state_dir))
    query.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def copied_files(spark: SparkSession, dest: str, state_dir: str) -> DataFrame:
    """Files below ``dest``: rel_path, size, md5 and n_copies, how many finished batches brought the file."""
    files = list_tree(spark, dest, files_only=True)
    digests = read_contents(files, dest).select("path", F.md5("content").alias("md5"))
    batches = _finished(state_dir)
    names = spark.read.schema("rel_path string").parquet(*batches) if batches else spark.createDataFrame([], "rel_path string")
    copies = names.groupBy("rel_path").agg(F.count(F.lit(1)).cast("int").alias("n_copies"))
    return files.join(digests, "path").join(copies, "rel_path").select("rel_path", "size", "md5", "n_copies")
