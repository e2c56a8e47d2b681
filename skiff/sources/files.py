"""File trees on any file system pyarrow can open, listed and read by executors.

``list_tree`` walks a tree level by level: each level is a DataFrame of directories
that executors list in parallel, so no listing is ever held on one machine; levels
are written to the shared checkpoint folder, which also cuts the lineage of the loop.
``read_text_files`` reads every file of a tree in tasks and normalises line breaks
with column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.functions.paths import depth
from skiff.session import checkpoint_root, ship_package

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("mtime_ms", T.LongType()),
])


#: Spellings of the scheme of S3 and of stores that speak its protocol.
S3_SCHEMES = ("s3", "s3a", "s3n")


@cache
def _s3() -> pafs.FileSystem:
    """The S3 client of this process; AWS_REGION, AWS_ENDPOINT_URL and the usual credentials apply."""
    return pafs.S3FileSystem()


def filesystem_for(uri: str) -> tuple[pafs.FileSystem, str]:
    """(file system, path within it) for a URI or a plain local path.

    Names in ``s3a://`` URIs are taken as they are, as Spark writes them: a space or ``%`` in
    one is that character.
    """
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path.rstrip("/") or "/"
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri.rstrip("/") or "/"
    scheme, rest = uri.split("://", 1)
    if scheme in S3_SCHEMES:
        return _s3(), rest.rstrip("/")
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path.rstrip("/")


def uri_prefix(uri: str) -> str:
    """What to put in front of paths returned by the file system; those of S3 start with the bucket."""
    if uri.startswith("file:"):
        return "file:"
    if "://" not in uri:
        return ""
    scheme, rest = uri.split("://", 1)
    return f"{scheme}://" if scheme in S3_SCHEMES else f"{scheme}://{rest.split('/', 1)[0]}"


def _list_dirs(root_uri: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem_for(root_uri)
        prefix = uri_prefix(root_uri)
        for batch in batches:
            out = {"path": [], "is_dir": [], "size": [], "mtime_ms": []}
            for d in batch.column("path").to_pylist():
                _, local = filesystem_for(d)
                for info in fs.get_file_info(pafs.FileSelector(local, recursive=False, allow_not_found=True)):
                    is_dir = info.type == pafs.FileType.Directory
                    out["path"].append(prefix + info.path + ("/" if is_dir else ""))
                    out["is_dir"].append(is_dir)
                    out["size"].append(0 if is_dir else info.size)
                    out["mtime_ms"].append(None if info.mtime_ns is None else info.mtime_ns // 1_000_000)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("is_dir", pa.bool_()), ("size", pa.int64()), ("mtime_ms", pa.int64()),
            ]))

    return run


def list_tree(spark: SparkSession, root: str, recursive: bool = True, files_only: bool = False) -> DataFrame:
    """Manifest of every file and directory below ``root`` (the root itself is not a row).

    Columns: root, path, rel_path, is_dir, size, mtime_ms, depth. Directories end in
    '/'. Zero-byte files and names starting with '_' or '.' are kept. With
    ``files_only`` the walk still recurses and directories are filtered out afterwards.
    Raises FileNotFoundError for a missing root.
    """
    ship_package(spark)
    checkpoint_root(spark)
    fs, local = filesystem_for(root)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        raise FileNotFoundError(root)
    root_uri = uri_prefix(root) + local.rstrip("/") + "/"
    frontier = spark.createDataFrame([(root_uri,)], "path string")
    levels = []
    while True:
        n = max(1, spark.sparkContext.defaultParallelism)
        level = frontier.repartition(n).mapInArrow(_list_dirs(root), LISTING_SCHEMA).checkpoint()
        levels.append(level)
        if not recursive:
            break
        frontier = level.where("is_dir").select("path")
        if frontier.isEmpty():
            break
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    out = out.withColumn("root", F.lit(root_uri)).withColumn(
        "rel_path", F.expr("substring(path, length(root) + 1)")
    ).withColumn("depth", depth("rel_path"))
    if files_only:
        out = out.where(~F.col("is_dir"))
    return out.select("root", "path", "rel_path", "is_dir", "size", "mtime_ms", "depth")


_CONTENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def read_contents(manifest: DataFrame, root: str) -> DataFrame:
    """(path, content) of every file of a manifest, read by executors."""
    ship_package(manifest.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem_for(root)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            bodies = []
            for p in paths:
                _, local = filesystem_for(p)
                with fs.open_input_stream(local) as fh:
                    bodies.append(fh.read())
            yield pa.RecordBatch.from_pydict({"path": paths, "content": bodies},
                                            schema=pa.schema([("path", pa.string()), ("content", pa.binary())]))

    return manifest.where(~F.col("is_dir")).select("path").mapInArrow(run, _CONTENT_SCHEMA)


def normalise_lines(text_col) -> "F.Column":
    """Split at '\\r\\n', '\\n' or '\\r' and rejoin with '\\n': CRLF and CR become LF and
    one final line break is dropped."""
    t = F.regexp_replace(text_col, "\r\n|\r", "\n")
    return F.regexp_replace(t, "\n\\z", "")


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: rel_path and its whole text (UTF-8), lines normalised."""
    m = list_tree(spark, root, files_only=True)
    c = read_contents(m, root)
    j = c.join(m.select("path", "rel_path"), "path")
    return j.select("rel_path", normalise_lines(F.decode(F.col("content"), "UTF-8")).alias("text"))


def read_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text files named ``<...>/<id>.txt`` below ``root`` as (doc_id, text) rows."""
    t = read_text_files(spark, root)
    doc_id = F.regexp_extract("rel_path", r"([0-9]+)\.txt$", 1)
    return t.where(doc_id != "").select(doc_id.cast("long").alias("doc_id"), "text")
