"""A content-addressed archive of web pages in WARC format.

The archive is a folder with two parts. ``payloads`` holds WARC files with one response
record for each distinct payload. ``headers`` holds the exact header of every page's
record; a page whose payload is stored already is a revisit of the page that has it. A
page's full record is its header joined with the payload of its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.store import stored
from skiff.session import scratch_path, ship_package

#: Two line ends close every record.
RECORD_END = "\r\n\r\n"
#: Records in a file: files are read whole, so they have to stay well below 2 GB.
RECORDS_PER_FILE = 2000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary or string column in upper-case base 32, as WARC writes digests."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), digits, letters)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    min_revisit_bytes: int = 0, date: str | None = None,
) -> None:
    """Write a WARC record for each row of ``pages`` to a new ``folder``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that of the smallest id is
    the response and the others revisit it. Smaller payloads are responses too, though their
    bytes are stored once all the same. ``date`` is the capture time, now by default.

    * A null payload is empty. A null address becomes an empty one.
    * A page without an id is a response only if no page with an id has its payload.
    * Repeated rows each have a record of their own.
    * Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload"))
    ).withColumn("key", F.xxhash64("id", "digest"))
    index = stored(source.select("id", "url", "digest", "key", F.octet_length("payload").alias("n")), "pages")
    first = index.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first"))
    first = stored(first.select("digest", F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key")), "first-pages")

    def header(kind: Column, more: Column) -> Column:
        lines = [
            F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
            F.lit(f"WARC-Date: {date}"),
            F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), more,
        ]
        return F.concat_ws("\r\n", *lines)

    length = F.concat(F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        _record_id(F.col("first_id")), F.lit("\r\nContent-Length: 0"),
    )
    response = (F.col("n") < min_revisit_bytes) | F.col("id").eqNullSafe(F.col("first_id"))
    (
        index.join(first, "digest")
        .select("digest", F.when(response, header(F.lit("response"), length)).otherwise(header(F.lit("revisit"), refers)).alias("header"))
        .write.parquet(f"{folder}/headers")
    )
    (
        source.join(first.select(F.col("first_key").alias("key")), "key", "left_semi").dropDuplicates(["key"])
        .withColumn("n", F.octet_length("payload"))
        .select(F.concat(header(F.lit("response"), length), F.lit(RECORD_END), "payload").alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(f"{folder}/payloads")
    )


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    """The exact header and the block of each record of an unpacked WARC file."""
    while line := file.readline():
        if line == b"\r\n":
            continue
        header = []
        while line not in (b"\r\n", b""):
            header.append(line)
            line = file.readline()
        fields = dict(x.decode().rstrip("\r\n").lower().split(": ", 1) for x in header[1:])
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("a record ends before its Content-Length")
        yield b"".join(header).decode().removesuffix("\r\n"), block


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads of an archive: ``digest`` and ``payload``.

    Digests are computed from the bytes read. One that differs from the record's own stops
    the job, as the file is damaged then.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                digests, payloads, held = [], [], 0
                for header, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
                    if f"sha1:{digest}" not in header:
                        raise ValueError(f"a payload does not have the digest of its header: {header}")
                    digests.append(digest)
                    payloads.append(block)
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pydict({"digest": digests, "payload": pa.array(payloads, pa.binary())})
                        digests, payloads, held = [], [], 0
                yield pa.RecordBatch.from_pydict({"digest": pa.array(digests, pa.string()), "payload": pa.array(payloads, pa.binary())})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/payloads").select("content")
    return files.mapInArrow(run, "digest string, payload binary")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record of every archived page: its exact ``header`` and the full ``payload``, revisits included."""
    headers = spark.read.schema("digest string, header string").parquet(f"{folder}/headers")
    return headers.join(read_payloads(spark, folder), "digest").select("digest", "header", "payload")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, read the archive back, and tell which pages repeat another's payload."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = scratch_path(spark, "web-archive")
    write_archive(pages, folder)
    sizes = stored(read_payloads(spark, folder).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "payload-sizes")
    headers = spark.read.schema("digest string, header string").parquet(f"{folder}/headers")

    def page(field: str) -> Column:
        found = F.regexp_extract("header", f"\r\n{field}: <urn:page:([^>]*)>", 1)
        return F.when(found != "", found).cast(pages.schema["page_id"].dataType)

    return headers.join(sizes, "digest").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.regexp_extract("header", "\r\nWARC-Type: ([a-z]+)", 1).alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
    )
