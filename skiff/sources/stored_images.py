"""Images held as bytes in a table, read by Spark's image source.

The image source decodes files, so the bytes are first written as files to the shared
scratch folder, each under its id. It also accepts files that were cut short and fills
the missing part with grey; :func:`complete_image` tells those apart by how each format ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.session import scratch_path, ship_package
from skiff.sources.files import filesystem_for

# Images, and bytes of their files, that one task decodes where there are many.
IMAGES_PER_TASK = 4096
BYTES_PER_TASK = 16 << 20


def _format(content: Column) -> Column:
    head = F.hex(F.substring(content, 1, 4))
    return (
        F.when(head == "89504E47", "png").when(head.startswith("FFD8"), "jpeg").when(head == "47494638", "gif")
        .when(head.startswith("424D"), "bmp").when(head.isin("49492A00", "4D4D002A"), "tiff")
    )


def _little_endian(content: Column, start: int, size: int) -> Column:
    digits = F.concat(*[F.hex(F.substring(content, start + i, 1)) for i in reversed(range(size))])
    return F.conv(digits, 16, 10).cast("long")


def complete_image(content: Column) -> Column:
    """True where bytes are a PNG, JPEG, BMP, GIF or TIFF that has its end, false for anything else.

    16-bit grey PNGs count as false: the image source keeps only the low half of their values.
    """
    kind = _format(content)
    after_last_scan = F.substring_index(F.decode(content, "ISO-8859-1"), "\xff\xda", -1)
    found = (
        F.when(kind == "png", F.contains(content, F.lit(b"\0\0\0\0IEND\xaeB`\x82")) & ~F.hex(F.substring(content, 25, 2)).isin("1000", "1004"))
        .when(kind == "jpeg", after_last_scan.contains("\xff\xd9"))
        .when(kind == "gif", F.hex(F.substring(content, -1, 1)) == "3B")
        .when(kind == "bmp", _little_endian(content, 3, 4) <= F.length(content))
        .otherwise(kind == "tiff")
    )
    return F.coalesce(found, F.lit(False))


def _stored_as_rgb8(content: Column) -> Column:
    """False for PNG, GIF and BMP files with a palette or other depths, which decode to colours all the same."""
    kind = _format(content)
    return (
        F.when(kind == "png", F.hex(F.substring(content, 25, 2)) == "0802").when(kind == "gif", False)
        .when(kind == "bmp", _little_endian(content, 29, 2) == 24).otherwise(True)
    )


def _write_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem_for(folder)
        for batch in batches:
            for file_id, rgb8, content in zip(*(batch.column(i) for i in range(3))):
                # Written under a hidden name first, so that a lost task leaves no half a file.
                unfinished = f"{base}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(unfinished) as out:
                    out.write(content.as_buffer())
                fs.move(unfinished, f"{base}/{rgb8}/{file_id}")
            yield pa.RecordBatch.from_arrays([batch.column("file_id"), pc.binary_length(batch.column("content")).cast(pa.int64())], ["file_id", "size"])

    return run


def _image_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that interprets projections instead of generating code for them.

    The image source makes a new projection for each image. Generating its code takes several
    times as long as decoding a small image.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


def read_stored_images(samples: DataFrame) -> DataFrame:
    """Pixels of (file_id, content) rows: file_id, height, width, channels, data, rgb8.

    ``data`` is as the image source gives it: one grey channel, or blue, green, red and
    perhaps alpha. ``rgb8`` is 1 where the file itself holds 8-bit colours. Rows whose bytes
    are no complete image have no row here. ``file_id`` must be unique and not null. The rows
    belong to a session of their own: store them before joining them to others.
    """
    spark = samples.sparkSession
    ship_package(spark)
    out = scratch_path(spark, "stored-images")
    fs, base = filesystem_for(f"{out}/files")
    for rgb8 in (0, 1):
        fs.create_dir(f"{base}/{rgb8}")
    whole = samples.where(complete_image(F.col("content"))).select("file_id", _stored_as_rgb8(F.col("content")).cast("int").alias("rgb8"), "content")
    whole.mapInArrow(_write_files(f"{out}/files"), "file_id long, size long").write.parquet(f"{out}/written")
    written = spark.read.schema("file_id long, size long").parquet(f"{out}/written").agg(F.count("size").alias("n"), F.sum("size").alias("size")).first()
    # Spark counts a small file as 4 MB and so gives a task a few dozen images; starting tasks would take longer than decoding.
    tasks = max(4 * spark.sparkContext.defaultParallelism, written.n // IMAGES_PER_TASK, (written.size or 0) // BYTES_PER_TASK)
    session = _image_session(spark)
    images = [
        session.read.format("image").option("ignoreCorruptFiles", "true").load(f"{out}/files/{rgb8}").withColumn("rgb8", F.lit(rgb8)) for rgb8 in (0, 1)
    ]
    return images[0].unionByName(images[1]).where("image.nChannels > 0").select(
        F.regexp_extract("image.origin", "([^/]+)$", 1).cast("long").alias("file_id"),
        "image.height", "image.width", F.col("image.nChannels").alias("channels"), "image.data", "rgb8",
    ).coalesce(tasks)
