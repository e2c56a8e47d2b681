"""Publishing datasets that are ready for training: usable images only, decoded, labelled and split.

Equal files are decoded once, whatever their names. Files left out go to a table with the
reason, so that kept and left-out rows together are the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.functions.paths import IMAGE_EXTENSIONS, image_extension
from skiff.operators.images import channel_stats, decode_images, val_tensors
from skiff.plans.settings import IMAGE_ROOT, PHOTO_ROOT, VAL_SHARE
from skiff.session import scratch_path
from skiff.sources.archives import image_members
from skiff.sources.image_folder import class_vocabulary, parse_paths
from skiff.sources.tables import Tables


def publish_images(files: DataFrame, folder: str, keep_copies: bool) -> DataFrame:
    """Write a dataset to ``folder`` and return its rows.

    ``files`` has file_id (unique), split, class_name, file_name and content; a row without
    a split lies outside the class folders. ``images`` (by split) gets file_id, class_name,
    label, height, width and data; ``left_out`` gets file_id and reason: no_class_folder,
    bad_extension, undecodable or repeated. Without ``keep_copies`` one file of each content
    stays, a training file before a validation file, then the one with the smallest id.
    """
    spark = files.sparkSession
    reason = F.when(F.col("split").isNull(), "no_class_folder").when(
        ~F.coalesce(image_extension("file_name").isin(*IMAGE_EXTENSIONS), F.lit(False)), "bad_extension")
    # Digests instead of bytes are grouped; they are stored, so the bytes are read once for them.
    files.select("file_id", "split", "class_name", reason.alias("reason"), F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest")).write.parquet(f"{folder}/listing")
    listing = spark.read.parquet(f"{folder}/listing")
    samples = listing.where("reason is null")
    firsts = samples.groupBy("digest").agg(F.min(F.struct(F.col("split") != "train", "file_id")).getField("file_id").alias("first_id"))
    decoded = decode_images(
        files.select("file_id", "content").join(firsts.select(F.col("first_id").alias("file_id")), "file_id", "left_semi"), on_error="mark"
    ).withColumnRenamed("file_id", "first_id")
    judged = samples.join(firsts, "digest").join(decoded.select("first_id", "ok"), "first_id").withColumn(
        "reason", F.when(~F.col("ok"), "undecodable").when(F.lit(not keep_copies) & (F.col("first_id") != F.col("file_id")), "repeated"))
    judged.select("file_id", "first_id", "split", "class_name", "reason").write.parquet(f"{folder}/samples")
    judged = spark.read.parquet(f"{folder}/samples")
    kept = judged.where("reason is null").drop("reason")
    rows = kept.join(class_vocabulary(kept), "class_name", "left").join(decoded.select("first_id", "height", "width", "data"), "first_id")
    columns = ["file_id", "split", "class_name", "label", "height", "width", "data"]
    written = rows.select(columns)
    written.write.partitionBy("split").parquet(f"{folder}/images")
    listing.where("reason is not null").select("file_id", "reason").unionByName(
        judged.where("reason is not null").select("file_id", "reason")).write.parquet(f"{folder}/left_out")
    return spark.read.schema(written.schema).parquet(f"{folder}/images").select(columns)


def publish_clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image folder as a dataset: each usable image once, none shared by train and val."""
    files = parse_paths(Tables(spark, tables_dir)("image_files").select("file_id", "path", "content"), IMAGE_ROOT)
    return publish_images(files, scratch_path(spark, "clean-dataset"), keep_copies=False)


def import_photo_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo albums without splits as a dataset: equal photos share a side, about a fifth goes to val.

    The side is drawn from the content's digest, so new photos move no others.
    """
    photos = Tables(spark, tables_dir)("photo_files").select(F.col("photo_id").alias("file_id"), "path", "content")
    parts = F.split(F.when(F.col("path").startswith(PHOTO_ROOT), F.expr(f"substring(path, {len(PHOTO_ROOT) + 1})")), "/", -1)
    draw = F.conv(F.substring(F.md5("content"), 1, 8), 16, 10).cast("double") / 4294967296
    named = (F.size(parts) == 2) & (parts[0] != "") & (F.get(parts, F.lit(1)) != "")
    files = photos.select(
        "file_id", "content", F.when(named, F.when(draw < VAL_SHARE, "val").otherwise("train")).alias("split"),
        F.when(named, parts[0]).alias("class_name"), F.when(named, F.get(parts, F.lit(1))).alias("file_name"),
    )
    found = publish_images(files, scratch_path(spark, "photo-albums"), keep_copies=True)
    return found.withColumnRenamed("file_id", "photo_id")


def prepare_archive_images(archives: DataFrame, folder: str) -> DataFrame:
    """Labelled images of dataset archives as tensors, normalised by the means and deviations of their own training images.

    ``archives`` has archive_id, uri and content. Returns archive_id, member, split, label and
    tensor. The constants are stored in ``folder`` as ``channels`` (channel, n_pixels, mean, std),
    for inputs that a model sees later. ``left_out`` there names archives that cannot be read (no
    member) and images that cannot be decoded. Without training images, values are only scaled.
    """
    spark = archives.sparkSession
    image_members(archives).withColumn("file_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    parts = F.split("member", "/")
    images = members.where("member is not null").withColumns({"split": parts[1], "class_name": parts[2]})
    decoded = decode_images(images.select("file_id", "content"), on_error="mark")
    good = decoded.where("ok").drop("ok", "converted")
    members.where("member is null").select("archive_id", "member").unionByName(
        images.join(decoded.where("not ok").select("file_id"), "file_id").select("archive_id", "member")).write.parquet(f"{folder}/left_out")
    usable = images.drop("content").join(good.select("file_id"), "file_id")
    channel_stats(good.join(usable.where("split = 'train'").select("file_id"), "file_id", "left_semi")).write.parquet(f"{folder}/channels")
    channels = spark.read.parquet(f"{folder}/channels").orderBy("channel").collect()
    mean, std = [c["mean"] for c in channels] or [0.0] * 3, [c["std"] or 1.0 for c in channels] or [1.0] * 3
    labelled = usable.join(class_vocabulary(usable), "class_name", "left").select("file_id", "archive_id", "member", "split", "label")
    extra = ("archive_id", "member", "split", "label")
    return val_tensors(good.join(labelled, "file_id"), extra=extra, mean=mean, std=std).select(*extra, "tensor")


def prepare_archived_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs from the images in newly downloaded dataset archives."""
    archives = Tables(spark, tables_dir)("dataset_archives").select("archive_id", "uri", "content")
    return prepare_archive_images(archives, scratch_path(spark, "archived-dataset"))
