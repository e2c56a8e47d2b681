"""Jobs over a labelled image folder held as a table of files (``image_files``).

Scanning, labelling, class balance, duplicate detection and the reproducible
order, sharding and batching of samples; none of these decode pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators.sampling import batch_slots, epoch_order, shard_slots
from skiff.sources.image_folder import SPLITS, image_samples, label_samples
from skiff.plans.settings import IMAGE_ROOT, SEED, WORLD_SIZE, BATCH_SIZE
from skiff.sources.tables import Tables


def _samples(spark: SparkSession, tables_dir: str, cols=("file_id", "path", "size")) -> DataFrame:
    return image_samples(Tables(spark, tables_dir)("image_files").select(*cols), IMAGE_ROOT)


def read_image_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows of the image folder: split, class and file name; other files left out."""
    return _samples(spark, tables_dir).select("file_id", "split", "class_name", "file_name", "size")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with its label from one vocabulary taken from the training split."""
    return label_samples(_samples(spark, tables_dir)).select("file_id", "split", "class_name", "label")


def split_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples and bytes per split and class, with zero rows for classes absent from a split."""
    s = _samples(spark, tables_dir)
    counts = s.groupBy("split", "class_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes")
    )
    grid = s.select("class_name").distinct().withColumn("split", F.explode(F.array(*[F.lit(x) for x in SPLITS])))
    return grid.join(counts, ["split", "class_name"], "left").select(
        "split", "class_name",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
    )


def _content_key(col: str = "content"):
    """Key for byte-identical contents: SHA-256 and length (collisions are not a practical concern)."""
    return F.concat_ws(":", F.sha2(F.col(col), 256), F.length(F.col(col)).cast("string"))


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical files across classes and splits."""
    f = Tables(spark, tables_dir)("image_files").where(F.col("size") > 0)
    rel = F.expr(f"substring(path, {len(IMAGE_ROOT) + 1})")
    segs = F.split(F.when(F.col("path").startswith(IMAGE_ROOT), rel), "/", -1)
    f = f.select(
        "file_id",
        _content_key().alias("key"),
        F.md5("content").alias("md5"),
        segs[0].alias("seg1"),
        F.when(F.size(segs) >= 3, segs[1]).alias("seg2"),
    )
    g = f.groupBy("key").agg(
        F.first("md5").alias("md5"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("seg1").alias("n_splits"),
        F.count_distinct("seg2").alias("n_classes"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
    )
    return g.where(F.col("n_files") >= 2).select("md5", "n_files", "n_splits", "n_classes", "file_ids")


def train_val_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation samples whose bytes repeat a training sample.

    The training side is reduced to one row per distinct content before the join, so a
    content repeated by many files never multiplies into pairs.
    """
    s = _samples(spark, tables_dir, ("file_id", "path", "size", "content")).where(F.col("size") > 0)
    s = s.withColumn("key", _content_key())
    train = s.where(F.col("split") == "train").groupBy("key").agg(
        F.min(F.struct("file_id", "class_name")).alias("first"), F.count(F.lit(1)).alias("n_matches")
    )
    val = s.where(F.col("split") == "val").select("file_id", "class_name", "key")
    j = val.join(train, "key")
    return j.select(
        F.col("file_id").alias("val_file_id"),
        F.col("first.file_id").alias("train_file_id"),
        "n_matches",
        (F.col("first.class_name") == F.col("class_name")).alias("same_class"),
    )


def epoch_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every sample in epochs 0, 1 and 2: training reshuffled, validation in path order."""
    s = _samples(spark, tables_dir, ("file_id", "path"))
    return epoch_order(s, [0, 1, 2], SEED).select("epoch", "file_id", "split", "pos")


def _epoch0_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _samples(spark, tables_dir, ("file_id", "path"))
    ordered = epoch_order(s, [0], SEED).select("split", "pos", "file_id")
    return shard_slots(ordered, WORLD_SIZE)


def shard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch 0 slots dealt round-robin to 4 workers; training padded to equal shards."""
    return _epoch0_slots(spark, tables_dir).select("split", "slot", "file_id", "rank")


def make_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worker's epoch 0 slots grouped in batches of 32, keeping the short last batch."""
    return batch_slots(_epoch0_slots(spark, tables_dir), WORLD_SIZE, BATCH_SIZE)


