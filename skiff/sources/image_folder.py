"""A labelled image folder laid out as ``<root><split>/<class>/<file>``, held as a table of files.

The listing (``image_files``: file_id, path, size, mtime_ms, content) is parsed with
column expressions only; content is not read until an image is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiff.functions.paths import IMAGE_EXTENSIONS, image_extension

SPLITS = ("train", "val")


def parse_paths(files: DataFrame, root: str) -> DataFrame:
    """Add split, class_name and file_name parsed from ``root + split/class/file``.

    Rows that do not have that shape get nulls.
    """
    rel = F.when(F.col("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})"))
    parts = F.split(rel, "/", -1)
    ok = (F.size(parts) == 3) & F.col("_p")[0].isin(*SPLITS) & (F.col("_p")[1] != "") & (F.col("_p")[2] != "")
    return (
        files.withColumn("_p", parts)
        .withColumn("split", F.when(ok, F.col("_p")[0]))
        .withColumn("class_name", F.when(ok, F.col("_p")[1]))
        .withColumn("file_name", F.when(ok, F.col("_p")[2]))
        .drop("_p")
    )


def image_samples(files: DataFrame, root: str) -> DataFrame:
    """Files that are samples: ``split/class/file`` with split train or val and an image extension.

    Extension case does not matter; class names keep their case; content is not inspected.
    """
    p = parse_paths(files, root)
    return p.where(F.col("split").isNotNull() & image_extension("file_name").isin(*IMAGE_EXTENSIONS))


def class_vocabulary(samples: DataFrame) -> DataFrame:
    """Class names of the training split numbered from 0 in code-point order (class_name, label).

    One vocabulary for every split, so a class missing from validation shifts nothing.
    The window runs over the distinct class names only.
    """
    classes = samples.where(F.col("split") == "train").select("class_name").distinct()
    return classes.withColumn("label", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int"))


def label_samples(samples: DataFrame) -> DataFrame:
    """Add ``label`` (null for a class absent from training). The vocabulary is small;
    adaptive execution broadcasts it after measuring it."""
    return samples.join(class_vocabulary(samples), "class_name", "left")


def file_labels(files: DataFrame, root: str) -> DataFrame:
    """(file_id, split, label) of every labelled sample."""
    return label_samples(image_samples(files.select("file_id", "path"), root)).where(
        F.col("label").isNotNull()
    ).select("file_id", "split", "label")


def read_image_folder(spark, root: str, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Scan a real labelled image folder ``<root>/<split>/<class>/<file>`` into sample rows.

    Only the requested split folders are read (a partition prune by path); Spark's
    binary file source lists and reads them in parallel. Returns the ``image_files``
    layout (file_id, path, size, mtime_ms, content) restricted to samples, plus split,
    class_name and file_name. file_id is a 64-bit hash of the path.
    """
    from skiff.sources.files import filesystem_for

    base = root.rstrip("/") + "/"
    fs, _ = filesystem_for(base)
    # A split folder may be missing (for example no validation set yet): read the others.
    paths = [base + sp for sp in splits if fs.get_file_info(filesystem_for(base + sp)[1]).type.name == "Directory"]
    if not paths:
        raise FileNotFoundError(f"no split folder {list(splits)} under {root}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    files = files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("length").alias("size"),
        (F.unix_micros("modificationTime") / 1000).cast("long").alias("mtime_ms"),
        "content",
    )
    # The source reports local files as 'file:/...'; compare with the root in that form.
    prefix = base if ("://" in base or base.startswith("file:")) else "file:" + base
    prefix = prefix.replace("file:///", "file:/").replace("file://", "file:/")
    files = files.withColumn("path", F.regexp_replace("path", "^file:/+", "file:/"))
    return image_samples(files, prefix)
