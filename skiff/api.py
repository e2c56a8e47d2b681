"""The library's operators as plain DataFrame functions.

Every function here takes DataFrames (a manifest, a ledger, samples, images, logits)
and returns a DataFrame, so they compose into a user's own jobs; ``skiff.plans`` has
the same work wired to a folder of tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.functions import logits as _logits
from skiff.functions.numbers import BLOCK_BYTES, DEFAULT_MAX_BYTES, DEFAULT_MAX_PATHS, draw
from skiff.functions.paths import join_path
from skiff.operators import images as _img
from skiff.operators import listing as _listing
from skiff.operators import sampling as _sampling
from skiff.operators import training as _train
from skiff.operators.balance import balance_files as _balance
from skiff.operators.copying import (
    copy_tree, fanout_copy, move_tree, remove_tree, stage_table, sync_tree,
)
from skiff.operators.runstore import keep_logged_steps, record_run
from skiff.sources.archives import accepted_members, archive_entries, write_members
from skiff.sources.files import list_tree, read_text_documents
from skiff.sources.files import read_text_files as _read_text_files
from skiff.sources.image_folder import label_samples, read_image_folder
from skiff.session import checkpoint_root
from skiff.sources.tables import read_table

__all__ = [
    "list_tree", "read_text_files", "extract_archives", "read_image_folder", "read_table", "copy_tree",
    "sync_tree", "move_tree", "fanout_copy", "remove_tree", "stage_table", "log_run", "rebase_paths",
    "changed_files", "update_ledger", "empty_dirs", "index_labels", "evaluate", "mean_gradient",
    "compare_runs", "balance_files", "epoch_shuffle", "shard_rows", "make_batches", "decode_images",
    "resize", "random_resized_crop", "random_hflip", "to_tensor", "normalize", "prepare_images",
    "cross_entropy", "predict_class", "score", "fit_classifier", "fit_head", "read_text_documents",
    "keep_logged_steps",
]


# ------------------------------------------------------------------ sources and sinks

def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root`` with its whole text, line breaks normalised to '\\n'."""
    return _read_text_files(spark, root)


def extract_archives(archives: DataFrame, dest: str | None = None) -> DataFrame:
    """Members of archives given as rows (archive_id, uri, content), one archive per task.

    Escaping names are rejected and the last occurrence of a repeated name wins. With
    ``dest`` the members are also written under ``<dest>/<archive_id>/``.
    """
    if dest is not None:
        write_members(archives, dest).collect()
    return accepted_members(archive_entries(archives)).drop("n_occurrences")


def log_run(spark: SparkSession, store: str, experiment: str, run_name: str, params: dict[str, str],
            metrics: DataFrame, model: DataFrame | None = None, every: int = 100) -> str:
    """Record a run once: parameters, metric series (step losses every ``every`` steps) and model."""
    return record_run(spark, store, experiment, run_name, params, keep_logged_steps(metrics, every), model)


# ------------------------------------------------------------------ manifests and ledgers

def rebase_paths(manifest: DataFrame, src: str, dest: str) -> DataFrame:
    """Add ``rel_path`` (below ``src``) and ``target_path`` (below ``dest``, joined by one '/')."""
    prefix = src.rstrip("/") + "/"
    m = manifest.where(F.col("path").startswith(prefix) & (F.col("path") != prefix))
    m = m.withColumn("rel_path", F.expr(f"substring(path, {len(prefix) + 1})"))
    return m.withColumn("target_path", join_path(F.lit(dest), F.col("rel_path")))


def changed_files(manifest: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Files whose mtime differs from the ledger's (rel_path, mtime_ms); all files without a ledger."""
    files = manifest.where(~F.col("is_dir"))
    if ledger is None:
        return files
    return files.join(ledger.select("rel_path", "mtime_ms").where(F.col("mtime_ms").isNotNull()),
                      ["rel_path", "mtime_ms"], "left_anti")


def update_ledger(ledger: DataFrame | None, copied: DataFrame) -> DataFrame:
    """Upsert the (rel_path, mtime_ms) of copied files; other entries stay."""
    new = copied.select("rel_path", "mtime_ms")
    if ledger is None:
        return new
    return ledger.select("rel_path", "mtime_ms").join(new.select("rel_path"), "rel_path", "left_anti").unionByName(new)


def empty_dirs(manifest: DataFrame) -> DataFrame:
    """Directories of a manifest (path, is_dir) with nothing below them."""
    return _listing.empty_dirs(manifest)


def balance_files(df: DataFrame, size: str = "size", key: str = "rel_path", max_paths: int = DEFAULT_MAX_PATHS,
                  max_bytes: int = DEFAULT_MAX_BYTES, block: int = BLOCK_BYTES) -> DataFrame:
    """Add ``weight`` and ``bin``: next-fit packing under a byte cap and a count cap.

    ``max_bytes`` > 0 caps bins at min(max_bytes, largest weight); < 0 at the largest
    weight; 0 turns the byte cap off; ``max_paths`` <= 0 turns the count cap off.
    """
    spark = df.sparkSession
    files = df.select(F.lit(0).cast("long").alias("request_id"), F.col(key).alias("rel_path"),
                      F.col(size).cast("long").alias("size"))
    caps = spark.createDataFrame([(0, max_paths if max_paths > 0 else None, max_bytes)],
                                 "request_id long, cap_paths long, max_bytes_eff long")
    bins = _balance(files, caps, block).select(F.col("rel_path").alias(key), "weight", "bin")
    return df.join(bins, key)


# ------------------------------------------------------------------ samples

def index_labels(samples: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Add ``label``: the place of class_name in the sorted training vocabulary (or ``classes``)."""
    if classes is None:
        return label_samples(samples)
    return samples.join(classes.select("class_name", "label"), "class_name", "left")


def epoch_shuffle(df: DataFrame, key: str = "file_id", seed: int = 42, epoch: int = 0) -> DataFrame:
    """Add ``pos``: a reproducible permutation of training rows per (seed, epoch); validation by path."""
    s = df.withColumnRenamed(key, "file_id") if key != "file_id" else df
    out = _sampling.epoch_order(s, [epoch], seed)
    return out.withColumnRenamed("file_id", key) if key != "file_id" else out


def shard_rows(df: DataFrame, world_size: int, pad: bool = False) -> DataFrame:
    """Add ``slot`` and ``rank``: rows (split, pos, file_id) dealt round-robin; ``pad`` evens shards."""
    return _sampling.shard_slots(df, world_size, ("train",) if pad else ())


def make_batches(df: DataFrame, world_size: int, batch_size: int = 32) -> DataFrame:
    """Consecutive slots of each worker in batches of ``batch_size`` (the last may be short)."""
    return _sampling.batch_slots(df, world_size, batch_size)


# ------------------------------------------------------------------ images

def decode_images(samples, on_error: str = "fail", spark: SparkSession | None = None) -> DataFrame:
    """RGB rasters of (file_id, content) rows, or of the samples of an image folder when
    ``samples`` is a root path (then ``spark`` is needed); ``on_error='mark'`` keeps bad
    files with ok = false instead of failing."""
    if isinstance(samples, str):
        samples = read_image_folder(spark, samples)
    return _img.decode_images(samples.select("file_id", "content"), on_error)


def resize(df: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    """Rasters resized without keeping the aspect ratio (triangle filter), unrounded doubles."""
    return _img.resized_values(df, (height, width))


def random_resized_crop(df: DataFrame, seed: int = 42, epoch: int = 0, size=(224, 224)) -> DataFrame:
    """A reproducible random crop of 8-100% of the area, resized to ``size`` (bytes)."""
    return _img.train_augment(df, seed, epoch, size, as_tensor=False, flip=False)


def random_hflip(df: DataFrame, seed: int = 42, epoch: int = 0, p: float = 0.5) -> DataFrame:
    """Mirror rasters left to right with probability ``p``, reproducibly per (seed, epoch, file_id)."""
    return _img.flip_images(df.withColumn("flipped", draw(seed, epoch, F.col("file_id"), "flip") < p))


def to_tensor(df: DataFrame) -> DataFrame:
    """Channel-first float tensors in [0, 1]."""
    return _img.tensors(df, normalise=False)


def normalize(df: DataFrame) -> DataFrame:
    """Channel-first tensors normalised with the fixed per-channel mean and standard deviation."""
    return _img.tensors(df, normalise=True)


def prepare_images(decoded: DataFrame, mode: str, seed: int = 42, epoch: int = 0, size=(224, 224)) -> DataFrame:
    """Training: crop, flip, scale, normalise. Validation: resize, scale, normalise. One fused task pass."""
    if mode == "train":
        return _img.train_augment(decoded, seed, epoch, size)
    if mode == "val":
        return _img.val_tensors(decoded, size)
    raise ValueError("mode must be 'train' or 'val'")


# ------------------------------------------------------------------ scoring, evaluation, training

def cross_entropy(logits: str = "logits", label: str = "label"):
    """Column: ln(sum exp z) - z[label], stable for large logits, null when a logit is NaN."""
    return _logits.cross_entropy(logits, label)


def predict_class(logits: str = "logits"):
    """Column: index of the largest logit (first on ties), null when a logit is NaN."""
    return _logits.predicted_class(logits)


def evaluate(scored: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """n_samples, val_loss (mean cross-entropy) and val_acc per group of (logits, label) rows."""
    s = scored.withColumn("loss", _logits.cross_entropy("logits", "label")).withColumn(
        "correct", F.coalesce(_logits.predicted_class("logits") == F.col("label"), F.lit(False)))
    return s.groupBy(*by).agg(F.count(F.lit(1)).alias("n_samples"), F.avg("loss").alias("val_loss"),
                              F.avg(F.col("correct").cast("double")).alias("val_acc"))


def score(df: DataFrame, predict_fn, out_dim: int, features_col: str = "features", keep=(), batch_size: int = 256):
    """Add ``logits`` from a model applied in Arrow batches on executors."""
    return _train.score(df, predict_fn, out_dim, features_col, tuple(keep), batch_size)


def mean_gradient(batch: DataFrame, W: np.ndarray, b: np.ndarray, grad_fn=_train.softmax_grad) -> DataFrame:
    """Gradient of the mean loss over all rows (features, label), combined across tasks, per class."""
    return _train.mean_gradient_table(_train.gradient_sums(batch, W, b, grad_fn=grad_fn), W.shape[0], W.shape[1])


def fit_classifier(train: DataFrame, val: DataFrame, num_classes: int, epochs: int = 3, batch_size: int = 32,
                   lr: float = 2e-4, world_size: int = 1, seed: int = 42):
    """Synchronous data-parallel Adam on cross-entropy for a linear softmax layer.

    ``train``/``val``: file_id, features, label. Each epoch reshuffles by hashed draws,
    deals rows to ``world_size`` workers (padded), and every step averages the workers'
    batch gradients. Returns (W, b, per-epoch metrics as a list of dicts).
    """
    d = len(train.select("features").first()[0])
    params = np.zeros((num_classes, d + 1))
    opt = _train.Adam(params.shape, lr=lr)
    history = []
    t = train.withColumn("split", F.lit("train")).withColumn("path", F.lit(""))
    for epoch in range(epochs):
        order = _sampling.epoch_order(t.select("file_id", "split", "path"), [epoch], seed, with_val=False)
        slots = _sampling.shard_slots(order.select("split", "pos", "file_id"), world_size)
        slots = slots.withColumn("step", F.expr(f"(slot div {world_size}) div {batch_size}"))
        checkpoint_root(train.sparkSession)
        shards = slots.join(train.select("file_id", "features", "label"), "file_id").checkpoint()
        steps = shards.agg(F.max("step")).first()[0]
        for step in range(0 if steps is None else int(steps) + 1):
            parts = _train.gradient_sums(shards.where(F.col("step") == step), params[:, :d], params[:, d],
                                         by=["rank"], partial_only=True)
            per_rank = _train.reduce_partials(parts, num_classes, d, by="rank")
            params = opt.step(params, np.mean([g / n for n, _, g in per_rank.values()], axis=0))
        ev = _train.evaluate_layer(val, params[:, :d], params[:, d]).first()
        history.append({"epoch": epoch, "val_loss": ev["val_loss"], "val_acc": ev["val_acc"]})
    return params[:, :d], params[:, d], history


def fit_head(train: DataFrame, val: DataFrame, num_classes: int, reg: float = 0.01):
    """A new linear output layer on frozen features (distributed multinomial logistic regression).

    Returns (W, b, {"val_loss", "val_acc"}); validation rows only score the fitted layer.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    x = train.select(array_to_vector("features").alias("x"), "label")
    model = LogisticRegression(featuresCol="x", labelCol="label", family="multinomial", regParam=reg,
                               maxIter=100, tol=1e-6).fit(x)
    d = model.coefficientMatrix.numCols
    W = np.zeros((num_classes, d))
    b = np.zeros(num_classes)
    W[: model.coefficientMatrix.numRows] = model.coefficientMatrix.toArray()
    b[: len(model.interceptVector)] = model.interceptVector.toArray()
    ev = _train.evaluate_layer(val.select("features", "label"), W, b).first()
    return W, b, {"val_loss": ev["val_loss"], "val_acc": ev["val_acc"]}


def compare_runs(runs: DataFrame, metrics: DataFrame, baseline_run_name: str) -> DataFrame:
    """Per finished run: last val_loss/val_acc, duration and speed-up over the experiment's baseline.

    ``runs``: experiment_id, run_id, run_name, status, start_time, end_time, world_size;
    ``metrics``: run_id, key, step, value (rank 0 rows).
    """
    fin = runs.where((F.col("status") == "FINISHED") & F.col("end_time").isNotNull()).withColumn(
        "duration_s", (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6))
    last = metrics.where(F.col("key").isin("val_loss", "val_acc")).groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "val_loss", F.struct("step", "value"))).alias("l"),
        F.max(F.when(F.col("key") == "val_acc", F.struct("step", "value"))).alias("a"),
    ).select("run_id", F.col("l.value").alias("val_loss"), F.col("a.value").alias("val_acc"))
    base = fin.where(F.col("run_name") == baseline_run_name).groupBy("experiment_id").agg(
        F.min(F.struct("start_time", "run_id", "duration_s")).alias("b")).select(
        "experiment_id", F.col("b.duration_s").alias("base_s"))
    j = fin.join(last, "run_id", "left").join(base, "experiment_id", "left")
    world = F.coalesce(F.col("world_size"), F.lit(1))
    return j.withColumn("speedup", F.col("base_s") / F.col("duration_s")).withColumn(
        "efficiency", F.col("speedup") / world).drop("base_s")
