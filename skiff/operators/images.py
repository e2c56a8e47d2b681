"""Image operators: decode, resize, crop, flip, scale and normalise, as Arrow-batched tasks.

Spark's image source decodes the files. Each operator on pixels is an Arrow-batched
``mapInPandas``/``mapInArrow`` pass doing NumPy work per image. Keys, labels, order and
flip draws are Spark columns, worked out on ids before pixels are joined to them. Every random choice, including the crop boxes drawn inside the
task (they depend on the decoded size), is a hash of (seed, epoch, file_id, purpose),
so a retried task redraws the same augmentation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.session import scratch_path, ship_package
from skiff.sources.stored_images import read_stored_images

# Per-channel mean and standard deviation (R, G, B) used to normalise tensors.
MEAN = (0.485, 0.456, 0.406)
STD = (0.229, 0.224, 0.225)
OUTPUT_SIZE = (224, 224)
# Image rows decoded and returned at once; a 224 x 224 float tensor is 600 KB.
IMAGE_BATCH_ROWS = 64


def _draw(seed: int, epoch: int, key: int, purpose: str) -> float:
    """The same draw as :func:`skiff.functions.numbers.draw`, for use inside tasks."""
    h = hashlib.md5(f"{seed}:{epoch}:{key}:{purpose}".encode()).hexdigest()
    return int(h[:8], 16) / 4294967296.0


def _raster(data, h, w) -> np.ndarray:
    return np.frombuffer(bytes(data), dtype=np.uint8).reshape(int(h), int(w), 3)


def resize_weights(n_in: int, n_out: int) -> np.ndarray:
    """Triangle-filter weights (n_out x n_in), antialiased when shrinking, rows summing to 1."""
    s = n_in / n_out
    support = max(s, 1.0)
    i = (np.arange(n_out) + 0.5) * s
    j = np.arange(n_in) + 0.5
    w = np.maximum(0.0, 1.0 - np.abs(j[None, :] - i[:, None]) / support)
    return w / w.sum(axis=1, keepdims=True)


def resize(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize an (h, w, c) raster to (out_h, out_w, c) doubles, separably, without rounding."""
    wh = resize_weights(img.shape[0], out_h)
    ww = resize_weights(img.shape[1], out_w)
    x = img.astype(np.float64)
    return np.einsum("ij,jlc,kl->ikc", wh, x, ww, optimize=True)


def to_chw(img: np.ndarray, normalise: bool, mean=MEAN, std=STD) -> np.ndarray:
    """(h, w, 3) 0-255 values to flat channel-major floats in [0, 1], optionally normalised."""
    x = np.asarray(img, dtype=np.float64) / 255.0
    if normalise:
        x -= np.array(mean)
        x /= np.array(std)
    return x.transpose(2, 0, 1).astype(np.float32, order="C").ravel()


def crop_box(h: int, w: int, seed: int, epoch: int, key: int,
             scale=(0.08, 1.0), ratio=(3 / 4, 4 / 3), tries: int = 10) -> tuple[int, int, int, int]:
    """A random crop (top, left, height, width) of 8-100% of the area at a log-uniform aspect ratio.

    Ten tries, each accepted if it fits; otherwise the largest centred box whose aspect
    ratio lies within the bounds.
    """
    area = h * w
    lo, hi = math.log(ratio[0]), math.log(ratio[1])
    for t in range(tries):
        target = area * (scale[0] + (scale[1] - scale[0]) * _draw(seed, epoch, key, f"crop{t}:area"))
        aspect = math.exp(lo + (hi - lo) * _draw(seed, epoch, key, f"crop{t}:ratio"))
        cw = int(round(math.sqrt(target * aspect)))
        ch = int(round(math.sqrt(target / aspect)))
        if 0 < cw <= w and 0 < ch <= h:
            top = int(_draw(seed, epoch, key, f"crop{t}:top") * (h - ch + 1))
            left = int(_draw(seed, epoch, key, f"crop{t}:left") * (w - cw + 1))
            return top, left, ch, cw
    in_ratio = w / h
    if in_ratio < ratio[0]:
        cw, ch = w, int(round(w / ratio[0]))
    elif in_ratio > ratio[1]:
        ch, cw = h, int(round(h * ratio[1]))
    else:
        cw, ch = w, h
    return (h - ch) // 2, (w - cw) // 2, ch, cw


_DECODED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("converted", T.BooleanType()),
])


def decode_images(samples: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decode ``content`` of (file_id, content) rows to RGB rasters.

    Returns file_id, height, width, data (row-major, R G B interleaved), ok and converted
    (the source was grey, alpha, palette or 16-bit). With ``on_error='fail'`` an
    undecodable image raises ``ValueError``; with ``'mark'`` it gets ok = false and nulls.

    Spark's image source decodes every image once, when this function is called; the
    rasters are stored, so later steps read only the columns they need.
    """
    if on_error not in ("fail", "mark"):
        raise ValueError("on_error must be 'fail' or 'mark'")
    spark = samples.sparkSession

    def fn(r):
        pixels = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], r["channels"])
        rgb = np.repeat(pixels, 3, axis=2) if r["channels"] == 1 else pixels[..., 2::-1]
        return r["file_id"], r["height"], r["width"], rgb.tobytes(), True, r["channels"] != 3 or not r["rgb8"]

    out = scratch_path(spark, "decoded-images")
    # Large rasters: look at the size of a row group often, not every hundred rows.
    _map_images(read_stored_images(samples), fn, _DECODED, spread_out=False).write.option("parquet.block.size.row.check.min", "4").parquet(out)
    good = spark.read.schema(_DECODED).parquet(out)
    bad = samples.select("file_id").join(good.select("file_id"), "file_id", "left_anti")
    if on_error == "fail":
        first = bad.first()
        if first is not None:
            raise ValueError(f"undecodable image, file_id {first.file_id}")
        return good
    return good.unionByName(bad.withColumn("ok", F.lit(False)), allowMissingColumns=True)


_ARROW_TYPES = {
    T.LongType: pa.int64, T.IntegerType: pa.int32, T.DoubleType: pa.float64, T.FloatType: pa.float32,
    T.BooleanType: pa.bool_, T.BinaryType: pa.binary, T.StringType: pa.string,
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return _ARROW_TYPES[type(dt)]()


def _arrow_column(values: list, dt: T.DataType) -> pa.Array:
    """One output column; numeric arrays are assembled from one flat buffer plus offsets."""
    if isinstance(dt, T.ArrayType) and not isinstance(dt.elementType, (T.StringType, T.BinaryType)):
        np_type = {T.FloatType: np.float32, T.DoubleType: np.float64, T.IntegerType: np.int32,
                   T.LongType: np.int64}[type(dt.elementType)]
        parts = [np.asarray([] if v is None else v, dtype=np_type).ravel() for v in values]
        offsets = np.zeros(len(parts) + 1, dtype=np.int32)
        if parts:
            np.cumsum([len(x) for x in parts], out=offsets[1:])
        flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np_type)
        missing = pa.array([v is None for v in values], type=pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=missing)
    return pa.array(values, type=_arrow_type(dt))


def spread(df: DataFrame) -> DataFrame:
    """Give an image stage at least one partition per core.

    Large inputs already arrive in many file splits and are left alone; a small table
    stored as one file would otherwise decode on a single core.
    """
    sc = df.sparkSession.sparkContext
    if len(df.inputFiles()) < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def _map_images(df: DataFrame, fn, out_schema: T.StructType, spread_out: bool = True) -> DataFrame:
    """Apply ``fn`` (a row dict to an output tuple) to every row, in Arrow batches."""
    ship_package(df.sparkSession)
    fields = out_schema.fields

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, IMAGE_BATCH_ROWS):
                rows = [o for o in (fn(r) for r in batch.slice(first, IMAGE_BATCH_ROWS).to_pylist()) if o is not None]
                cols = [_arrow_column([r[i] for r in rows], f.dataType) for i, f in enumerate(fields)]
                yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in fields])

    return (spread(df) if spread_out else df).mapInArrow(run, out_schema)


def flip_images(df: DataFrame) -> DataFrame:
    """Mirror rasters left to right where ``flipped`` is true (channels stay in order)."""
    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("flipped", T.BooleanType()),
        T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ])

    def fn(r):
        img = _raster(r['data'], r['height'], r['width'])
        if r['flipped']:
            img = img[:, ::-1, :]
        return (int(r['file_id']), bool(r['flipped']), int(r['height']), int(r['width']), np.ascontiguousarray(img).tobytes())

    return _map_images(df.select("file_id", "flipped", "height", "width", "data"), fn, schema)


def tensors(df: DataFrame, normalise: bool) -> DataFrame:
    """Flat channel-major float tensors at the image's own size, with shape [3, h, w]."""
    schema = T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("tensor", T.ArrayType(T.FloatType())),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
    ])

    def fn(r):
        img = _raster(r['data'], r['height'], r['width'])
        return (int(r['file_id']), to_chw(img, normalise), [3, int(r['height']), int(r['width'])])

    return _map_images(df.select("file_id", "height", "width", "data"), fn, schema)


def resized_values(df: DataFrame, size=OUTPUT_SIZE) -> DataFrame:
    """Rasters resized to ``size`` as unrounded doubles (0-255), row-major, channels interleaved."""
    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("values", T.ArrayType(T.DoubleType())),
    ])

    def fn(r):
        img = _raster(r['data'], r['height'], r['width'])
        return (int(r['file_id']), resize(img, size[0], size[1]).ravel())

    return _map_images(df.select("file_id", "height", "width", "data"), fn, schema)


def val_tensors(df: DataFrame, size=OUTPUT_SIZE, extra: tuple[str, ...] = (), mean=MEAN, std=STD) -> DataFrame:
    """Validation transform: resize to ``size``, scale to [0, 1], normalise by ``mean`` and ``std``; channel-major floats."""
    fields = [T.StructField("file_id", T.LongType())]
    fields += [df.schema[c] for c in extra]
    fields.append(T.StructField("tensor", T.ArrayType(T.FloatType())))
    schema = T.StructType(fields)

    def fn(r):
        img = _raster(r['data'], r['height'], r['width'])
        t = to_chw(resize(img, size[0], size[1]), True, mean, std)
        return (int(r['file_id']), *[r[c] for c in extra], t)

    return _map_images(df.select("file_id", "height", "width", "data", *extra), fn, schema)


def train_augment(df: DataFrame, seed: int, epoch: int, size=OUTPUT_SIZE, as_tensor: bool = True,
                  flip: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Training transform: random resized crop, random horizontal flip (``flip``), then either a
    normalised channel-major tensor (``as_tensor``) or the raster rounded to bytes.
    """
    fields = [T.StructField("file_id", T.LongType())]
    fields += [df.schema[c] for c in extra]
    fields += [
        T.StructField("epoch", T.IntegerType()),
        T.StructField("crop_top", T.IntegerType()), T.StructField("crop_left", T.IntegerType()),
        T.StructField("crop_height", T.IntegerType()), T.StructField("crop_width", T.IntegerType()),
        T.StructField("flipped", T.BooleanType()),
    ]
    fields.append(T.StructField("tensor", T.ArrayType(T.FloatType())) if as_tensor
                  else T.StructField("data", T.BinaryType()))
    schema = T.StructType(fields)

    def fn(r):
        img = _raster(r['data'], r['height'], r['width'])
        key = int(r['file_id'])
        top, left, ch, cw = crop_box(img.shape[0], img.shape[1], seed, epoch, key)
        out = resize(img[top:top + ch, left:left + cw], size[0], size[1])
        flipped = flip and _draw(seed, epoch, key, "flip") < 0.5
        if flipped:
            out = out[:, ::-1, :]
        if as_tensor:
            payload = to_chw(out, normalise=True)
        else:
            out = np.rint(out)
            payload = np.clip(out, 0, 255, out=out).astype(np.uint8).tobytes()
        return (key, *[r[c] for c in extra], epoch, top, left, ch, cw, flipped, payload)

    return _map_images(df.select("file_id", "height", "width", "data", *extra), fn, schema)


def embed_images(samples: DataFrame, backbone: Callable[[np.ndarray], np.ndarray], size=OUTPUT_SIZE) -> DataFrame:
    """Features that a frozen backbone gives each image: file_id, features; null for undecodable ones.

    ``backbone`` takes one image (3, height, width), resized to ``size``, scaled and
    normalised, and returns its features. It travels with the task's code, which Spark
    broadcasts if it is large, and each worker loads it once.
    """
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))])

    def fn(r):
        if r["data"] is None:
            return r["file_id"], None
        pixels = (resize(_raster(r["data"], r["height"], r["width"]), *size) / 255 - np.array(MEAN)) / np.array(STD)
        return r["file_id"], backbone(pixels.transpose(2, 0, 1))

    return _map_images(decode_images(samples, on_error="mark").select("file_id", "height", "width", "data"), fn, schema)


_STATS = T.StructType([
    T.StructField("channel", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("s1", T.DoubleType()),
    T.StructField("s2", T.DoubleType()),
])


def channel_sums(df: DataFrame) -> DataFrame:
    """Per task and channel: pixel count, sum and sum of squares of value / 255.

    One row per channel per Arrow batch leaves the Python workers; Spark then adds them
    up, so no pixel crosses a shuffle.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = 0
            s1 = np.zeros(3)
            s2 = np.zeros(3)
            for data, h, w in zip(pdf["data"], pdf["height"], pdf["width"]):
                x = _raster(data, h, w).reshape(-1, 3).astype(np.float64) / 255.0
                n += x.shape[0]
                s1 += x.sum(axis=0)
                s2 += (x * x).sum(axis=0)
            yield pd.DataFrame({"channel": [0, 1, 2], "n": [n] * 3, "s1": s1, "s2": s2})

    return spread(df.select("data", "height", "width")).mapInPandas(run, _STATS)


def channel_stats(df: DataFrame) -> DataFrame:
    """Pixel count, mean and population standard deviation of value / 255 per channel."""
    s = channel_sums(df).groupBy("channel").agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    mean = F.col("s1") / F.col("n")
    var = F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0))
    return s.where(F.col("n") > 0).select(
        "channel", F.col("n").alias("n_pixels"), mean.alias("mean"), F.sqrt(var).alias("std")
    )
