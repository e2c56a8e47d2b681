"""Data-parallel training of any model whose gradient the caller can compute.

A model is a set of named arrays and a function of them, so it can have as many layers as it
likes. At every step each task turns its rows into one gradient; gradients are cut into
blocks and added up by executors, block by block, so the driver receives a single gradient,
however many tasks there are. It updates the arrays and sends them out with the next step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.logits import cross_entropy, predicted_class
from skiff.operators.training import Adam, score
from skiff.session import scratch_path, ship_package

Arrays = dict[str, np.ndarray]
#: ``(arrays, features (n, d), labels (n))`` to the summed loss and its gradient for every array.
GradientFn = Callable[[Arrays, np.ndarray, np.ndarray], tuple[float, Arrays]]
#: ``(arrays, features (n, d))`` to one value for each class (n, k).
PredictFn = Callable[[Arrays, np.ndarray], np.ndarray]
#: Values of a gradient that one task adds up.
BLOCK = 1 << 16


def features_of(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    """The vectors of an array column as rows of a matrix."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, np.float64).reshape(batch.num_rows, -1)


def _packed(arrays: Arrays) -> np.ndarray:
    return np.concatenate([np.asarray(arrays[name], np.float64).ravel() for name in sorted(arrays)])


def _unpacked(values: np.ndarray, like: Arrays) -> Arrays:
    ends = np.cumsum([like[name].size for name in sorted(like)])
    return {name: part.reshape(like[name].shape) for name, part in zip(sorted(like), np.split(values, ends[:-1]), strict=True)}


def summed_gradient(rows: DataFrame, arrays: Arrays, gradient: GradientFn) -> tuple[int, float, Arrays]:
    """Number of ``rows`` (features, label), their summed loss and its gradient for every array."""
    ship_package(rows.sparkSession)
    sent = rows.sparkSession.sparkContext.broadcast(arrays)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + sum(a.size for a in sent.value.values()))
        for batch in batches:
            if batch.num_rows:
                loss, found = gradient(sent.value, features_of(batch), batch.column("label").to_numpy().astype(np.int64))
                total += np.r_[batch.num_rows, loss, _packed(found)]
        if total[0]:
            parts = [total[k : k + BLOCK] for k in range(0, len(total), BLOCK)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(parts)), pa.int32()), "part": pa.array(parts, pa.list_(pa.float64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] = sums.get(block, 0) + part.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "part": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    blocks = -(-(2 + sum(a.size for a in arrays.values())) // BLOCK)
    schema = "block int, part array<double>"
    found = rows.select("features", "label").mapInArrow(partial, schema).repartition(blocks, "block").mapInArrow(add, schema).collect()
    sent.unpersist()
    if not found:
        return 0, 0.0, {name: np.zeros_like(a, np.float64) for name, a in arrays.items()}
    total = np.concatenate([np.array(r.part) for r in sorted(found)])
    return int(total[0]), float(total[1]), _unpacked(total[2:], arrays)


def model_metrics(rows: DataFrame, arrays: Arrays, predict: PredictFn, classes: int) -> tuple[float | None, float | None]:
    """Mean cross-entropy and accuracy of a model over ``rows`` (features, label); None without rows."""
    scored = score(rows, lambda x: predict(arrays, x), classes, keep=("label",))
    right = F.coalesce((predicted_class("logits") == F.col("label")).cast("double"), F.lit(0.0))
    return tuple(scored.agg(F.avg(cross_entropy("logits", "label")), F.avg(right)).first())


def fit_model(
    train: DataFrame, start: Arrays, gradient: GradientFn, predict: PredictFn, classes: int, val: DataFrame | None = None,
    key: str = "file_id", epochs: int = 15, batches: int = 4, rate: float = 0.01, seed: int = 42,
) -> tuple[Arrays, list[tuple[str, int, float]]]:
    """Fit a model's arrays to ``train`` (key, features, label) with Adam, starting from ``start``.

    Rows are dealt once into ``batches`` parts by a hash of their key and stored; an epoch is
    one step for each part, in an order drawn from ``seed``. ``val`` is only looked at after
    each epoch. Returns the arrays and the metrics: (``train_loss``, ``val_loss`` or
    ``val_acc``, step, value), one of each for an epoch. Without training rows the arrays
    stay as they are.
    """
    path = scratch_path(train.sparkSession, "training-rows")
    part = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(batches)).alias("part")
    train.select("features", "label", part).write.partitionBy("part").parquet(path)
    stored = train.sparkSession.read.schema("features array<double>, label int, part int").parquet(path)
    values, order, metrics, step = _packed(start), np.random.default_rng(seed), [], 0
    adam = Adam(values.shape, lr=rate)
    for _ in range(epochs):
        seen, lost = 0, 0.0
        for k in order.permutation(batches).tolist():
            n, loss, found = summed_gradient(stored.where(F.col("part") == k), _unpacked(values, start), gradient)
            if n:
                values, seen, lost, step = adam.step(values, _packed(found) / n), seen + n, lost + loss, step + 1
        if seen:
            metrics.append(("train_loss", step, lost / seen))
        if val is not None:
            scores = model_metrics(val, _unpacked(values, start), predict, classes)
            metrics += [(name, step, value) for name, value in zip(("val_loss", "val_acc"), scores, strict=True) if value is not None]
    return _unpacked(values, start), metrics
