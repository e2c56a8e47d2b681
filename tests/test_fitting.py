"""Models given by the caller: gradients against finite differences, training and scoring on rows the test builds."""

import tracemalloc

import numpy as np
import pytest

from skiff.functions.networks import convolution, hidden_layer_gradient, hidden_layer_start, hidden_layer_values
from skiff.operators import fitting
from skiff.operators.images import MEAN, STD, embed_images, resize
from pngs import encode_png

SCHEMA = "file_id long, features array<double>, label int"


def rows_of(spark, x, y):
    return spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y, strict=True))], SCHEMA)


def test_gradient_of_several_arrays(spark, monkeypatch):
    # Small blocks, so that several tasks add up parts of one gradient.
    monkeypatch.setattr(fitting, "BLOCK", 7)
    rng = np.random.default_rng(1)
    x, y, arrays = rng.normal(size=(40, 3)), rng.integers(0, 4, 40), hidden_layer_start(3, 5, 4)
    for parts in (1, 5):
        n, loss, found = fitting.summed_gradient(rows_of(spark, x, y).repartition(parts), arrays, hidden_layer_gradient)
        assert n == 40 and loss == pytest.approx(hidden_layer_gradient(arrays, x, y)[0])
        for name, values in arrays.items():
            for place in np.ndindex(values.shape):
                moved = []
                for step in (1e-6, -1e-6):
                    near = {k: v.copy() for k, v in arrays.items()}
                    near[name][place] += step
                    moved.append(hidden_layer_gradient(near, x, y)[0])
                assert found[name][place] == pytest.approx((moved[0] - moved[1]) / 2e-6, abs=1e-4)


def test_training_finds_what_no_line_separates(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (600, 2))
    rows = rows_of(spark, x, x[:, 0] * x[:, 1] > 0)
    train, val = rows.where("file_id % 3 > 0"), rows.where("file_id % 3 = 0")
    start = hidden_layer_start(2, 16, 2)
    arrays, metrics = fitting.fit_model(train, start, hidden_layer_gradient, hidden_layer_values, 2, val=val, epochs=20, batches=2, rate=0.1)
    assert fitting.model_metrics(val, arrays, hidden_layer_values, 2)[1] > 0.9
    assert [m[0] for m in metrics[:3]] == ["train_loss", "val_loss", "val_acc"] and len(metrics) == 60 and metrics[-1][1] == 40
    same, none = fitting.fit_model(train.where("false"), start, hidden_layer_gradient, hidden_layer_values, 2, epochs=1)
    assert none == [] and all((same[k] == start[k]).all() for k in start)


def test_backbone_features_equal_a_direct_convolution(spark):
    rng = np.random.default_rng(3)
    image, filters = rng.integers(0, 256, (5, 4, 3), np.uint8), rng.normal(size=(2, 3, 3, 3))
    samples = spark.createDataFrame([(1, encode_png(image, 2)), (2, b"no image"), (3, None), (4, encode_png(image, 2))], "file_id long, content binary")
    found = {r.file_id: r.features for r in embed_images(samples, convolution(filters, stride=2, padding=1), size=(8, 6)).collect()}
    pixels = np.pad((resize(image, 8, 6) / 255 - np.array(MEAN)) / np.array(STD), ((1, 1), (1, 1), (0, 0)))
    direct = [
        np.mean([
            max(0.0, sum(filters[k, c, i, j] * pixels[2 * row + i, 2 * column + j, c] for c in range(3) for i in range(3) for j in range(3)))
            for row in range(4) for column in range(3)
        ])
        for k in range(2)
    ]
    assert found[1] == pytest.approx(direct) and found[1] == found[4] and found[2] is None and found[3] is None


def test_convolution_holds_the_patches_of_a_few_rows():
    image, filters = np.random.default_rng(5).normal(size=(3, 150, 90)), np.random.default_rng(6).normal(size=(9, 3, 7, 7))
    patches = np.lib.stride_tricks.sliding_window_view(image, (7, 7), axis=(1, 2))
    expected = np.maximum(np.einsum("cijyx,kcyx->kij", patches, filters, optimize=True), 0).mean(axis=(1, 2))
    tracemalloc.start()
    found = convolution(filters, stride=1, padding=0)(image)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(found, expected, rtol=1e-12)
    assert most < 147 * 8 * 144 * 84 / 4  # a quarter of all patches
