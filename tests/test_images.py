"""Image operators against brute-force NumPy on small images the test builds."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from pngs import encode_png
from skiff.operators import images as I

RNG = np.random.default_rng(11)


def brute_resize(img, oh, ow):
    h, w, c = img.shape
    out = np.zeros((oh, ow, c))

    def weights(n, m):
        s = n / m
        W = np.zeros((m, n))
        for i in range(m):
            for j in range(n):
                W[i, j] = max(0.0, 1 - abs(j + 0.5 - (i + 0.5) * s) / max(s, 1))
            W[i] /= W[i].sum()
        return W

    wh, ww = weights(h, oh), weights(w, ow)
    for i in range(oh):
        for k in range(ow):
            for ch in range(c):
                out[i, k, ch] = sum(wh[i, j] * ww[k, l] * img[j, l, ch] for j in range(h) for l in range(w))
    return out


@pytest.fixture(scope="module")
def imgs():
    # Made-up images: sizes around the output size, plus greyscale and an unreadable file.
    shapes = [(7, 5), (12, 9), (4, 4), (9, 13)]
    out = [(i + 1, RNG.integers(0, 256, size=(h, w, 3))) for i, (h, w) in enumerate(shapes)]
    return out


@pytest.fixture(scope="module")
def decoded(spark, imgs):
    rows = [(fid, encode_png(img, 2, 8)) for fid, img in imgs]
    rows.append((99, b"not an image, made up for the test"))
    df = spark.createDataFrame(rows, "file_id long, content binary")
    return I.decode_images(df, on_error="mark")


def test_decode_marks_undecodable(decoded, imgs):
    got = {r.file_id: r for r in decoded.collect()}
    assert got[99].ok is False and got[99].data is None
    for fid, img in imgs:
        assert got[fid].ok and bytes(got[fid].data) == img.astype(np.uint8).tobytes()


def test_decode_fails_by_default(spark):
    df = spark.createDataFrame([(1, b"junk made up for the test")], "file_id long, content binary")
    with pytest.raises(Exception):
        I.decode_images(df).collect()


def test_resize_matches_brute_force(decoded, imgs):
    good = decoded.where("ok")
    got = {r.file_id: np.array(r["values"]).reshape(6, 5, 3) for r in I.resized_values(good, size=(6, 5)).collect()}
    for fid, img in imgs:
        assert np.allclose(got[fid], brute_resize(img.astype(float), 6, 5), atol=1e-9)


def test_tensors_and_normalisation(decoded, imgs):
    good = decoded.where("ok")
    raw = {r.file_id: r for r in I.tensors(good, normalise=False).collect()}
    norm = {r.file_id: r for r in I.tensors(good, normalise=True).collect()}
    for fid, img in imgs:
        h, w, _ = img.shape
        t = np.array(raw[fid].tensor).reshape(3, h, w)
        assert raw[fid].shape == [3, h, w]
        assert np.allclose(t, img.transpose(2, 0, 1) / 255.0, atol=1e-6)
        n = np.array(norm[fid].tensor).reshape(3, h, w)
        exp = (img.transpose(2, 0, 1) / 255.0 - np.array(I.MEAN)[:, None, None]) / np.array(I.STD)[:, None, None]
        assert np.allclose(n, exp, atol=1e-5)


def test_flip_twice_is_identity(decoded):
    once = I.flip_images(decoded.where("ok").withColumn("flipped", F.lit(True)))
    twice = I.flip_images(once).collect()
    orig = {r.file_id: bytes(r.data) for r in decoded.where("ok").collect()}
    assert all(bytes(r.data) == orig[r.file_id] for r in twice)
    first = {r.file_id: r for r in once.collect()}
    r = first[1]
    a = np.frombuffer(bytes(r.data), np.uint8).reshape(r.height, r.width, 3)
    b = np.frombuffer(orig[1], np.uint8).reshape(r.height, r.width, 3)
    assert np.array_equal(a, b[:, ::-1, :])


def test_channel_stats_match_numpy(decoded, imgs):
    got = {r.channel: r for r in I.channel_stats(decoded.where("ok")).collect()}
    px = np.concatenate([img.reshape(-1, 3) for _, img in imgs]) / 255.0
    for c in range(3):
        assert got[c].n_pixels == px.shape[0]
        assert math.isclose(got[c].mean, px[:, c].mean(), rel_tol=1e-12)
        assert math.isclose(got[c].std, px[:, c].std(), rel_tol=1e-9)


def test_crop_box_is_reproducible_and_inside():
    for key in range(200):
        for h, w in [(8, 8), (32, 17), (5, 30)]:
            t, l, ch, cw = I.crop_box(h, w, 42, 0, key)
            assert (t, l, ch, cw) == I.crop_box(h, w, 42, 0, key)
            assert 0 <= t and 0 <= l and t + ch <= h and l + cw <= w and ch > 0 and cw > 0


def test_train_augment_shapes(decoded):
    out = I.train_augment(decoded.where("ok"), 42, 0, size=(8, 8)).collect()
    assert all(len(r.tensor) == 3 * 8 * 8 for r in out)
    again = {r.file_id: r.tensor for r in I.train_augment(decoded.where("ok"), 42, 0, size=(8, 8)).collect()}
    assert all(again[r.file_id] == r.tensor for r in out)


def test_read_image_folder_from_disk(spark, scratch):
    import os

    from skiff.sources.image_folder import label_samples, read_image_folder

    # Made-up folder: two classes, one class missing from val, a non-image and a stray file.
    layout = {"train/cat/a.png": 1, "train/cat/B.PNG": 2, "train/dog/c.png": 3, "val/cat/d.png": 4,
              "val/cat/notes.txt": None, "train/loose.png": 5}
    for rel, seed in layout.items():
        p = os.path.join(scratch, "imgs", rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        body = b"text made up for the test" if seed is None else encode_png(
            np.random.default_rng(seed).integers(0, 256, size=(4, 4, 3)), 2, 8)
        with open(p, "wb") as fh:
            fh.write(body)
    s = label_samples(read_image_folder(spark, os.path.join(scratch, "imgs")))
    got = sorted((r.split, r.class_name, r.file_name, r.label) for r in s.collect())
    assert got == [("train", "cat", "B.PNG", 0), ("train", "cat", "a.png", 0), ("train", "dog", "c.png", 1),
                   ("val", "cat", "d.png", 0)]


def test_a_tensor_is_made_without_copies_of_every_step():
    values = np.random.default_rng(4).uniform(0, 255, (60, 50, 3))
    expected = ((values / 255 - np.array(I.MEAN)) / np.array(I.STD)).transpose(2, 0, 1).astype(np.float32).ravel()
    tracemalloc.start()
    found = I.to_chw(values, normalise=True)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found, expected)
    assert most < 2 * values.nbytes
