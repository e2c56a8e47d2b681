"""Jobs without a SQL statement against brute-force Python over the same tables."""

import hashlib
import math
import os

import numpy as np
import pytest

import brute

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_paths_within_five_percent(spark, folder):
    from skiff.plans import staging

    exact = {}
    for r in brute.table(folder, "tree_entries"):
        exact.setdefault(r["root"], set()).add(r["path"])
    got = {r.root: r.n_paths_est for r in staging.approx_distinct_paths(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_clean_dataset_holds_each_usable_image_once(spark, folder):
    from skiff.plans.datasets import publish_clean_dataset

    first = {}
    for i, (s, pixels) in sorted(brute.decoded(folder).items(), key=lambda x: (x[1][0]["split"], x[0])):
        first.setdefault(s["content"], (i, s, pixels))
    classes = sorted({s["class_name"] for _, s, _ in first.values() if s["split"] == "train"})
    expected = {
        i: (s["split"], s["class_name"], classes.index(s["class_name"]) if s["class_name"] in classes else None, *pixels.shape[:2], pixels.tobytes())
        for i, s, pixels in first.values()
    }
    rows = publish_clean_dataset(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {r.file_id: (r.split, r.class_name, r.label, r.height, r.width, bytes(r.data)) for r in rows} == expected


def test_photos_of_one_content_share_a_side(spark, folder):
    from skiff.plans.datasets import import_photo_albums

    rows = import_photo_albums(spark, folder).collect()
    photos = {r["photo_id"]: r for r in brute.table(folder, "photo_files")}
    classes = sorted({r.class_name for r in rows if r.split == "train"})
    assert rows and len({r.photo_id for r in rows}) == len(rows)
    for r in rows:
        photo = photos[r.photo_id]
        val = int(hashlib.md5(photo["content"]).hexdigest()[:8], 16) / 2**32 < 0.2
        assert r.split == ("val" if val else "train") and r.class_name == photo["path"].split("/")[-2]
        assert r.label == (classes.index(r.class_name) if r.class_name in classes else None)
        assert len(r.data) == 3 * r.height * r.width
    assert any(photos[r.photo_id]["content"].startswith(b"\xff\xd8") for r in rows)
