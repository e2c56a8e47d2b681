"""The DataFrame-level API on small frames the test builds."""

import numpy as np
from pyspark.sql import functions as F

from skiff import api


def test_manifest_ledger_round(spark):
    # Made-up manifest rows.
    m = spark.createDataFrame(
        [("s3a://b/src/a.txt", False, 5, 100), ("s3a://b/src/d/", True, 0, 1), ("s3a://b/src/d/e.txt", False, 7, 200),
         ("s3a://b/src/", True, 0, 1)],
        "path string, is_dir boolean, size long, mtime_ms long",
    )
    r = api.rebase_paths(m, "s3a://b/src/", "s3a://c/dst").collect()
    assert sorted((x.rel_path, x.target_path) for x in r) == [
        ("a.txt", "s3a://c/dst/a.txt"), ("d/", "s3a://c/dst/d/"), ("d/e.txt", "s3a://c/dst/d/e.txt")]
    rb = api.rebase_paths(m, "s3a://b/src/", "s3a://c/dst")
    assert api.changed_files(rb, None).count() == 2
    ledger = spark.createDataFrame([("a.txt", 100), ("d/e.txt", 199)], "rel_path string, mtime_ms long")
    changed = api.changed_files(rb, ledger)
    assert [x.rel_path for x in changed.collect()] == ["d/e.txt"]
    new = {x.rel_path: x.mtime_ms for x in api.update_ledger(ledger, changed).collect()}
    assert new == {"a.txt": 100, "d/e.txt": 200}


def test_fit_classifier_and_head_learn(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(3, 4)) * 3
    y = rng.integers(0, 3, size=600)
    X = centers[y] + rng.normal(size=(600, 4))
    rows = [(i, [float(v) for v in X[i]], int(y[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "file_id long, features array<double>, label int")
    train, val = df.where("file_id % 5 != 0"), df.where("file_id % 5 = 0")
    W, b, hist = api.fit_classifier(train, val, 3, epochs=2, batch_size=64, lr=0.05, world_size=2)
    assert hist[-1]["val_acc"] > 0.8 and hist[-1]["val_loss"] < hist[0]["val_loss"] + 1e-9
    W2, b2, ev = api.fit_head(train, val, 3)
    assert ev["val_acc"] > 0.8
    scored = api.score(val, lambda A: A @ W2.T + b2, 3, keep=("file_id", "label"))
    out = api.evaluate(scored.select("logits", "label")).first()
    assert abs(out.val_acc - ev["val_acc"]) < 1e-12
    assert api.evaluate(scored, ["label"]).count() == 3
    assert scored.select(api.predict_class().alias("p")).where(F.col("p").isNull()).count() == 0


def test_decode_folder_and_extract_archives(spark, scratch):
    import io
    import os
    import zipfile

    from pngs import encode_png

    # Made-up image folder and archive for the test.
    img = np.random.default_rng(2).integers(0, 256, size=(3, 5, 3))
    p = os.path.join(scratch, "imgs", "train", "cat", "a.png")
    os.makedirs(os.path.dirname(p))
    with open(p, "wb") as fh:
        fh.write(encode_png(img, 2, 8))
    rows = api.decode_images(os.path.join(scratch, "imgs"), spark=spark).collect()
    assert len(rows) == 1 and rows[0].ok and bytes(rows[0].data) == img.astype(np.uint8).tobytes()

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("top/train/cat/b.png", b"made-up bytes")
        z.writestr("../escape.txt", b"rejected")
    arch = spark.createDataFrame([(7, "s3a://made-up/a.zip", buf.getvalue())], "archive_id long, uri string, content binary")
    dest = os.path.join(scratch, "unpacked")
    members = api.extract_archives(arch, dest).collect()
    assert [m.member for m in members] == ["top/train/cat/b.png"]
    assert open(os.path.join(dest, "7", "top", "train", "cat", "b.png"), "rb").read() == b"made-up bytes"
    assert not os.path.exists(os.path.join(scratch, "escape.txt"))
