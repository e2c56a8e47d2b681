"""Archive reading on zip, tar and tar.gz bytes the test builds, with escaping and repeated names."""

import hashlib
import io
import tarfile
import zipfile

import numpy as np

from pngs import encode_png
from skiff.operators.images import resize
from skiff.plans.datasets import prepare_archive_images


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in members:
            z.writestr(name, body)
    return buf.getvalue()


def make_tar(members, gz):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as t:
        for name, body in members:
            info = tarfile.TarInfo(name)
            if body is None:
                info.type = tarfile.DIRTYPE
                t.addfile(info)
            else:
                info.size = len(body)
                t.addfile(info, io.BytesIO(body))
    return buf.getvalue()


def test_archived_images_are_normalised_by_their_own_pixels(spark, scratch):
    rng = np.random.default_rng(3)
    pixels = [rng.integers(0, 256, size=(h, 6, 3)) for h in (4, 5, 6, 7)]
    old, oak, ash, val = (encode_png(p, 2) for p in pixels)
    tgz = make_tar([("top/train/oak/a.png", old), ("top/val/elm/b.PNG", val), ("top/train/oak/a.png", oak), ("top/train/oak/cut.png", oak[:40])], gz=True)
    archives = spark.createDataFrame([
        (1, "x/one.tgz", tgz), (2, "x/two.zip", make_zip([("t/train/ash/c.png", ash), ("t/../ash/d.png", ash), ("note.txt", b"n")])),
        (3, "x/cut.tgz", tgz[:50]), (4, "x/none.rar", b""),
    ], "archive_id long, uri string, content binary")
    rows = {(r.archive_id, r.member): r for r in prepare_archive_images(archives, f"{scratch}/out").collect()}
    train = np.concatenate([p.reshape(-1, 3) for p in pixels[1:3]]) / 255
    expected = {(1, "top/train/oak/a.png"): ("train", 1, pixels[1]), (2, "t/train/ash/c.png"): ("train", 0, pixels[2]),
                (1, "top/val/elm/b.PNG"): ("val", None, pixels[3])}
    assert rows.keys() == expected.keys()
    for key, (split, label, image) in expected.items():
        tensor = ((resize(image, 224, 224) / 255 - train.mean(0)) / train.std(0)).transpose(2, 0, 1).ravel()
        assert (rows[key].split, rows[key].label) == (split, label) and np.allclose(rows[key].tensor, tensor, atol=1e-5)
    left = {(r.archive_id, r.member) for r in spark.read.parquet(f"{scratch}/out/left_out").collect()}
    assert left == {(1, "top/train/oak/cut.png"), (3, None), (4, None)}
