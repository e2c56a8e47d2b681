"""Images decoded by Spark's image source, from files that the tests encode."""

import struct

import numpy as np
import pytest

from pngs import encode_png
from skiff.operators.images import decode_images
from skiff.plans.datasets import publish_images
from skiff.sources.stored_images import read_stored_images

RNG = np.random.default_rng(7)


def grey_jpeg(shades: list[int]) -> bytes:
    """A baseline JPEG of one row of 8 x 8 blocks, each in one shade of grey."""

    def segment(marker: int, body: bytes) -> bytes:
        return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body

    bits, last = "", 0
    for shade in shades:
        change, last = 8 * (shade - 128) - last, 8 * (shade - 128)
        size = abs(change).bit_length()
        bits += f"{size:04b}" + (f"{change if change > 0 else change + 2 ** size - 1:0{size}b}" if size else "") + "0"
    bits += "1" * (-len(bits) % 8)
    scan = bytes(int(bits[i:i + 8], 2) for i in range(0, len(bits), 8)).replace(b"\xff", b"\xff\0")
    return (
        b"\xff\xd8" + segment(0xDB, bytes(1) + bytes([1] * 64)) + segment(0xC0, struct.pack(">BHHB", 8, 8, 8 * len(shades), 1) + b"\1\x11\0")
        + segment(0xC4, b"\0" + bytes([0, 0, 0, 12] + [0] * 12) + bytes(range(12))) + segment(0xC4, b"\x10" + bytes([1] + [0] * 15) + b"\0")
        + segment(0xDA, b"\1\1\0\0\x3f\0") + scan + b"\xff\xd9"
    )


def bmp(img: np.ndarray) -> bytes:
    h, w, _ = img.shape
    rows = b"".join(row[:, ::-1].tobytes() + bytes(-3 * w % 4) for row in img[::-1])
    return struct.pack("<2sIIIIiiHHIIiiII", b"BM", 54 + len(rows), 0, 54, 40, w, h, 1, 24, 0, len(rows), 0, 0, 0, 0) + rows


def decoded(spark, contents):
    rows = spark.createDataFrame(list(enumerate(contents)), "file_id long, content binary")
    found = {r.file_id: r for r in decode_images(rows, on_error="mark").collect()}
    assert sorted(found) == list(range(len(contents)))
    return [found[i] for i in range(len(contents))]


def test_every_format_gives_its_pixels(spark):
    rgb = RNG.integers(0, 256, size=(9, 13, 3)).astype(np.uint8)
    grey = RNG.integers(0, 256, size=(5, 6, 1)).astype(np.uint8)
    rgba = RNG.integers(0, 256, size=(4, 4, 4)).astype(np.uint8)
    palette, index = RNG.integers(0, 256, size=(4, 3)).astype(np.uint8), RNG.integers(0, 4, size=(6, 5, 1))
    shades = np.repeat(np.array([0, 200, 128, 255, 7]), 8)
    cases = [
        (encode_png(rgb, 2), rgb, False), (encode_png(rgb, 2, interlace=1), rgb, False), (encode_png(grey, 0), np.repeat(grey, 3, axis=2), True),
        (encode_png(rgba, 6), rgba[..., :3], True), (encode_png(index, 3, 2, palette=palette), palette[index[..., 0]], True), (bmp(rgb), rgb, False),
        (grey_jpeg([0, 200, 128, 255, 7]), np.broadcast_to(shades[None, :, None], (8, 40, 3)).astype(np.uint8), True),
    ]
    for row, (_, pixels, converted) in zip(decoded(spark, [c[0] for c in cases]), cases):
        assert row.ok and (row.height, row.width) == pixels.shape[:2] and row.converted == converted
        assert bytes(row.data) == pixels.tobytes()


def test_cut_files_and_other_bytes_are_marked(spark):
    # Deliberately cut short, or made up, for the test.
    img = RNG.integers(0, 256, size=(8, 8, 3)).astype(np.uint8)
    whole = [encode_png(img, 2), bmp(img), grey_jpeg([10, 20])]
    bad = [w[:-cut] for w in whole for cut in (1, 12, len(w) // 2)] + [b"", None, b"plain text\n", b"\xff\xd8\xff\xd9", b"BM", b"II*\0"]
    assert all(not r.ok and r.data is None and r.height is None for r in decoded(spark, bad))


def test_an_empty_table_and_a_strict_call(spark):
    assert decoded(spark, []) == []
    rows = spark.createDataFrame([(5, b"no image, made up for the test")], "file_id long, content binary")
    with pytest.raises(ValueError, match="file_id 5"):
        decode_images(rows)


def test_published_and_left_out_files_are_the_folder(spark, scratch):
    one, two = (encode_png(RNG.integers(0, 256, size=(4, 4, 3)), 2) for _ in range(2))
    files = spark.createDataFrame([
        (1, "val", "ash", "a.png", one), (2, "train", "oak", "b.PNG", one), (3, "train", "ash", "c.png", one), (4, "val", "ash", "d.jpg", two),
        (5, "train", "ash", "e.txt", two), (6, None, None, None, two), (7, "train", "elm", "f.png", b"cut"), (8, "val", "elm", "g.png", b"cut"),
        (9, "train", "elm", "no extension", two), (10, "train", "elm", "h.png", None),
    ], "file_id long, split string, class_name string, file_name string, content binary")
    kept = {(r.file_id, r.split, r.class_name, r.label) for r in publish_images(files, f"{scratch}/once", keep_copies=False).collect()}
    assert kept == {(2, "train", "oak", 0), (4, "val", "ash", None)}
    left = {r.file_id: r.reason for r in spark.read.parquet(f"{scratch}/once/left_out").collect()}
    assert left == {1: "repeated", 3: "repeated", 5: "bad_extension", 6: "no_class_folder", 7: "undecodable", 8: "undecodable",
                    9: "bad_extension", 10: "undecodable"}
    copies = {(r.file_id, r.label, len(r.data)) for r in publish_images(files, f"{scratch}/all", keep_copies=True).collect()}
    assert copies == {(1, 0, 48), (2, 1, 48), (3, 0, 48), (4, 0, 48)}


def test_many_small_images_share_tasks(spark):
    tasks = 4 * spark.sparkContext.defaultParallelism
    images = {i: RNG.integers(0, 256, (2, 3, 3), dtype=np.uint8) for i in range(tasks + 20)}
    files = spark.createDataFrame([(i, bytearray(encode_png(img, 2))) for i, img in images.items()], "file_id long, content binary")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4m")  # one small file for each part of the scan
    try:
        read = read_stored_images(files)
        assert read.rdd.getNumPartitions() == tasks
        found = {r.file_id: bytes(r.data) for r in read.collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {i: img[:, :, ::-1].tobytes() for i, img in images.items()}


def test_reading_images_generates_no_code_for_each(spark):
    files = spark.createDataFrame([(1, bytearray(encode_png(RNG.integers(0, 256, (2, 3, 3), dtype=np.uint8), 2)))], "file_id long, content binary")
    mode, zone = "spark.sql.codegen.factoryMode", "spark.sql.session.timeZone"
    before = spark.conf.get(mode)
    read = read_stored_images(files)
    assert read.sparkSession.conf.get(mode) == "NO_CODEGEN" and read.count() == 1
    assert read.sparkSession.conf.get(zone) == spark.conf.get(zone)
    assert spark.conf.get(mode) == before != "NO_CODEGEN"
