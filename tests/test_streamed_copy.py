"""Streamed copies go on after a stop: each file is written once."""

import os

from skiff.streaming.copying import copied_files, copy_arrived, copy_batch


def test_repeated_batches_and_lost_tasks_write_nothing_twice(spark, scratch):
    arrivals, dest, state = (os.path.join(scratch, name) for name in ("arrivals", "dest", "state"))

    def arrive(rows):
        found = spark.createDataFrame(rows, "rel_path string, content binary")
        found.coalesce(1).write.mode("append").parquet(arrivals)
        return found

    first = arrive([("a/1.txt", b"one"), ("a/2 %20.txt", None)])
    copy_arrived(spark, arrivals, dest, state)
    written = os.stat(f"{dest}/a/1.txt").st_ino
    copy_batch(first, 0, dest, state)
    # A task that was lost after it wrote its file, before the batch was noted.
    os.makedirs(f"{dest}/b")
    with open(f"{dest}/b/3.txt", "wb") as file:
        file.write(b"three")
    early = os.stat(f"{dest}/b/3.txt").st_ino
    arrive([("b/3.txt", b"three"), ("b/4.txt", b"four")])
    copy_arrived(spark, arrivals, dest, state)
    copy_arrived(spark, arrivals, dest, state)
    rows = sorted((r.rel_path, r["size"], r.n_copies) for r in copied_files(spark, dest, state).collect())
    assert rows == [("a/1.txt", 3, 1), ("a/2 %20.txt", 0, 1), ("b/3.txt", 5, 1), ("b/4.txt", 4, 1)]
    assert (os.stat(f"{dest}/a/1.txt").st_ino, os.stat(f"{dest}/b/3.txt").st_ino) == (written, early)
