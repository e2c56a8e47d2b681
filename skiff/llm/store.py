"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.session import scratch_path

#: The largest join side to broadcast, and what a row of a few numbers takes in one.
BROADCAST_BYTES, ROW_BYTES = 64 << 20, 64


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it, and
    the optimiser knows its size, so it can tell whether a join side is small enough to
    broadcast.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if its row count proves it small.

    Joins with whole texts then leave the texts where they are. A larger table is joined by
    shuffling both sides.
    """
    return F.broadcast(df) if df.count() * ROW_BYTES <= BROADCAST_BYTES else df
