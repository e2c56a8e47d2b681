"""The size-checked join gives the same rows whether it broadcasts or salts."""

from pyspark.sql import functions as F

from skiff.operators.joins import join_small


def test_salted_fallback_equals_broadcast(spark):
    # A hot key: most big rows share key 0.
    big = spark.range(0, 5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(0).alias("k"),
                                      F.col("id").alias("v"))
    small = spark.createDataFrame([(k, f"t{k}") for k in range(7)] + [(0, "t0b")], "k long, name string")
    a = sorted(join_small(big, small, "k", salt_cols=["v"]).collect())
    b = sorted(join_small(big, small, "k", salt_cols=["v"], max_rows=0, buckets=8).collect())
    c = sorted(big.join(small, "k").collect())
    assert a == b == c
    left = sorted(join_small(big, small.where("k > 3"), "k", how="left", salt_cols=["v"], max_rows=0).collect())
    assert left == sorted(big.join(small.where("k > 3"), "k", "left").collect())
