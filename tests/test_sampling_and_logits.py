"""Order, shards and batches of samples; logit expressions on hand-made rows."""

import math

from pyspark.sql import functions as F
from skiff.functions.numbers import draw


def test_draw_matches_known_value(spark):
    v = spark.range(1).select(draw(42, 0, F.lit(7), "flip").alias("u")).first().u
    assert v == 295573247 / 2 ** 32
