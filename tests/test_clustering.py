"""k-means: known answers, nearest-centre property and restarts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import features


def test_gaps_are_filled_from_listings_alike(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, None), ("a", None, None), ("b", float("nan"), None), (None, 9.0, None), (None, None, None)], "g string, x double, y int")
    got = [(r.g or "", r.x, r.y) for r in features.fill_from_alike(df, ["x", "y"], ["g"]).collect()]
    assert sorted(got) == [("", 9.0, 0.0), ("", 9.0, 0.0), ("a", 1.0, 0.0), ("a", 1.0, 0.0), ("a", 3.0, 0.0), ("b", 3.0, 0.0)]


def test_filling_gaps_leaves_a_large_group_spread_out(spark):
    df = spark.range(400, numPartitions=4).selectExpr("'a' as g", "if(id % 2 = 0, double(id), null) as x")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filled = features.fill_from_alike(df, ["x"], ["g"])
        assert filled.select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
