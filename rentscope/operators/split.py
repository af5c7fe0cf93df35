"""Exact, reproducible training/validation split.

The training rows are the ``floor(fraction * n)`` rows whose md5 of
``'<seed>:<key>'`` is smallest. The rule depends only on the keys, never on
partitioning or row order, so it gives the same split on any cluster.

Plan: a histogram of the first four hex digits of the hash (at most 65,536
rows, so it is broadcast by construction), cumulative counts over that small
table, and a rank only inside the one bucket that straddles the boundary.
No step sorts or windows the full table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import split_hash

SPLIT_SEED = 699
TRAIN_FRACTION = 0.6
_BUCKET_DIGITS = 4


def train_valid_split(
    df: DataFrame,
    key: str = "id",
    fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col`` = ``'train'`` or ``'valid'``; exactly floor(fraction * n) rows train."""
    frac = Fraction(str(fraction))
    hashed = df.withColumn("_h", split_hash(key, seed)).withColumn(
        "_b", F.substring("_h", 1, _BUCKET_DIGITS)
    )
    hist = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # The histogram has at most 16^4 rows, so an unpartitioned window over it is bounded.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_cnt").over(Window.partitionBy()))
        .withColumn(
            "_quota",
            F.expr(f"CAST(_total * {frac.numerator} DIV {frac.denominator} AS BIGINT)"),
        )
    )
    joined = hashed.join(F.broadcast(hist), "_b")
    inside = F.col("_before") + F.col("_cnt") <= F.col("_quota")
    outside = F.col("_before") >= F.col("_quota")
    settled = joined.filter(inside | outside).withColumn(
        split_col, F.when(inside, F.lit("train")).otherwise(F.lit("valid"))
    )
    boundary = joined.filter(~(inside | outside))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    boundary = boundary.withColumn(
        split_col,
        F.when(F.col("_before") + rank <= F.col("_quota"), F.lit("train")).otherwise(F.lit("valid")),
    )
    drop = ["_h", "_b", "_cnt", "_before", "_total", "_quota"]
    return settled.unionByName(boundary).drop(*drop)
