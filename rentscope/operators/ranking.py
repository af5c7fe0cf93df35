"""Exact global row ranks without a single-partition window.

Rows are range-partitioned on the order keys and sorted within partitions;
``monotonically_increasing_id`` then holds the partition number in its upper
bits and the position inside the partition in its lower 33 bits. The result
is checkpointed to the shared checkpoint folder so that the partition layout
is fixed, per-partition row counts (one row per partition) give each
partition's offset, and the rank is offset plus position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import checkpoint_root

_LOW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` must make the order total (end it with a unique key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = (
        df.repartitionByRange(n_parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = laid_out.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the offsets window is small.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        laid_out.withColumn("_part", part)
        .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(name, (F.col("_offset") + pos + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
