"""Tables behind charts and maps: box plots, stacked bars, densities, pies, markers.

Each chart table is an aggregate of the listings; windows run only over the
aggregated rows (a handful per group), never over raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.profiling import grouped_value_counts, quantiles_from_counts

# Marker colour of each room type on the listing map.
ROOM_COLOURS = {"Entire home/apt": "green", "Private room": "red", "Shared room": "blue"}


def box_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers (extreme values inside the fences) and outlier count."""
    counts = grouped_value_counts(df, group, value)
    qs = quantiles_from_counts(counts, [group], [0.25, 0.5, 0.75])
    q1, q3 = F.col("q")[0], F.col("q")[2]
    fences = qs.select(
        group,
        q1.alias("q1"),
        F.col("q")[1].alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("_lo"),
        (q3 + F.lit(k) * (q3 - q1)).alias("_hi"),
    )
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # One fence row per group: the group table is small.
    return (
        counts.join(F.broadcast(fences), group)
        .groupBy(group, "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
        )
    )


def stacked_counts(df: DataFrame, x: str, fill: str, order: list) -> DataFrame:
    """Rows per (x, fill) with stacked segment bounds in the given fill order (null last)."""
    counts = df.groupBy(x, fill).agg(F.count(F.lit(1)).alias("listings"))
    pos = F.lit(len(order))
    for i, v in reversed(list(enumerate(order))):
        pos = F.when(F.col(fill) == F.lit(v), F.lit(i)).otherwise(pos)
    counts = counts.withColumn("_pos", F.when(F.col(fill).isNull(), F.lit(len(order))).otherwise(pos))
    earlier = Window.partitionBy(x).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    y_low = F.coalesce(F.sum("listings").over(earlier), F.lit(0)).cast("bigint")
    return counts.select(
        x, fill, "listings", y_low.alias("y_low"), (y_low + F.col("listings")).cast("bigint").alias("y_high")
    )


def facet_proportions(df: DataFrame, facet: str, category: str) -> DataFrame:
    """Rows per (facet, category), null its own category, and the share within the facet."""
    counts = df.groupBy(facet, category).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(facet))
    return counts.select(facet, category, "listings", (F.col("listings") / total).alias("share"))


def grouped_bar_values(df: DataFrame, x: str, fill: str, y: str, label: str) -> DataFrame:
    """Rows, total and maximum of ``y`` per (x, fill); nulls form their own groups.

    Unaggregated dodged bars overlap, so a chart shows the maximum; the total
    is the stacked height. The result columns are ``total_<label>`` and ``max_<label>``.
    """
    return df.groupBy(x, fill).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(y).cast("bigint").alias(f"total_{label}"),
        F.max(y).alias(f"max_{label}"),
    )


def density_by_group(df: DataFrame, group: str, value: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on one shared grid of ``points`` points.

    Bandwidth per group is 0.9 min(SD, IQR / 1.34) n^(-1/5) with the sample SD
    and interpolated quartiles (SD alone when the IQR is 0); groups with fewer
    than two values are dropped, and a group whose values are all equal has null
    densities. The grid spans the smallest to the largest
    value over the kept groups. The sum runs over distinct values weighted by
    their counts, so the work is distinct values times grid points.
    """
    counts = grouped_value_counts(df, group, value)
    moments = counts.groupBy(group).agg(
        F.sum("cnt").alias("_n"),
        F.sum(F.col("value") * F.col("cnt")).alias("_s1"),
        F.sum(F.col("value") * F.col("value") * F.col("cnt")).alias("_s2"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75)), F.col("cnt")).alias("_q"),
    )
    mean = F.col("_s1") / F.col("_n")
    var = F.greatest((F.col("_s2") - F.col("_n") * mean * mean) / (F.col("_n") - 1), F.lit(0.0))
    sd = F.sqrt(var)
    iqr = (F.col("_q")[1] - F.col("_q")[0]) / F.lit(1.34)
    spread = F.when(iqr > 0, F.least(sd, iqr)).otherwise(sd)
    bw = F.lit(0.9) * spread * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    # Equal values have no spread, whatever rounding leaves of it.
    bw = F.when(F.col("_min") < F.col("_max"), bw)
    stats = moments.filter(F.col("_n") >= 2).select(group, "_n", "_min", "_max", bw.alias("_h"))
    # One row per kept group: the window spans the small group table only.
    everything = Window.partitionBy()
    stats = stats.withColumn("_lo", F.min("_min").over(everything)).withColumn(
        "_hi", F.max("_max").over(everything)
    )
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    grid = F.explode(F.sequence(F.lit(1), F.lit(points)))
    # Groups are few, so the group statistics table is broadcast.
    pairs = counts.join(F.broadcast(stats), group).select(
        group, "value", "cnt", "_n", "_h", "_lo", step.alias("_step"), grid.alias("point")
    )
    x = F.col("_lo") + (F.col("point") - 1) * F.col("_step")
    z = (x - F.col("value")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (
        pairs.groupBy(group, "point", "_n", "_h", "_lo", "_step")
        .agg(F.sum(F.col("cnt") * phi).alias("_k"))
        .select(
            group,
            F.col("point").cast("int").alias("point"),
            x.alias("x"),
            F.try_divide(F.col("_k"), F.col("_n") * F.col("_h")).alias("density"),
        )
    )


def map_markers(df: DataFrame, key: str, lat: str, lon: str, category: str, colours: dict = ROOM_COLOURS) -> DataFrame:
    """One marker per row with its colour; a category without a colour gets null."""
    colour = None
    for name, c in colours.items():
        colour = (F.when(F.col(category) == F.lit(name), F.lit(c)) if colour is None
                  else colour.when(F.col(category) == F.lit(name), F.lit(c)))
    return df.select(key, lat, lon, category, colour.alias("colour"))
