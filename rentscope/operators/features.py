"""Feature scaling and rating classes.

Scaling statistics (a mean and a sample SD per column) are one aggregate;
the one-row result is model-sized, so it is collected and applied as
literals in a projection over every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.profiling import quantiles_from_counts


def scaling_stats(fit_on: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample SD of each column over its non-null values."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    row = fit_on.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scaled(c: str, mean: float | None, sd: float | None) -> F.Column:
    """(value - mean) / sd; null stays null, and a zero or undefined SD gives 0."""
    v = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if sd is None or sd == 0:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(float(mean))) / F.lit(float(sd))


def fill_from_alike(df: DataFrame, cols: Sequence[str], group: Sequence[str]) -> DataFrame:
    """``df`` with gaps (null or NaN) of number columns filled by the median of rows with the same ``group`` values.

    Where no such row has a value, the median of all rows is taken; a column without any value becomes 0.
    """
    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in cols}
    medians = lambda: [F.percentile_approx(number[c], 0.5, 1000).alias(f"_alike{i}") for i, c in enumerate(cols)]
    overall = df.agg(*medians()).first()
    alike = df.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(*medians())
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    filled = {c: F.coalesce(number[c], F.col(f"_alike{i}"), F.lit(overall[i]), F.lit(0.0)) for i, c in enumerate(cols)}
    # One row per group. Sent to all tasks, it leaves the rows where they are: a large group would fill one partition.
    return df.join(F.broadcast(alike), same, "left").select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale ``cols`` of ``df`` by the mean and sample SD of ``fit_on`` (``df`` itself by default)."""
    stats = scaling_stats(df if fit_on is None else fit_on, cols)
    return df.withColumns({c: scaled(c, *stats[c]) for c in cols})


# Rating class labels, lowest first.
RATING_LABELS = ("poor", "average", "good")


def equal_frequency_cuts(df: DataFrame, col: str, bins: int) -> list[float]:
    """Interpolated quantile cut points 0, 1/bins, ..., 1 of non-null values, equal cuts merged."""
    counts = (
        df.select(F.col(col).cast("double").alias("value"))
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("_all", F.lit(1))
    )
    probs = [i / bins for i in range(bins + 1)]
    row = quantiles_from_counts(counts, ["_all"], probs).first()
    if row is None:
        return []
    cuts: list[float] = []
    for v in row["q"]:
        if not cuts or v > cuts[-1]:
            cuts.append(float(v))
    return cuts


def bin_column(c: str, cuts: Sequence[float], labels: Sequence[str]) -> F.Column:
    """Label of the bin [a, b) holding the value; the last bin is closed; outside gives null."""
    v = F.col(c)
    expr = None
    for i in range(len(cuts) - 1):
        lo, hi = cuts[i], cuts[i + 1]
        last = i == len(cuts) - 2
        cond = (v >= F.lit(lo)) & ((v <= F.lit(hi)) if last else (v < F.lit(hi)))
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    return expr if expr is not None else F.lit(None).cast("string")


def rating_bins(df: DataFrame, col: str = "review_scores_rating", labels: Sequence[str] = RATING_LABELS) -> DataFrame:
    """``(label, lower, upper, rows)`` of equal-frequency bins; merged cuts drop labels from the end."""
    cuts = equal_frequency_cuts(df, col, len(labels))
    spark = df.sparkSession
    if len(cuts) < 2:
        return spark.createDataFrame([], "label string, lower double, upper double, rows bigint")
    bounds = spark.createDataFrame(
        [(labels[i], cuts[i], cuts[i + 1]) for i in range(len(cuts) - 1)], "label string, lower double, upper double"
    )
    counted = (
        df.select(bin_column(col, cuts, labels).alias("label"))
        .filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return bounds.join(counted, "label", "left").select(
        "label", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
