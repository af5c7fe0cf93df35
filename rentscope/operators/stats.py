"""Correlations and two-group t-tests, each one aggregate over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.distributions import t_two_sided_udf


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair: sample Pearson correlation.

    A pair is null if either column has a null, or if either is constant.
    Uses Spark's stable one-pass covariance and SD aggregates.
    """
    n = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_c{i}"), F.stddev_samp(v).alias(f"_s{i}")]
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"_v{i}_{j}"))
    row = df.agg(*aggs)
    pairs = []
    for i in range(n):
        for j in range(n):
            a, b = min(i, j), max(i, j)
            complete = (F.col(f"_c{i}") == F.col("_n")) & (F.col(f"_c{j}") == F.col("_n"))
            r = F.try_divide(F.col(f"_v{a}_{b}"), F.col(f"_s{i}") * F.col(f"_s{j}"))
            ok = complete & (F.col(f"_s{i}") > 0) & (F.col(f"_s{j}") > 0)
            pairs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.when(ok, r).alias("r")))
    return row.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def welch_screen(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Welch two-sample t-test of each column between ``group`` true and false, nulls skipped.

    ``(feature, n_true, n_false, t, df, p)``; p is two-sided.
    """
    g = F.col(group)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        for side, cond in (("t", g), ("f", ~g)):
            x = F.when(cond, v)
            aggs += [
                F.count(x).alias(f"_n{side}{i}"),
                F.avg(x).alias(f"_m{side}{i}"),
                F.var_samp(x).alias(f"_v{side}{i}"),
            ]
    row = df.agg(*aggs)
    parts = []
    for i, c in enumerate(cols):
        parts.append(
            F.struct(
                F.lit(c).alias("feature"),
                *[F.col(f"_{k}{s}{i}").alias(f"{k}{s}") for k in ("n", "m", "v") for s in ("t", "f")],
            )
        )
    long = row.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
    se2_t = F.col("vt") / F.col("nt")
    se2_f = F.col("vf") / F.col("nf")
    se = F.sqrt(se2_t + se2_f)
    t = F.try_divide(F.col("mt") - F.col("mf"), se)
    dof = F.try_divide(
        (se2_t + se2_f) * (se2_t + se2_f),
        se2_t * se2_t / (F.col("nt") - 1) + se2_f * se2_f / (F.col("nf") - 1),
    )
    tested = long.select(
        "feature", F.col("nt").alias("n_true"), F.col("nf").alias("n_false"), t.alias("t"), dof.alias("df")
    )
    return tested.withColumn("p", t_two_sided_udf(F.col("t"), F.col("df")))
