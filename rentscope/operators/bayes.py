"""Categorical naive Bayes as grouped counts and joins.

Fitting unpivots the feature columns into ``(feature, value, label)`` rows and
counts them (partial aggregate, one shuffle). Scoring unpivots the rows to
score, joins the share table on ``(feature, value)`` and multiplies shares per
``(row, label)``. Shares are unsmoothed; a zero share counts as ``zero_share``
and a null or unseen value is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIOR = "(prior)"
ZERO_SHARE = 0.001


def _long(df: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    return (
        df.select(*keep, F.explode(F.array(*pairs)).alias("_p"))
        .select(*keep, "_p.feature", "_p.value")
        .filter(F.col("value").isNotNull())
    )


def fit(train: DataFrame, label: str, features: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """``(feature, value, label, share)``; priors are rows with feature '(prior)' and a null value.

    share = training rows with the value and the label / training rows with
    the label. A value seen with any label gets a row for every label, 0 where
    it was never seen with that label.
    """
    rows = train.select(*features, F.col(label).cast("string").alias("label"))
    label_counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n_label"))
    counts = _long(rows, ["label"], features).groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("_n"))
    grid = counts.select("feature", "value").distinct().withColumn(
        "label", F.explode(F.array(*[F.lit(v) for v in labels]))
    )
    shares = (
        grid.join(counts, ["feature", "value", "label"], "left")
        .join(label_counts, "label")
        .select("feature", "value", "label", (F.coalesce(F.col("_n"), F.lit(0)) / F.col("_n_label")).alias("share"))
    )
    # One row per label: the window spans the label table only.
    priors = label_counts.select(
        F.lit(PRIOR).alias("feature"),
        F.lit(None).cast("string").alias("value"),
        "label",
        (F.col("_n_label") / F.sum("_n_label").over(Window.partitionBy())).alias("share"),
    )
    return shares.unionByName(priors)


def scores(model: DataFrame, rows: DataFrame, key: str, features: Sequence[str], labels: Sequence[str],
           zero_share: float = ZERO_SHARE) -> DataFrame:
    """``(key, label, score)``: prior times the product of the row's shares per label."""
    shares = model.filter(F.col("feature") != PRIOR)
    priors = model.filter(F.col("feature") == PRIOR).select("label", F.col("share").alias("_prior"))
    long = _long(rows, [key], features)
    matched = long.join(shares, ["feature", "value"]).select(
        key, "label", F.when(F.col("share") == 0, F.lit(zero_share)).otherwise(F.col("share")).alias("_s")
    )
    products = matched.groupBy(key, "label").agg(F.product("_s").alias("_prod"))
    every = rows.select(key).withColumn("label", F.explode(F.array(*[F.lit(v) for v in labels])))
    return (
        every.join(products, [key, "label"], "left")
        .join(priors, "label")
        .select(key, "label", (F.col("_prior") * F.coalesce(F.col("_prod"), F.lit(1.0))).alias("score"))
    )


def predict(scored: DataFrame, key: str, positive: str, negative: str) -> DataFrame:
    """``(key, predicted, p_positive, p_negative)``; ties go to ``negative``."""
    wide = scored.groupBy(key).agg(
        F.max(F.when(F.col("label") == positive, F.col("score"))).alias("_sp"),
        F.max(F.when(F.col("label") == negative, F.col("score"))).alias("_sn"),
    )
    total = F.col("_sp") + F.col("_sn")
    return wide.select(
        key,
        F.when(F.col("_sp") > F.coalesce("_sn", F.lit(0.0)), F.lit(positive)).otherwise(F.lit(negative)).alias("predicted"),
        F.try_divide(F.col("_sp"), total).alias("p_positive"),
        F.try_divide(F.col("_sn"), total).alias("p_negative"),
    )
