"""How good a classifier is, from counts of actual and predicted classes.

The counts are one row per class pair, whatever number of rows was predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.distributions import binomial_at_least, binomial_interval, chi_square_upper


def class_measures(counts: DataFrame, group: str, classes: Sequence[str]) -> DataFrame:
    """Each class against all others, per value of ``group``: counts, rates and predictive values.

    ``counts`` has ``<group>, actual, predicted, rows``. A zero denominator gives null.
    """
    is_actual, is_predicted = F.col("actual") == F.col("class"), F.col("predicted") == F.col("class")
    total = lambda which: F.sum(F.when(which, F.col("rows")).otherwise(0))
    found = (
        counts.withColumn("class", F.explode(F.array(*[F.lit(c) for c in classes])))
        .groupBy(group, "class")
        .agg(
            total(is_actual & is_predicted).alias("tp"),
            total(is_actual & ~is_predicted).alias("fn"),
            total(~is_actual & is_predicted).alias("fp"),
            total(~is_actual & ~is_predicted).alias("tn"),
        )
    )
    share = lambda part, other: F.try_divide(F.col(part), F.col(part) + F.col(other))
    sensitivity, specificity = share("tp", "fn"), share("tn", "fp")
    return found.select(
        group, "class", "tp", "fn", "fp", "tn",
        sensitivity.alias("sensitivity"),
        specificity.alias("specificity"),
        share("tp", "fp").alias("ppv"),
        share("tn", "fn").alias("npv"),
        F.try_divide(F.expr("tp + fn"), F.expr("tp + fn + fp + tn")).alias("prevalence"),
        ((sensitivity + specificity) / 2).alias("balanced_accuracy"),
    )


def _mcnemar(counts: dict[tuple, int], classes: Sequence) -> float | None:
    """McNemar's test over all class pairs; with two classes the difference is made one smaller."""
    total = 0.0
    pairs = list(combinations(classes, 2))
    for a, b in pairs:
        one, other = counts.get((a, b), 0), counts.get((b, a), 0)
        if one + other == 0:
            return None
        apart = abs(one - other)
        total += (apart - (len(pairs) == 1 and apart > 0)) ** 2 / (one + other)
    return round(chi_square_upper(total, len(pairs)), 12)


def accuracy_report(counts: dict[tuple, int], classes: Sequence) -> dict[str, float | int | None]:
    """Accuracy with its exact interval, and tests of it, from counts by ``(actual, predicted)``.

    ``no_information_rate`` is what always naming the commonest class gets right, ``p_better`` the
    probability of doing as well by that rate, and ``mcnemar_p`` tests whether errors go one way.
    """
    rows = sum(counts.values())
    correct = sum(counts.get((c, c), 0) for c in classes)
    if not rows:
        return {"rows": 0, "correct": 0}
    actual = [sum(counts.get((c, o), 0) for o in classes) for c in classes]
    predicted = [sum(counts.get((o, c), 0) for o in classes) for c in classes]
    chance = sum(a * p for a, p in zip(actual, predicted))
    low, high = binomial_interval(correct, rows)
    base = max(actual) / rows
    return {
        "rows": rows,
        "correct": correct,
        "accuracy": correct / rows,
        "accuracy_low": low,
        "accuracy_high": high,
        "no_information_rate": base,
        "p_better": round(binomial_at_least(correct, rows, base), 12),
        "kappa": None if chance == rows**2 else (correct * rows - chance) / (rows**2 - chance),
        "mcnemar_p": _mcnemar(counts, classes),
    }
