"""The three classifiers side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.evaluation import accuracy_report
from rentscope.operators.features import RATING_LABELS
from rentscope.plans import bayes, neighbours, trees


def classifier_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the neighbour, Bayes and tree classifiers per split, with its exact interval and three tests.

    The neighbour model has no errors of its own training rows, so it is judged on validation rows only.
    """
    count = lambda rows, actual: rows.groupBy("split", F.col(actual).cast("string").alias("actual"), F.col("predicted").cast("string").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    found = {
        "neighbours": (count(neighbours.predictions(spark, folder, [6]).withColumn("split", F.lit("valid")), "actual"), ("false", "true"), ("valid",)),
        "bayes": (count(bayes.judged_rows(spark, folder), "instant_bookable"), ("f", "t"), ("train", "valid")),
        "tree": (trees.tree_confusion_report(spark, folder), RATING_LABELS, ("train", "valid")),
    }
    reports = []
    for model, (counts, classes, splits) in found.items():
        # One row per split and class pair.
        rows = counts.collect()
        for split in splits:
            pairs = {(r["actual"], r["predicted"]): r["rows"] for r in rows if r["split"] == split}
            reports.append({"model": model, "split": split, **accuracy_report(pairs, classes)})
    schema = (
        "model string, split string, rows long, correct long, accuracy double, accuracy_low double, accuracy_high double, "
        "no_information_rate double, p_better double, kappa double, mcnemar_p double"
    )
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in reports], schema)
