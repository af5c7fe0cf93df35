"""Instant-booking naive Bayes queries on the analysed neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import bayes
from rentscope.operators.neighbours import confusion_report
from rentscope.operators.split import train_valid_split
from rentscope.plans.common import analysis
from rentscope.sources.tables import read_table

# Categorical features of the instant-booking model, compared as text.
BAYES_FEATURES = ["property_type", "room_type", "accommodates", "bathrooms_text", "number_of_reviews"]
LABELS = ("t", "f")


def bayes_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows with a known instant-booking flag, features as text, and the split."""
    rows = analysis(spark, folder, [*BAYES_FEATURES, "instant_bookable"]).filter(
        F.col("instant_bookable").isin(*LABELS)
    )
    rows = rows.select("id", *[F.col(c).cast("string").alias(c) for c in BAYES_FEATURES], "instant_bookable")
    return train_valid_split(rows)


def _model_and_valid(spark: SparkSession, folder: str):
    rows = bayes_rows(spark, folder).cache()
    model = bayes.fit(rows.filter(F.col("split") == "train"), "instant_bookable", BAYES_FEATURES, LABELS)
    valid = rows.filter(F.col("split") == "valid")
    pred = bayes.predict(bayes.scores(model, valid, "id", BAYES_FEATURES, LABELS), "id", "t", "f")
    return model, valid, pred


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Priors and conditional value shares of the instant-booking model, from training rows."""
    rows = bayes_rows(spark, folder)
    return bayes.fit(rows.filter(F.col("split") == "train"), "instant_bookable", BAYES_FEATURES, LABELS)


def naive_bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted instant booking of each validation listing."""
    _, valid, pred = _model_and_valid(spark, folder)
    return valid.select("id", F.col("instant_bookable").alias("actual")).join(pred.select("id", "predicted"), "id")


def naive_bayes_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities of instant booking for each validation listing."""
    _, _, pred = _model_and_valid(spark, folder)
    return pred.select("id", F.col("p_positive").alias("p_true"), F.col("p_negative").alias("p_false"))


def instant_book_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes on training rows and report validation accuracy."""
    _, valid, pred = _model_and_valid(spark, folder)
    judged = valid.select("id", "instant_bookable").join(pred, "id")
    return judged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("instant_bookable") == F.col("predicted")).alias("correct"),
    ).select("rows", "correct", F.try_divide(F.col("correct"), F.col("rows")).cast("double").alias("accuracy"))


def judged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``id, split, instant_bookable, predicted`` of all rows, predicted by the model of the training rows."""
    rows = bayes_rows(spark, folder).cache()
    model = bayes.fit(rows.filter(F.col("split") == "train"), "instant_bookable", BAYES_FEATURES, LABELS)
    pred = bayes.predict(bayes.scores(model, rows, "id", BAYES_FEATURES, LABELS), "id", "t", "f")
    return rows.select("id", "split", "instant_bookable").join(pred.select("id", "predicted"), "id")


def bayes_confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and measures of predicted instant booking per split, ``'f'`` as the positive class.

    Training rows are predicted by the model that they trained, so the gap
    between the two rows shows how far it overfits.
    """
    judged = judged_rows(spark, folder).cache()
    # One aggregate per split, so a split without rows has a report too.
    train, valid = (
        confusion_report(judged.filter(F.col("split") == split), "instant_bookable", "predicted", positive="f")
        .select(F.lit(split).alias("split"), "*")
        for split in ("train", "valid")
    )
    return train.unionByName(valid)


def what_if_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every what-if scenario with the model trained on all analysis rows."""
    rows = bayes_rows(spark, folder)
    model = bayes.fit(rows, "instant_bookable", BAYES_FEATURES, LABELS)
    scenarios = read_table(spark, folder, "what_if").select(
        "scenario_id", *[F.col(c).cast("string").alias(c) for c in BAYES_FEATURES]
    )
    pred = bayes.predict(bayes.scores(model, scenarios, "scenario_id", BAYES_FEATURES, LABELS), "scenario_id", "t", "f")
    return pred.select(
        "scenario_id",
        F.col("p_positive").alias("p_true"),
        F.when(F.col("p_positive") > 0.5, F.lit("t")).otherwise(F.lit("f")).alias("predicted"),
    )
