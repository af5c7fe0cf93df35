"""Nearest-neighbour queries: TV-or-Wifi from six scaled listing numbers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import tv_or_wifi
from rentscope.operators import features, neighbours
from rentscope.operators.split import train_valid_split
from rentscope.plans.common import analysis
from rentscope.sources.tables import read_table

# Features of the TV-or-Wifi neighbour model.
KNN_FEATURES = [
    "host_total_listings_count", "accommodates", "beds", "price", "number_of_reviews",
    "calculated_host_listings_count_entire_homes",
]


def _complete(df: DataFrame) -> DataFrame:
    keep = None
    for c in KNN_FEATURES:
        keep = F.col(c).isNotNull() if keep is None else keep & F.col(c).isNotNull()
    return df.filter(keep)


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows with all six features, the TV-or-Wifi label and the split, features scaled by training rows."""
    rows = _complete(analysis(spark, folder, [*KNN_FEATURES, "amenities"]))
    rows = train_valid_split(rows.withColumn("label", tv_or_wifi("amenities")).drop("amenities"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return features.standardize(rows, KNN_FEATURES, rows.filter(F.col("split") == "train"))


def _search(spark: SparkSession, folder: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows = labelled_rows(spark, folder)
    train = rows.filter(F.col("split") == "train")
    valid = rows.filter(F.col("split") == "valid")
    found = neighbours.knn_join(valid, train, KNN_FEATURES, k)
    return rows, found


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve nearest training listings of each validation listing."""
    _, found = _search(spark, folder, 12)
    return found.select(F.col("query_id").alias("id"), "rank", "neighbour_id", "distance")


def predictions(spark: SparkSession, folder: str, ks) -> DataFrame:
    """``query_id, k, predicted, share, actual`` of every validation listing, for each number of neighbours in ``ks``."""
    rows, found = _search(spark, folder, max(ks))
    votes = neighbours.vote(found, rows, "label", ks=ks)
    actual = rows.filter(F.col("split") == "valid").select(F.col("id").alias("query_id"), F.col("label").alias("actual"))
    return votes.join(actual, "query_id")


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """TV-or-Wifi prediction of each validation listing by its six nearest training listings."""
    pred = predictions(spark, folder, [6])
    return pred.select(F.col("query_id").alias("id"), "actual", "predicted", "share")


def _accuracy(pred: DataFrame) -> DataFrame:
    return pred.groupBy("k").agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))


def knn_accuracy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy for every k from 1 to 12, from one search at k = 12."""
    return _accuracy(predictions(spark, folder, list(range(1, 13))))


def amenity_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scale six listing numbers, predict TV or Wifi by nearest neighbours, and report accuracy for k = 3 and 6."""
    return _accuracy(predictions(spark, folder, [3, 6]))


def confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and measures of six-neighbour predictions, false as the positive class."""
    return neighbours.confusion_report(predictions(spark, folder, [6]), "actual", "predicted", positive=False)


def _scenario_search(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The analysis rows with all features, and the six nearest of them for each what-if scenario."""
    rows = _complete(analysis(spark, folder, [*KNN_FEATURES, "amenities"])).persist(StorageLevel.MEMORY_AND_DISK)
    stats = features.scaling_stats(rows, KNN_FEATURES)
    scale = {c: features.scaled(c, *stats[c]) for c in KNN_FEATURES}
    scenarios = _complete(read_table(spark, folder, "what_if").select("scenario_id", *KNN_FEATURES)).withColumns(scale)
    train = rows.drop("amenities").withColumns(scale)
    return rows, neighbours.knn_join(scenarios, train, KNN_FEATURES, 6, "scenario_id")


def scenario_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """TV-or-Wifi vote of the six nearest analysis listings of each what-if scenario."""
    rows, found = _scenario_search(spark, folder)
    votes = neighbours.vote(found, rows.withColumn("label", tv_or_wifi("amenities")), "label", ks=[6])
    return votes.select(F.col("query_id").alias("scenario_id"), "predicted", "share")


def scenario_neighbour_records(spark: SparkSession, folder: str) -> DataFrame:
    """The listings that vote on each what-if scenario, nearest first, with their own features and amenities."""
    rows, found = _scenario_search(spark, folder)
    return found.join(rows, F.col("neighbour_id") == F.col("id")).select(
        F.col("query_id").alias("scenario_id"), "rank", "id", "distance", *KNN_FEATURES, "amenities",
        tv_or_wifi("amenities").alias("tv_or_wifi"),
    )
