"""Chart and map tables over current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.functions.columns import flag
from rentscope.operators import charts
from rentscope.plans.common import current


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of review counts per room type."""
    cur = current(spark, folder, ["room_type", "number_of_reviews"])
    return charts.box_stats(cur, "room_type", "number_of_reviews")


def stacked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Superhost segments stacked within each room type: false, true, then unknown."""
    cur = current(spark, folder, ["room_type", "host_is_superhost"])
    cur = cur.withColumn("host_is_superhost", flag("host_is_superhost"))
    return charts.stacked_counts(cur, "room_type", "host_is_superhost", [False, True])


def density_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of review rating per room type on a shared 512-point grid."""
    cur = current(spark, folder, ["room_type", "review_scores_rating"])
    return charts.density_by_group(cur, "room_type", "review_scores_rating", 512)


def grouped_bar_values(spark: SparkSession, folder: str) -> DataFrame:
    """Review totals and maxima by bedroom count and room type."""
    cur = current(spark, folder, ["bedrooms", "room_type", "number_of_reviews"])
    return charts.grouped_bar_values(cur, "bedrooms", "room_type", "number_of_reviews", "reviews")


def facet_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each superhost status within each room type."""
    cur = current(spark, folder, ["room_type", "host_is_superhost"])
    cur = cur.withColumn("host_is_superhost", flag("host_is_superhost"))
    return charts.facet_proportions(cur, "room_type", "host_is_superhost")


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One coloured marker per current listing."""
    cur = current(spark, folder, ["latitude", "longitude", "room_type"])
    return charts.map_markers(cur, "id", "latitude", "longitude", "room_type")
