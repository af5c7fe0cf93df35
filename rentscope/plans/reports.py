"""Report queries over current listings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import flag
from rentscope.operators import reports
from rentscope.plans.common import analysis, current
from rentscope.sources.tables import read_table


def price_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type: current listings and their mean parsed nightly price."""
    return reports.price_by_type(current(spark, folder, ["property_type", "price"]))


def min_nights_top_types(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean minimum stay of the ten most frequent property types."""
    return reports.min_nights_top_types(current(spark, folder, ["property_type", "minimum_nights"]))


def scores_and_amenities(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type: rating range and the rounded mean amenity count."""
    cols = ["property_type", "review_scores_rating", "amenities"]
    return reports.scores_and_amenities(current(spark, folder, cols))


def internet_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type: listings offering internet and distinct hosts."""
    cols = ["property_type", "amenities", "host_id"]
    return reports.internet_by_type(current(spark, folder, cols))


def pets_by_type_and_room(spark: SparkSession, folder: str) -> DataFrame:
    """Pet-friendly current listings by property type and room type."""
    cols = ["property_type", "room_type", "amenities"]
    return reports.pets_by_type_and_room(current(spark, folder, cols))


def host_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts with ten or more current listings."""
    cols = ["host_id", "neighbourhood_cleansed", "host_total_listings_count"]
    return reports.host_listing_counts(current(spark, folder, cols))


def superhost_room_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Superhost status against room type, zero cells included."""
    cur = current(spark, folder, ["room_type", "host_is_superhost"])
    cur = cur.withColumn("host_is_superhost", flag("host_is_superhost"))
    return reports.cross_tab(cur, "room_type", "host_is_superhost", [True, False])


def top_priced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty current listings with the highest parsed price."""
    cols = ["price", "property_type", "neighbourhood_cleansed"]
    return reports.top_priced(current(spark, folder, cols), 20)


def accommodates_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings per guest capacity, capacities without listings as 0."""
    return reports.level_counts(current(spark, folder, ["accommodates"]), "accommodates")


def district_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and mean price per district of the neighbourhood table."""
    cur = current(spark, folder, ["neighbourhood_cleansed", "price"])
    return reports.district_summary(cur, read_table(spark, folder, "neighbourhoods"))


def amenity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per current listing: internet, TV-or-Wifi and pets flags, and the item count."""
    return reports.amenity_flags(current(spark, folder, ["amenities"]))


def encode_property_types(spark: SparkSession, folder: str) -> DataFrame:
    """Property types as ordered category levels with their listing counts."""
    return reports.encode_levels(current(spark, folder, ["property_type"]), "property_type")


def align_scenario_levels(spark: SparkSession, folder: str) -> DataFrame:
    """What-if property types mapped onto the levels of current listings."""
    levels = reports.encode_levels(current(spark, folder, ["property_type"]), "property_type")
    what_if = read_table(spark, folder, "what_if").select("scenario_id", "property_type")
    return reports.align_levels(what_if, "property_type", levels).select(
        "scenario_id", "property_type", "level"
    )


def restrict_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings of the analysed neighbourhood that carry a review rating."""
    cols = ["scrape_id", "host_id", "property_type", "review_scores_rating"]
    return analysis(spark, folder, cols).filter(F.col("review_scores_rating").isNotNull()).select(
        "id", *cols
    )
