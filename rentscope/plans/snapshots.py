"""Snapshot queries: cleaned rounds, current state, late and vanished rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import flag, parse_price
from rentscope.operators import quality, snapshots
from rentscope.operators.cleaning import clean_snapshot_columns
from rentscope.plans.common import listings
from rentscope.session import materialize, work_folder
from rentscope.sources.tables import read_table

CLEAN_COLUMNS = [
    "id", "scrape_id", "last_scraped", "host_id", "neighbourhood_cleansed", "property_type",
    "room_type", "accommodates", "bedrooms", "beds", "price", "minimum_nights",
    "number_of_reviews", "review_scores_rating", "reviews_per_month", "host_is_superhost",
    "instant_bookable",
]

CURRENT_STATE_COLUMNS = [
    "id", "scrape_id", "host_id", "neighbourhood_cleansed", "room_type", "price",
    "number_of_reviews", "availability_365",
]

# Columns whose gaps a listing's own earlier rounds can fill.
HISTORY_COLUMNS = [
    "neighbourhood_cleansed", "bedrooms", "beds", "first_review", "last_review", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "reviews_per_month",
]

# Terms of a listing whose changes the history table records.
TERMS = ["host_id", "room_type", "accommodates", "host_is_superhost", "instant_bookable"]


def write_clean_snapshots(rows: DataFrame, path: str) -> DataFrame:
    """Write one cleaned row per (id, scrape_id), partitioned by scrape round; return the written table."""
    cleaned = clean_snapshot_columns(snapshots.distinct_snapshots(rows))
    cleaned.write.mode("errorifexists").partitionBy("scrape_id").parquet(path)
    spark = rows.sparkSession
    return spark.read.schema(cleaned.schema).parquet(path).select(*cleaned.columns)


def clean_listing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, typed rows per listing and round, written partitioned by round."""
    table = write_clean_snapshots(listings(spark, folder), work_folder(spark, "clean_listing_snapshots"))
    return table.select(*CLEAN_COLUMNS)


def upsert_rounds(rows: DataFrame, store: str) -> DataFrame:
    """Merge each scrape round into a stored current-state table keyed by id.

    Each merge writes a new version of the table under ``store``; the last
    version is returned. Round ids are collected to order the merges; there
    are a handful of rounds, however large the rounds are.
    """
    spark = rows.sparkSession
    rounds = [r[0] for r in rows.select("scrape_id").distinct().orderBy("scrape_id").collect()]
    stored = None
    for i, rnd in enumerate(rounds):
        merged = snapshots.merge_newer(stored, rows.filter(F.col("scrape_id") == F.lit(rnd)))
        path = os.path.join(store, f"version={i:05d}")
        merged.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
    if stored is None:
        return rows.limit(0)
    return stored


def upsert_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing, merged round by round into a stored table."""
    rows = listings(spark, folder).select(*CURRENT_STATE_COLUMNS).withColumn("price", parse_price("price"))
    return upsert_rounds(rows, work_folder(spark, "current_listings")).select(*CURRENT_STATE_COLUMNS)


def late_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived after a newer round of the same listing had arrived."""
    rows = listings(spark, folder).select("id", "scrape_id", "ingested_at")
    return snapshots.late_rows(rows)


def delisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings present in a round and absent from the next round."""
    return snapshots.absent_next_round(listings(spark, folder).select("id", "scrape_id"))


def host_portfolio_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and scrape round: listings held, listings added and listings removed since the round before.

    Watches large managers: a host whose portfolio jumps or shrinks between
    rounds shows up here before it shows up in the current-state tables.
    """
    return snapshots.portfolio_changes(listings(spark, folder).select("host_id", "id", "scrape_id"))


def neighbourhood_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighbourhood and scrape round: listings, rated listings, mean rating and its change since the round before.

    Repeated deliveries of a listing count once. ``change`` is the mean
    rating minus the same neighbourhood's mean in its previous round (null
    in its first round). The window runs over the aggregated table, one row
    per neighbourhood and round.
    """
    rows = snapshots.distinct_snapshots(
        listings(spark, folder).select("id", "scrape_id", "neighbourhood_cleansed", "review_scores_rating")
    )
    per = rows.groupBy("neighbourhood_cleansed", "scrape_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("review_scores_rating").alias("rated"),
        F.avg("review_scores_rating").alias("mean_rating"),
    )
    previous = F.lag("mean_rating").over(Window.partitionBy("neighbourhood_cleansed").orderBy("scrape_id"))
    return per.withColumn("change", F.col("mean_rating") - previous)


def unknown_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood names of listing rows that the neighbourhood table does not know."""
    rows = snapshots.distinct_snapshots(listings(spark, folder).select("id", "scrape_id", "neighbourhood_cleansed"))
    names = read_table(spark, folder, "neighbourhoods")
    return snapshots.unmatched_names(rows, "neighbourhood_cleansed", names, "neighbourhood")


def fill_from_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings with gaps filled by the listing's own last known values.

    Run before any imputation, so that models guess only what was never observed.
    """
    return snapshots.last_known_values(listings(spark, folder), HISTORY_COLUMNS)


def listing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """History table of the listings' terms: which host, room type, capacity and flags held from which round to which."""
    rows = listings(spark, folder).select("id", "scrape_id", *TERMS)
    rows = rows.withColumns({c: flag(c) for c in ("host_is_superhost", "instant_bookable")})
    return materialize(snapshots.value_history(snapshots.distinct_snapshots(rows), TERMS), "listing_history")


def snapshot_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per scrape round and rule: rows, and rows that break it. Those rows go to a quarantine table with the rules they break.

    The counts are read from the written quarantine table, which holds only failing rows.
    """
    rows = snapshots.distinct_snapshots(listings(spark, folder).select("id", "scrape_id", *quality.CHECKED))
    judged = quality.judge_listings(rows, read_table(spark, folder, "neighbourhoods"))
    quarantine = materialize(judged.filter(F.size("broken") > 0), "listing_quarantine")
    rounds = listings(spark, folder).select("id", "scrape_id").distinct()
    return quality.rule_report(rounds, quarantine, quality.RULES)
