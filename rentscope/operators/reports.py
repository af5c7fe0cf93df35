"""Grouped reports over current listings.

Each report is one hash aggregate (partial aggregate per partition, one
shuffle on the group key) followed, where needed, by work on the small
aggregated table only. Inputs are current rows (see ``snapshots.current_rows``)
with a parsed ``price`` column where a report needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import (
    allows_pets,
    amenity_items,
    offers_internet,
    round_half_even,
    strict_mean,
    tv_or_wifi,
)


def price_by_type(cur: DataFrame) -> DataFrame:
    """Per property type: all rows (priced or not) and the mean of non-null prices."""
    return (
        cur.groupBy("property_type")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"))
        .orderBy(F.desc("n"), F.asc("property_type"))
    )


def top_n_with_ties(counts: DataFrame, n: int, by: str) -> DataFrame:
    """Rows of an aggregated table whose ``by`` is among the n largest; ties at the edge stay.

    Meant for grouped tables (one row per group); the rank window is global.
    """
    ranked = counts.withColumn("_rank", F.rank().over(Window.orderBy(F.desc(by))))
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def min_nights_top_types(cur: DataFrame, n: int = 10) -> DataFrame:
    """Rounded strict mean of minimum stay for the n most frequent property types."""
    per_type = cur.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        round_half_even(strict_mean("minimum_nights")).alias("avg_min_nights"),
    )
    return (
        top_n_with_ties(per_type, n, "_rows")
        .select("property_type", "avg_min_nights")
        .orderBy(F.desc_nulls_last("avg_min_nights"), F.asc("property_type"))
    )


def scores_and_amenities(cur: DataFrame) -> DataFrame:
    """Per property type: rating range and the rounded strict mean of amenity items."""
    return cur.groupBy("property_type").agg(
        F.min("review_scores_rating").alias("min_review_score"),
        F.max("review_scores_rating").alias("max_review_score"),
        round_half_even(strict_mean(amenity_items("amenities"))).alias("avg_amenities"),
    )


def internet_by_type(cur: DataFrame) -> DataFrame:
    """Per property type: listings offering internet and distinct hosts over all its rows."""
    return (
        cur.groupBy("property_type")
        .agg(
            F.count_if(offers_internet("amenities")).alias("num_listings_with_internet"),
            F.count_distinct("host_id").alias("num_hosts"),
        )
        .orderBy(F.desc("num_listings_with_internet"), F.asc("property_type"))
    )


def pets_by_type_and_room(cur: DataFrame) -> DataFrame:
    """Pet-friendly listings per (property type, room type); empty groups do not appear."""
    return (
        cur.filter(allows_pets("amenities"))
        .groupBy("property_type", "room_type")
        .agg(F.count(F.lit(1)).alias("num_listings"))
        .orderBy(F.desc("num_listings"), "property_type", "room_type")
    )


def host_listing_counts(cur: DataFrame, min_listings: int = 10) -> DataFrame:
    """Hosts with at least ``min_listings`` current rows, with counted and reported sizes."""
    return (
        cur.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("neighbourhood_cleansed").alias("neighbourhoods"),
            F.max("host_total_listings_count").alias("reported"),
        )
        .filter(F.col("listings") >= min_listings)
    )


def cross_tab(df: DataFrame, row: str, col: str, col_levels: list, count_name: str = "listings") -> DataFrame:
    """Counts of every (row level, column level) cell, zero cells included.

    Row levels are the distinct non-null values of ``row``; column levels are
    given. Rows with a null in either column are left out.
    """
    counts = (
        df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    grid = (
        df.filter(F.col(row).isNotNull())
        .select(row)
        .distinct()
        .withColumn(col, F.explode(F.array(*[F.lit(v) for v in col_levels])))
    )
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def level_counts(df: DataFrame, col: str, count_name: str = "listings") -> DataFrame:
    """Rows per integer level from the smallest to the largest value, unused levels as 0."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    levels = counts.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias(col)
    )
    return levels.join(counts, col, "left").select(
        F.col(col).cast("int").alias(col),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
    )


def top_priced(cur: DataFrame, k: int = 20) -> DataFrame:
    """The k priced listings of highest price, ties by smaller id, with their rank."""
    top = cur.filter(F.col("price").isNotNull()).orderBy(F.desc("price"), F.asc("id")).limit(k)
    # The window runs over at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("price"), F.asc("id")))
    return top.select(
        "id", "price", "property_type", "neighbourhood_cleansed", rank.cast("int").alias("rank")
    )


def district_summary(cur: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings and mean price per district; unmatched names and null groups form the null district."""
    districts = neighbourhoods.select(
        F.col("neighbourhood").alias("neighbourhood_cleansed"),
        F.col("neighbourhood_group").alias("district"),
    )
    # The neighbourhood table is a fixed lookup of a few dozen rows.
    return (
        cur.join(F.broadcast(districts), "neighbourhood_cleansed", "left")
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))
    )


def amenity_flags(cur: DataFrame) -> DataFrame:
    """Per listing: internet, TV-or-Wifi and pets flags and the amenity item count."""
    return cur.select(
        "id",
        offers_internet("amenities").alias("internet"),
        tv_or_wifi("amenities").alias("tv_or_wifi"),
        allows_pets("amenities").alias("pets"),
        amenity_items("amenities").cast("int").alias("items"),
    )


def encode_levels(df: DataFrame, col: str, count_name: str = "listings") -> DataFrame:
    """Distinct non-null values numbered 1.. in code-point order, with row counts.

    The numbering window runs over the distinct values only.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    level = F.row_number().over(Window.orderBy(col)).cast("int")
    return counts.select(col, level.alias("level"), count_name)


def align_levels(df: DataFrame, col: str, levels: DataFrame) -> DataFrame:
    """Attach the level number of ``col``; text that matches no level exactly gets null."""
    return df.join(levels.select(col, "level"), col, "left")
