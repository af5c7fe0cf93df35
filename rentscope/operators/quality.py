"""Rules that sound listing rows keep, and the counts of rows that break them.

A rule is a named condition that is true for a row that breaks it; null breaks
nothing. A row's broken rules are one array, so a row is judged once and can be
set aside once, however many rules it breaks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import nan_to_null, parse_price

AVAILABILITY = ["availability_30", "availability_60", "availability_90", "availability_365"]
#: Columns that the rules for listings look at, besides id and round.
CHECKED = [
    "price", "neighbourhood_cleansed", *AVAILABILITY, "first_review", "last_review", "last_scraped", "number_of_reviews",
    "review_scores_rating",
]

RULES = ["price", "neighbourhood", "availability", "review_order", "review_date", "no_reviews", "rating", "review_count"]


def listing_rules(known_neighbourhood: Column, earlier_reviews: Column) -> dict[str, Column]:
    """The rules for a listing row.

    ``known_neighbourhood`` is true if its neighbourhood exists, and
    ``earlier_reviews`` is its number of reviews in the round before.
    """
    price, rating = parse_price("price"), nan_to_null("review_scores_rating")
    # Days free in a longer period include those of a shorter one.
    free = F.array_compact(F.array(*AVAILABILITY))
    reviewed = F.col("first_review").isNotNull() | F.col("last_review").isNotNull() | rating.isNotNull()
    return {
        "price": price.isNull() | (price <= 0),
        "neighbourhood": ~F.coalesce(known_neighbourhood, F.lit(False)),
        "availability": F.array_sort(free) != free,
        "review_order": F.col("first_review") > F.col("last_review"),
        "review_date": F.greatest("first_review", "last_review") > F.col("last_scraped"),
        "no_reviews": (F.col("number_of_reviews") == 0) & reviewed,
        "rating": (rating < 0) | (rating > 5),
        "review_count": F.col("number_of_reviews") < earlier_reviews,
    }


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def judge_listings(rows: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """``rows`` (one per listing and round) with ``broken``, the rules that each breaks.

    ``neighbourhoods`` has the known names in its column ``neighbourhood``.
    """
    known = neighbourhoods.select(F.col("neighbourhood").alias("_known")).distinct()
    earlier = F.lag("number_of_reviews").over(Window.partitionBy("id").orderBy("scrape_id"))
    joined = rows.withColumn("_earlier", earlier).join(known, F.col("neighbourhood_cleansed") == F.col("_known"), "left")
    rules = listing_rules(F.col("_known").isNotNull(), F.col("_earlier"))
    return joined.withColumn("broken", broken_rules(rules)).drop("_known", "_earlier")


def rule_report(rounds: DataFrame, failing: DataFrame, names: Sequence[str], version: str = "scrape_id") -> DataFrame:
    """``version, rule, rows, failed``: per round and rule how many rows there are and how many break it, zeros included.

    ``rounds`` has one row per judged row, ``failing`` those with ``broken`` rules.
    """
    failed = failing.select(version, F.explode("broken").alias("rule")).groupBy(version, "rule").agg(F.count(F.lit(1)).alias("failed"))
    totals = rounds.groupBy(version).agg(F.count(F.lit(1)).alias("rows"))
    every = totals.select(version, F.explode(F.array(*map(F.lit, names))).alias("rule"), "rows")
    return every.join(failed, [version, "rule"], "left").fillna(0, ["failed"])
