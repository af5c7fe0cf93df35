"""City-wide price comparisons: the price level over the rounds, what amenities go with, nearby prices, and prices for new listings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import nan_to_null, parse_price
from rentscope.operators import prices, regression
from rentscope.operators.snapshots import distinct_snapshots
from rentscope.plans.common import current, listings
from rentscope.plans.exports import read_drops
from rentscope.sources import csv_exports

# What a nightly price depends on besides the round.
INDEX_NUMBERS = ["longitude", "accommodates", "bedrooms", "availability_30", "availability_60", "availability_90"]
INDEX_CATEGORIES = ["property_type", "neighbourhood_cleansed", "scrape_id"]

# What the price suggested for a new listing depends on.
SUGGESTION_NUMBERS = ["accommodates", "bedrooms"]
SUGGESTION_CATEGORIES = ["property_type", "neighbourhood_cleansed"]


def price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly price level per scrape round, 100 in the first, adjusted for the mix of listings on offer.

    One regression of log price over all rounds; a round's coefficient is its
    price level for equal listings.
    """
    rows = distinct_snapshots(listings(spark, folder).select("id", "price", *INDEX_NUMBERS, *INDEX_CATEGORIES))
    rows = rows.withColumns({"price": parse_price("price"), "longitude": nan_to_null("longitude")})
    rows = rows.filter(F.col("price") > 0).dropna(subset=[*INDEX_NUMBERS, *INDEX_CATEGORIES])
    rows = rows.withColumn("log_price", F.ln("price")).cache()
    moments = regression.category_moments(rows, "log_price", INDEX_NUMBERS, INDEX_CATEGORIES)
    levels = regression.level_contrasts(moments, "scrape_id")
    index = [(r, None if change is None else 100 * math.exp(change)) for r, change in levels.items()]
    means = rows.groupBy("scrape_id").agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))
    return means.join(spark.createDataFrame(index, "scrape_id long, price_index double"), "scrape_id")


def amenity_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per amenity, how prices of listings that offer it compare with similar listings that do not.

    Similar listings have the same room type and capacity.
    """
    rows = current(spark, folder, ["room_type", "accommodates", "amenities", "price"]).filter(F.col("price") > 0)
    rows = rows.select("room_type", "accommodates", prices.listed_items("amenities").alias("items"), F.ln("price").alias("log_price"))
    return prices.item_price_ratios(rows.filter(F.col("items").isNotNull()), ["room_type", "accommodates"]).withColumnRenamed("item", "amenity")


def comparable_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every current listing's price next to its twelve nearest listings of the same room type and capacity.

    Shows hosts where their price stands. Neighbourhood borders don't matter.
    """
    rows = current(spark, folder, ["room_type", "accommodates", "latitude", "longitude", "price"])
    finite = [F.abs(c) < float("inf") for c in ("latitude", "longitude")]
    return prices.comparable_prices(rows.filter((F.col("price") > 0) & finite[0] & finite[1]), ["room_type", "accommodates"])


def export_pricing_job(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested nightly price with its 95% range for every newly exported listing, from what current listings charge.

    Records without one of the terms, or of a kind that no current listing has, get none.
    """
    terms = [*SUGGESTION_NUMBERS, *SUGGESTION_CATEGORIES]
    rows = current(spark, folder, [*terms, "price"]).filter(F.col("price") > 0).dropna(subset=terms)
    moments = regression.category_moments(rows.withColumn("log_price", F.ln("price")), "log_price", SUGGESTION_NUMBERS, SUGGESTION_CATEGORIES)
    records, _ = csv_exports.split_exports(read_drops(spark, folder))
    fitted = regression.predict_with_range(moments, records.select("drop_id", "line_no", "id", "price", *terms))
    ends = {"suggested_price": "fitted", "price_low": "low", "price_high": "high"}
    return fitted.select("drop_id", "line_no", "id", "price", *[F.exp(value).alias(name) for name, value in ends.items()])
