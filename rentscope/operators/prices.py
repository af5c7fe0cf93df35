"""Prices compared with those of similar listings: with and without an item, or nearby."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.neighbours import knn_join
from rentscope.session import materialize

#: Mean radius of the Earth in metres.
EARTH_RADIUS = 6_371_008.8
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A JSON list that holds nothing but strings.
_STRING_LIST = rf"^\s*\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+)?\]\s*$"


def listed_items(text: str) -> Column:
    """The distinct strings of a JSON list of strings; null for any other text."""
    return F.when(F.col(text).rlike(_STRING_LIST), F.array_distinct(F.from_json(text, "array<string>")))


def item_price_ratios(rows: DataFrame, similar: Sequence[str]) -> DataFrame:
    """``item, listings, compared, price_ratio`` from rows with ``items`` and ``log_price``.

    A listing is compared with the mean log price of all listings that agree
    in the ``similar`` columns and lack the item. That mean is the group's
    total less the total of those with the item, so listings are never paired:
    one sum per group and one per group and item hold all that is needed.
    """
    groups = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in similar]).agg(
        F.count(F.lit(1)).alias("_all"), F.sum("log_price").alias("_all_sum")
    )
    offered = rows.select(*similar, "log_price", F.explode("items").alias("item")).groupBy(*similar, "item").agg(
        F.count(F.lit(1)).alias("_with"), F.sum("log_price").alias("_with_sum")
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in similar])
    others = F.col("_all") - F.col("_with")
    other_mean = (F.col("_all_sum") - F.col("_with_sum")) / F.when(others > 0, others)
    return (
        offered.join(groups, same)
        .withColumn("_above", F.col("_with_sum") - F.col("_with") * other_mean)
        .groupBy("item")
        .agg(
            F.sum("_with").alias("listings"),
            F.sum(F.when(others > 0, F.col("_with")).otherwise(0)).alias("compared"),
            F.sum("_above").alias("_above"),
        )
        .select("item", "listings", "compared", F.exp(F.try_divide("_above", "compared")).alias("price_ratio"))
    )


def comparable_prices(rows: DataFrame, similar: Sequence[str], count: int = 12) -> DataFrame:
    """Every listing's price next to those of its ``count`` nearest listings that agree in the ``similar`` columns.

    ``rows`` has ``id, price, latitude, longitude``, one row for each id.
    Distances are great-circle metres, rounded to centimetres; ties go to the
    smaller id. Returns ``id, price, comparables, radius_m, median_price,
    cheaper``: how many there are, how far the farthest is, the median of their
    prices and how many of them are lower. Without comparables, radius and median are null.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # Straight lines between points of the sphere grow with the arcs above them.
    placed = rows.select(
        # Prices travel in the key, so that neighbours need not be looked up again.
        F.struct("id", "price").alias("listing"), *similar,
        (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"),
    )
    arc = lambda line: F.round(2 * EARTH_RADIUS * F.asin(F.least(line / (2 * EARTH_RADIUS), F.lit(1.0))), 2)
    # Both sides of the search read it.
    placed = materialize(placed, "placed-listings")
    # Spark shuffles again wherever it groups by fractional numbers, so a listing is text while its neighbours are gathered.
    asking = placed.withColumn("listing", F.to_csv("listing"))
    # A listing is itself among its nearest, or as many others are as near.
    found = knn_join(asking, placed, ["x", "y", "z"], count + 1, "listing", "listing", within=similar, measure=arc, slack=0.02)
    near = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id", "distance"))).alias("near"))
    near = near.withColumn("own", F.from_csv("query_id", ", ".join(f"{name} {kind}" for name, kind in rows.select("id", "price").dtypes)))
    own = F.col("own")
    near = near.withColumn("near", F.slice(F.filter("near", lambda n: n["neighbour_id"]["id"] != own["id"]), 1, count))
    prices = F.array_sort(F.transform("near", lambda n: n["neighbour_id"]["price"]))
    near = near.withColumn("prices", prices).withColumn("comparables", F.size("near"))
    middle = lambda at: F.get("prices", F.floor(at).cast("int"))
    return near.select(
        own["id"].alias("id"),
        own["price"].alias("price"),
        "comparables",
        F.get("near", F.col("comparables") - 1)["distance"].alias("radius_m"),
        ((middle((F.col("comparables") - 1) / 2) + middle(F.col("comparables") / 2)) / 2).alias("median_price"),
        F.size(F.filter("prices", lambda p: p < own["price"])).alias("cheaper"),
    )
