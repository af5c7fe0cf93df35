"""Shared starting tables of the listing queries.

Each helper reads only the columns a query needs, so the Parquet scan is
pruned and the current-row shuffle stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import parse_price
from rentscope.operators.snapshots import ANALYSIS_NEIGHBOURHOOD, current_rows
from rentscope.sources.tables import read_table


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def current(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Current rows (per id the greatest scrape_id) with ``price`` parsed when asked for."""
    cur = current_rows(listings(spark, folder), list(columns))
    if "price" in columns:
        cur = cur.withColumn("price", parse_price("price"))
    return cur


def analysis(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    neighbourhood: str = ANALYSIS_NEIGHBOURHOOD,
) -> DataFrame:
    """Current rows of the analysed neighbourhood, with ``price`` parsed when asked for.

    Only the ids and rounds of all listings are shuffled; the wanted columns are
    read from the neighbourhood's rows. A listing that has moved away since is
    not current there.
    """
    rows = listings(spark, folder)
    newest = rows.groupBy("id").agg(F.max("scrape_id").alias("scrape_id"))
    local = rows.filter(F.col("neighbourhood_cleansed") == F.lit(neighbourhood))
    cur = current_rows(local.join(newest, ["id", "scrape_id"], "left_semi"), list(columns))
    return cur.withColumn("price", parse_price("price")) if "price" in columns else cur
