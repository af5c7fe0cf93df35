"""Queries over received CSV exports: typed records, quarantine, audit and joins with listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.plans.common import current
from rentscope.session import work_folder
from rentscope.sources import csv_exports
from rentscope.sources.tables import table_path

LOADED_COLUMNS = [
    "drop_id", "line_no", "id", "host_id", "neighbourhood_cleansed", "property_type", "room_type", "accommodates",
    "bedrooms", "price", "amenities", "instant_bookable", "host_is_superhost", "last_review", "review_scores_rating",
    "neighborhood_overview",
]


def read_drops(spark: SparkSession, folder: str) -> DataFrame:
    """The received export bodies, read with an explicit schema."""
    return spark.read.schema(csv_exports.DROPS_SCHEMA).parquet(table_path(folder, "csv_drops"))


def write_exports(drops: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write typed records to ``out/records`` and rejected ones to ``out/quarantine``; return both tables."""
    spark = drops.sparkSession
    with csv_exports.parsed_once(drops) as (good, bad):
        good.write.mode("errorifexists").parquet(os.path.join(out, "records"))
        bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return (
        spark.read.parquet(os.path.join(out, "records")),
        spark.read.parquet(os.path.join(out, "quarantine")),
    )


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export into typed records, writing the typed table and the quarantine table."""
    good, _ = write_exports(read_drops(spark, folder), work_folder(spark, "csv_exports"))
    return good.select(*LOADED_COLUMNS)


def quarantine_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every export record that fails validation, with its raw text and the first failed rule."""
    _, bad = csv_exports.split_exports(read_drops(spark, folder))
    return bad


def csv_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per received file: records, valid records and rejected records."""
    return csv_exports.audit(read_drops(spark, folder))


def hosts_with_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings whose host also has valid export records, with that record count."""
    good, _ = csv_exports.split_exports(read_drops(spark, folder))
    per_host = good.groupBy("host_id").agg(F.count(F.lit(1)).alias("export_records"))
    cur = current(spark, folder, ["host_id"])
    return cur.join(per_host, "host_id").select("id", "host_id", "export_records")


def append_exports_to_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Valid export records stacked under the current listing rows, by column name."""
    cols = ["host_id", "room_type", "accommodates", "price"]
    snap = current(spark, folder, cols).select("id", *cols).withColumn("source", F.lit("snapshot"))
    good, _ = csv_exports.split_exports(read_drops(spark, folder))
    exp = good.select("id", *cols).withColumn("source", F.lit("export"))
    return snap.unionByName(exp)
