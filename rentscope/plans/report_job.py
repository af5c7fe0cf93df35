"""The neighbourhood report job: restrict, profile, impute, then the five property-type reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import profiling, reports
from rentscope.plans.common import analysis
from rentscope.plans.imputation import FOREST_COLUMNS, FOREST_PREDICTORS, fill_listings
from rentscope.session import materialize, work_folder

#: What the reports read besides the imputed columns.
REPORT_COLUMNS = ["neighbourhood_cleansed", "property_type", "room_type", "host_id", "amenities", "price", "minimum_nights"]


def _long(df: DataFrame, report: str, keys: list[str], measures: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    out = df.select(*keys, F.explode(F.array(*pairs)).alias("_p"))
    cols = [F.lit(report).alias("report"), F.col("property_type")]
    cols.append(F.col("room_type") if "room_type" in keys else F.lit(None).cast("string").alias("room_type"))
    return out.select(*cols, "_p.measure", "_p.value")


def neighbourhood_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings of one neighbourhood: gap and outlier profiles, imputed gaps, and five reports.

    The profiles and each report are written under the shared checkpoint
    folder; the result is the five reports as one long table
    (report, property_type, room_type, measure, value).
    """
    out = work_folder(spark, "neighbourhood_report")
    area = materialize(analysis(spark, folder, [*REPORT_COLUMNS, *FOREST_COLUMNS, *FOREST_PREDICTORS]), "report-area")
    profiling.missing_profile(area).write.parquet(os.path.join(out, "missing_profile"))
    profiling.outlier_counts(area).write.parquet(os.path.join(out, "outlier_counts"))
    filled = fill_listings(area)
    ready = materialize(filled.select("id", *FOREST_COLUMNS).join(area.select("id", *REPORT_COLUMNS), "id"), "report-ready")
    tables = {
        "price_by_type": (reports.price_by_type(ready), ["property_type"], ["n", "avg_price"]),
        "min_nights_top_types": (reports.min_nights_top_types(ready), ["property_type"], ["avg_min_nights"]),
        "scores_and_amenities": (
            reports.scores_and_amenities(ready), ["property_type"], ["min_review_score", "max_review_score", "avg_amenities"]
        ),
        "internet_by_type": (
            reports.internet_by_type(ready), ["property_type"], ["num_listings_with_internet", "num_hosts"]
        ),
        "pets_by_type_and_room": (reports.pets_by_type_and_room(ready), ["property_type", "room_type"], ["num_listings"]),
    }
    result = None
    for name, (table, keys, measures) in tables.items():
        path = os.path.join(out, name)
        table.write.parquet(path)
        part = _long(spark.read.parquet(path), name, keys, measures)
        result = part if result is None else result.unionByName(part)
    return result
