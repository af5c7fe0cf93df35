"""Listing CSV files on shared storage, read with Spark's CSV reader.

For exports kept as files rather than as bodies in a table. The files have a
header row; quoted fields may hold commas, doubled quotes and line breaks;
empty fields and ``NA`` are missing. Every column is read as text and typed
afterwards with ``try_`` casts, so one malformed value becomes null instead
of failing the scan, and ``t``/``f`` flags become booleans. Columns are
matched by header name; columns the typing rules do not know stay text.

With ``multiLine`` (needed for quoted line breaks) Spark reads each file in
one task, so large exports should arrive as many files; without it, files
are split by ``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import flag, parse_price, trim_space

MISSING_TEXT = "NA"


def _typed(name: str, text: Column) -> Column:
    """The typed value of a known listing column, or the text itself."""
    if name in ("id", "host_id", "scrape_id", "number_of_reviews"):
        return text.try_cast("bigint")
    if name in ("accommodates", "bedrooms", "beds", "minimum_nights", "maximum_minimum_nights") or name.startswith(
        ("availability_", "calculated_host_listings_count", "host_total_listings_count")
    ):
        return text.try_cast("int")
    if name in ("latitude", "longitude", "reviews_per_month") or name.startswith("review_scores_"):
        return text.try_cast("double")
    if name == "price":
        return parse_price(text)
    if name in ("instant_bookable", "host_is_superhost", "host_has_profile_pic", "host_identity_verified"):
        return flag(text)
    if name in ("last_review", "first_review", "last_scraped", "host_since"):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def read_listing_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Typed listing records of the CSV file or folder at ``path``."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = []
    for name in raw.columns:
        text = F.col(f"`{name}`")
        text = F.when(trim_space(text) != F.lit(MISSING_TEXT), text)
        cols.append(_typed(name, text).alias(name))
    return raw.select(*cols)
