"""Raw CSV exports: split each received file body into records and typed fields.

Each export arrives as one row ``(drop_id, file_name, received_at, body)``.
Records and fields are cut out with regular expressions inside Spark (quoted
fields may hold commas, doubled quotes and line breaks), so a body is parsed
in the task that reads it and no file passes through the driver. The
expressions use possessive quantifiers, so long quoted fields do not recurse.

A record is valid if it has as many fields as the header (14 for the usual
export), ``id`` and ``host_id`` are integers, ``accommodates`` and
``bedrooms`` are integers or missing, ``review_scores_rating`` is a number or
missing, and ``last_review`` is a ``yyyy-mm-dd`` date or missing. Empty
fields and ``NA`` are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.columns import flag, parse_price
from rentscope.session import spread

DROPS_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Columns of an export file, in the order they are delivered.
EXPORT_COLUMNS = [
    "id", "host_id", "neighbourhood_cleansed", "property_type", "room_type", "accommodates", "bedrooms",
    "price", "amenities", "instant_bookable", "host_is_superhost", "last_review", "review_scores_rating",
    "neighborhood_overview",
]

# One record: runs of ordinary characters and quoted strings, up to an unquoted line end.
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'
# One field, preceded by its comma (a comma is put in front of every record).
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TYPED_SCHEMA = (
    "drop_id bigint, line_no int, id bigint, host_id bigint, neighbourhood_cleansed string, property_type string, "
    "room_type string, accommodates int, bedrooms int, price double, amenities string, instant_bookable boolean, "
    "host_is_superhost boolean, last_review date, review_scores_rating double, neighborhood_overview string, "
    "received_at timestamp"
)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value.isin("", "NA"), F.lit(None)).otherwise(value)


def records(drops: DataFrame) -> DataFrame:
    """``(drop_id, received_at, line_no, raw_record, header, fields)``: every record of every body.

    The first record of a body is its header; blank lines are no records.
    ``fields`` holds the values with quotes removed and missing values as null.
    """
    cut = spread(drops).select(
        "drop_id", "received_at", F.regexp_extract_all(F.col("body"), F.lit(RECORD_PATTERN), F.lit(0)).alias("_recs")
    )
    header = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("_recs")[0]), F.lit(FIELD_PATTERN), F.lit(1)), _unquote
    )
    body = cut.select("drop_id", "received_at", header.alias("header"), F.posexplode(F.slice("_recs", 2, 1 << 30)).alias("_i", "raw_record"))
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("raw_record")), F.lit(FIELD_PATTERN), F.lit(1)), _unquote
    )
    return body.select(
        "drop_id", "received_at", (F.col("_i") + 1).cast("int").alias("line_no"), "raw_record", "header", fields.alias("fields")
    )


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _is_int(v: Column, kind: str) -> Column:
    return v.rlike(INTEGER_PATTERN) & v.try_cast(kind).isNotNull()


def validated(recs: DataFrame) -> DataFrame:
    """Records with ``reason`` (the first failed rule, null when valid) and the raw field values by name."""
    v = {c: _field(c) for c in EXPORT_COLUMNS}
    reason = (
        F.when(F.size("fields") != F.size("header"), F.lit("wrong field count"))
        .when(v["id"].isNull() | ~_is_int(v["id"], "bigint"), F.lit("id is not an integer"))
        .when(v["host_id"].isNull() | ~_is_int(v["host_id"], "bigint"), F.lit("host_id is not an integer"))
        .when(v["accommodates"].isNotNull() & ~_is_int(v["accommodates"], "int"), F.lit("accommodates is not an integer"))
        .when(v["bedrooms"].isNotNull() & ~_is_int(v["bedrooms"], "int"), F.lit("bedrooms is not an integer"))
        .when(
            v["review_scores_rating"].isNotNull() & ~v["review_scores_rating"].rlike(NUMBER_PATTERN),
            F.lit("review_scores_rating is not a number"),
        )
        .when(
            v["last_review"].isNotNull()
            & ~(v["last_review"].rlike(DATE_PATTERN) & F.try_to_date(v["last_review"], "yyyy-MM-dd").isNotNull()),
            F.lit("last_review is not a date"),
        )
    )
    return recs.select("*", *[v[c].alias(f"_v_{c}") for c in EXPORT_COLUMNS], reason.alias("reason"))


def typed(valid: DataFrame) -> DataFrame:
    """Typed listing records from validated rows (apply to valid rows only)."""
    def raw(c: str) -> Column:
        return F.col(f"_v_{c}")

    return valid.select(
        "drop_id",
        "line_no",
        raw("id").cast("bigint").alias("id"),
        raw("host_id").cast("bigint").alias("host_id"),
        raw("neighbourhood_cleansed").alias("neighbourhood_cleansed"),
        raw("property_type").alias("property_type"),
        raw("room_type").alias("room_type"),
        raw("accommodates").cast("int").alias("accommodates"),
        raw("bedrooms").cast("int").alias("bedrooms"),
        parse_price(raw("price")).alias("price"),
        raw("amenities").alias("amenities"),
        flag(raw("instant_bookable")).alias("instant_bookable"),
        flag(raw("host_is_superhost")).alias("host_is_superhost"),
        F.to_date(raw("last_review"), "yyyy-MM-dd").alias("last_review"),
        raw("review_scores_rating").cast("double").alias("review_scores_rating"),
        raw("neighborhood_overview").alias("neighborhood_overview"),
        "received_at",
    )


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = typed(checked.filter(F.col("reason").isNull()))
    bad = checked.filter(F.col("reason").isNotNull()).select("drop_id", "line_no", "raw_record", "reason")
    return good, bad


def split_exports(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed valid records, quarantined records)`` of a table of export bodies."""
    return _split(validated(records(drops)))


@contextmanager
def parsed_once(drops: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``split_exports`` for writing both results: bodies are parsed once, and released at the end."""
    checked = validated(records(drops)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield _split(checked)
    finally:
        checked.unpersist()


def audit(drops: DataFrame) -> DataFrame:
    """Per file: records, valid and rejected counts; files without records included."""
    checked = validated(records(drops))
    counts = checked.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("valid")
    )
    return drops.select("drop_id", "file_name").join(counts, "drop_id", "left").select(
        "drop_id",
        "file_name",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        (F.coalesce(F.col("records"), F.lit(0)) - F.coalesce(F.col("valid"), F.lit(0))).cast("bigint").alias("rejected"),
    )
