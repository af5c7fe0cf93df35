"""Column profiling: gaps, kinds, distinct counts, quartiles and Tukey fences.

Every profile reads the table once. Per-column statistics come from a
single aggregate whose one-row result is turned into a long table, or from
a long ``(column, value)`` table pre-aggregated to ``(column, value, count)``
before any per-column step, so a column never becomes one hot group of raw
rows. Quantiles are exact and interpolate linearly between order statistics
(position 1 + (n - 1) p). The counted values are sorted over all tasks, and only
the slices that hold a wanted position are looked into, so that no task ever
holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.session import checkpoint_root

IDENTIFIER_COLUMNS = ("id", "scrape_id", "host_id")
#: Text columns that hold the flags 't' and 'f'.
FLAG_COLUMNS = ("host_is_superhost", "instant_bookable")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(name)
    if _is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def int_and_double_columns(df: DataFrame) -> list[str]:
    """Columns of type int, bigint or double that measure something, in table order: identifiers are left out."""
    return [n for n in number_columns(df) if n not in IDENTIFIER_COLUMNS]


def number_columns(df: DataFrame) -> list[str]:
    """Columns of type int, bigint or double, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]


def _long_from_row(row_df: DataFrame, names: Sequence[str], value_name: str, prefix: str) -> DataFrame:
    """Turn a one-row aggregate ``prefix<i>`` columns into ``(column, value_name)`` rows."""
    pairs = [F.struct(F.lit(n).alias("column"), F.col(f"{prefix}{i}").alias(value_name)) for i, n in enumerate(names)]
    return row_df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def _names_table(spark: SparkSession, names: Sequence[str], extra: dict | None = None) -> DataFrame:
    rows = [(n, i + 1) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "column string, _order int")


def missing_counts(df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(column, missing)`` for every column, null or NaN counted; zero rows dropped unless asked."""
    names = df.columns
    row = df.agg(*[F.count_if(missing(df, n)).alias(f"_m{i}") for i, n in enumerate(names)])
    out = _long_from_row(row, names, "missing", "_m").select("column", F.col("missing").cast("bigint"))
    return out if keep_zero else out.filter(F.col("missing") > 0)


def _static_kind(dt: T.DataType) -> str | None:
    if isinstance(dt, _INTEGRAL) or isinstance(dt, _FRACTIONAL):
        return "numeric"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    if isinstance(dt, T.BooleanType):
        return "logical"
    if isinstance(dt, T.StringType):
        return "text"
    return None


def column_kinds(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """``(column, position, kind)``: numeric, date, logical (booleans and the text columns in ``flags``) or text."""
    rows = [(f.name, i + 1, "logical" if f.name in flags else _static_kind(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, kind string")


def missing_profile(df: DataFrame) -> DataFrame:
    """``(column, kind, missing)`` for numeric, text and date columns with gaps; flag columns skipped."""
    kinds = column_kinds(df)
    counts = missing_counts(df)
    return (
        counts.join(F.broadcast(kinds), "column")
        .filter(F.col("kind").isin("numeric", "text", "date"))
        .select("column", "kind", "missing")
    )


def complete_columns(df: DataFrame) -> DataFrame:
    """``(column, position, complete)``: complete when no value is null or NaN."""
    counts = missing_counts(df, keep_zero=True)
    positions = _names_table(df.sparkSession, df.columns)
    return counts.join(F.broadcast(positions), "column").select(
        "column", F.col("_order").alias("position"), (F.col("missing") == 0).alias("complete")
    )


def cardinality_profile(df: DataFrame) -> DataFrame:
    """``(column, distinct_values)``: exact distinct count, null (and NaN) counted as one value.

    Values are compared as text in a long ``(column, value)`` table that is
    de-duplicated with a partial aggregate before the per-column count. A long
    text travels as its digest, which is longer than any text that travels itself.
    """
    names = df.columns
    pairs = []
    for n in names:
        v = F.col(n)
        if _is_floating(df.schema[n].dataType):
            text = F.when(~F.isnan(v), v.cast("string"))
        else:
            text = v.cast("string")
        if isinstance(df.schema[n].dataType, T.StringType):
            text = F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))
        pairs.append(F.struct(F.lit(n).alias("column"), text.alias("value")))
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    return (
        long.groupBy("column", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long ``(column, value, cnt)`` of non-missing values as doubles, pre-aggregated."""
    pairs = [F.struct(F.lit(n).alias("column"), F.col(n).cast("double").alias("value")) for n in columns]
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def grouped_value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, cnt)`` of non-missing values of one column, pre-aggregated."""
    v = F.col(value).cast("double")
    return (
        df.select(F.col(group), v.alias("value"))
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy(group, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float], name: str = "q") -> DataFrame:
    """Exact interpolated quantiles per key group from ``(keys..., value, cnt)`` rows.

    Values are dealt over tasks by range. The sizes of these slices tell which
    of them holds a wanted position, and only there are values counted up.
    """
    checkpoint_root(counts.sparkSession)
    slices = (
        counts.select(F.struct(*keys).alias("group"), "value", "cnt")
        .repartitionByRange("group", "value")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    group = Window.partitionBy("group")
    sizes = slices.groupBy("group", "slice").agg(F.sum("cnt").alias("n")).select(
        "group", "slice", "n", (F.sum("n").over(group.orderBy("slice")) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total")
    )
    place = [(F.col("total") - 1) * F.lit(float(p)) for p in probs]
    ranks = [F.struct(F.lit(i).alias("i"), (end(x) + 1).alias("rank")) for i, (x, end) in enumerate((x, end) for x in place for end in (F.floor, F.ceil))]
    wanted = (
        sizes.select("*", F.explode(F.array(*ranks)).alias("at"))
        .filter("at.rank > before and at.rank <= before + n")
        .groupBy("group", "slice", "before", "total")
        .agg(F.collect_list("at").alias("ranks"))
    )
    upto = F.col("before") + F.sum("cnt").over(Window.partitionBy("group", "slice").orderBy("value"))
    found = slices.join(wanted, ["group", "slice"]).withColumn("upto", upto).select("*", F.explode("ranks").alias("at"))
    values = found.filter("at.rank <= upto and at.rank > upto - cnt").groupBy("group", "total").agg(
        *[F.max(F.when(F.col("at.i") == i, F.col("value"))).alias(f"v{i}") for i in range(len(ranks))]
    )
    between = [F.col(f"v{2 * i}") + (x - F.floor(x)) * (F.col(f"v{2 * i + 1}") - F.col(f"v{2 * i}")) for i, x in enumerate(place)]
    return values.select("group.*", F.array(*between).alias(name))


def _fences(counts: DataFrame, k: float) -> DataFrame:
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return quantiles_from_counts(counts, ["column"], [0.25, 0.75]).select(
        "column",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def tukey_fences(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """``(column, q1, q3, lower, upper)`` per numeric column; an all-missing column gives nulls."""
    if columns is None:
        columns = int_and_double_columns(df)
    names = _names_table(df.sparkSession, columns).select("column")
    return names.join(_fences(value_counts(df, columns), k), "column", "left")


def outlier_counts(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """``(column, outliers)``: values strictly outside the Tukey fences; a column without any value has none.

    By default the columns are the number columns, identifiers excluded, that
    have at least one missing value.
    """
    if columns is None:
        measures = int_and_double_columns(df)
        columns = [r.column for r in missing_counts(df.select(*measures)).collect()]
    checkpoint_root(df.sparkSession)
    counts = value_counts(df, columns).checkpoint()
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    # One fence row per column: bounded by the column count.
    outliers = counts.join(F.broadcast(_fences(counts, k)), "column").filter(outside).groupBy("column").agg(F.sum("cnt").alias("outliers"))
    names = _names_table(df.sparkSession, columns).select("column")
    return names.join(outliers, "column", "left").select("column", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, min, q1, median, mean, q3, max, missing)`` for int, bigint and double columns, identifiers included."""
    if columns is None:
        columns = number_columns(df)
    counts = value_counts(df, columns)
    stats = counts.groupBy("column").agg(
        F.min("value").alias("min"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.max("value").alias("max"),
    )
    quartiles = quantiles_from_counts(counts, ["column"], [0.25, 0.5, 0.75])
    gaps = missing_counts(df.select(*columns), keep_zero=True)
    names = _names_table(df.sparkSession, columns)
    return (
        names.join(stats, "column", "left")
        .join(quartiles, "column", "left")
        .join(gaps, "column", "left")
        .select(
            "column",
            "min",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            "mean",
            F.col("q")[2].alias("q3"),
            "max",
            F.col("missing").cast("bigint").alias("missing"),
        )
    )
