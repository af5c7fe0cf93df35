"""Typing and cleaning delivered listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.columns import flag, nan_to_null, parse_price

FLAG_COLUMNS = ("host_is_superhost", "instant_bookable")


def clean_snapshot_columns(df: DataFrame) -> DataFrame:
    """Typed values: price as a number, 't'/'f' flags as booleans, NaN doubles as null.

    Other columns pass unchanged, text exactly as stored.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if name == "price":
            out.append(parse_price(name).alias(name))
        elif name in FLAG_COLUMNS:
            out.append(flag(name).alias(name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
