"""Column expressions for listing fields.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = str | Column

# Amenity terms that mean the listing offers internet, matched ignoring case.
INTERNET_TERMS = ("wifi", "internet", "broadband")
# Amenity terms of the TV-or-Wifi label, matched case-sensitively.
TV_OR_WIFI_TERMS = ("TV", "Wifi")
# Amenity text that marks a pet-friendly listing, matched case-sensitively.
PETS_TEXT = "Pets allowed"


def col_of(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: ColumnLike) -> Column:
    """Drop leading and trailing white space of any kind (Spark's ``trim`` drops only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_price(c: ColumnLike) -> Column:
    """Nightly price text such as ``' $23,358.00'`` as a double.

    Outer white space is dropped and ``$`` and ``,`` are removed; null, ``N/A``,
    ``NA`` or any other text that is no finite number gives null, and ``$0.00`` gives 0.
    """
    cleaned = F.regexp_replace(trim_space(c), r"[$,]", "")
    value = cleaned.try_cast("double")
    # NaN sorts above infinity.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    v = col_of(c)
    return F.when(~F.isnan(v), v)


def flag(c: ColumnLike) -> Column:
    """``'t'`` is true, ``'f'`` false, anything else null."""
    v = col_of(c)
    return F.when(v == "t", F.lit(True)).when(v == "f", F.lit(False))


def contains_any_ignore_case(c: ColumnLike, terms: Iterable[str]) -> Column:
    """True if the text holds any term in any letter case (Unicode); null text gives null."""
    pattern = "(?iu)" + "|".join(re.escape(t) for t in terms)
    return col_of(c).rlike(pattern)


def offers_internet(c: ColumnLike = "amenities") -> Column:
    return contains_any_ignore_case(c, INTERNET_TERMS)


def contains_any(c: ColumnLike, terms: Iterable[str]) -> Column:
    """True if the text holds any term exactly (case-sensitive); null text gives null."""
    v = col_of(c)
    out = None
    for t in terms:
        hit = v.contains(t)
        out = hit if out is None else (out | hit)
    return out


def tv_or_wifi(c: ColumnLike = "amenities") -> Column:
    """The TV-or-Wifi label: case-sensitive, and null amenities give false."""
    return F.coalesce(contains_any(c, TV_OR_WIFI_TERMS), F.lit(False))


def allows_pets(c: ColumnLike = "amenities") -> Column:
    """Pet-friendly flag; null amenities give null."""
    return col_of(c).contains(PETS_TEXT)


def amenity_items(c: ColumnLike = "amenities") -> Column:
    """Commas plus one, the item count of an amenity list; ``[]`` counts as 1."""
    return F.regexp_count(col_of(c), F.lit(",")) + F.lit(1)


def split_hash(key: ColumnLike, seed: int) -> Column:
    """Lower-case hex md5 of ``'<seed>:'`` followed by the decimal key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def strict_mean(c: ColumnLike) -> Column:
    """Mean that is null as soon as one input is null (an aggregate)."""
    v = col_of(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.avg(v))


def round_half_even(c: ColumnLike) -> Column:
    """Round to a whole number, halves to the even neighbour, as a bigint."""
    return F.bround(col_of(c), 0).cast("bigint")
