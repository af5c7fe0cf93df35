"""Column expressions: price parsing, flags, amenity tests, tokens and stems."""

from rentscope.functions.columns import (
    allows_pets,
    amenity_items,
    flag,
    nan_to_null,
    offers_internet,
    parse_price,
    round_half_even,
    split_hash,
    strict_mean,
    tv_or_wifi,
)

__all__ = [
    "allows_pets",
    "amenity_items",
    "flag",
    "nan_to_null",
    "offers_internet",
    "parse_price",
    "round_half_even",
    "split_hash",
    "strict_mean",
    "tv_or_wifi",
]
