"""Listing snapshots: collapsing repeated deliveries and picking the current row.

A listing is delivered once per scrape round, sometimes twice identically.
The current row of a listing is its row of the greatest ``scrape_id``.
Both operators are one hash aggregate on the key, with a map-side partial
aggregate, so each key crosses the shuffle at most once per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import nan_to_null

ANALYSIS_NEIGHBOURHOOD = "Las Glicinas"


def current_rows(
    listings: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "id",
    version: str = "scrape_id",
) -> DataFrame:
    """One row per ``key``: the row of the greatest ``version``.

    ``columns`` names the columns to keep (all by default); asking only for
    what the caller needs keeps the shuffle narrow. Rows equal in key and
    version are copies, so which copy wins does not matter.
    """
    if columns is None:
        columns = [c for c in listings.columns if c not in (key, version)]
    rest = [c for c in columns if c not in (key, version)]
    latest = F.max_by(F.struct(F.col(version), *[F.col(c) for c in rest]), F.col(version))
    return (
        listings.groupBy(key)
        .agg(latest.alias("_row"))
        .select(F.col(key), F.col("_row.*"))
    )


def distinct_snapshots(listings: DataFrame, key: Sequence[str] = ("id", "scrape_id")) -> DataFrame:
    """One row per (listing, round): repeated identical deliveries collapse."""
    keys = list(key)
    rest = [c for c in listings.columns if c not in keys]
    if not rest:
        return listings.select(*keys).distinct()
    return (
        listings.groupBy(*keys)
        .agg(F.any_value(F.struct(*[F.col(c) for c in rest])).alias("_row"))
        .select(*keys, "_row.*")
    )


def analysis_rows(
    listings: DataFrame,
    columns: Sequence[str] | None = None,
    neighbourhood: str = ANALYSIS_NEIGHBOURHOOD,
) -> DataFrame:
    """Current rows of one neighbourhood, matched exactly; null never matches."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "neighbourhood_cleansed"]))
    cur = current_rows(listings, cols)
    out = cur.filter(F.col("neighbourhood_cleansed") == F.lit(neighbourhood))
    if columns is not None and "neighbourhood_cleansed" not in columns:
        out = out.drop("neighbourhood_cleansed")
    return out


def late_rows(
    listings: DataFrame, key: str = "id", version: str = "scrape_id", arrival: str = "ingested_at"
) -> DataFrame:
    """Rows that arrived after a newer version of the same key had already arrived.

    Repeated deliveries count once, at their earliest arrival. The window runs
    per key over that key's few versions.
    """
    arrivals = listings.groupBy(key, version).agg(F.min(arrival).alias(arrival))
    newer = Window.partitionBy(key).orderBy(F.desc(version)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        arrivals.withColumn(f"newer_{arrival}", F.min(arrival).over(newer))
        .filter(F.col(f"newer_{arrival}") < F.col(arrival))
        .select(key, version, arrival, f"newer_{arrival}")
    )


def absent_next_round(listings: DataFrame, key: str = "id", version: str = "scrape_id") -> DataFrame:
    """``(key, version, next_version)`` where the key is in a round but not in the next one.

    Rounds are the distinct versions in order; the round table holds one row
    per round, so the window that pairs each round with the next is small.
    """
    present = listings.select(key, version).distinct()
    rounds = present.select(version).distinct()
    nxt = rounds.withColumn(f"next_{version}", F.lead(version).over(Window.orderBy(version)))
    candidates = present.join(F.broadcast(nxt), version).filter(F.col(f"next_{version}").isNotNull())
    later = present.select(F.col(key), F.col(version).alias(f"next_{version}"))
    return candidates.join(later, [key, f"next_{version}"], "left_anti").select(key, version, f"next_{version}")


def portfolio_changes(
    listings: DataFrame, owner: str = "host_id", key: str = "id", version: str = "scrape_id"
) -> DataFrame:
    """``(owner, version, listings, added, removed)``: each owner's keys per round and the change from the round before.

    ``added`` counts keys the owner has in a round but did not have in the
    previous round; ``removed`` counts keys the owner had in the previous
    round and no longer has. Both are null in the first round, which has
    nothing to compare with. An owner that lost every key in a round still
    gets a row (``listings`` 0). The round table holds one row per round;
    the per-key window spans only that key's rounds, and the final counts are
    partial aggregates, so an owner holding a large share of the rows is
    never gathered into one task.
    """
    present = listings.select(owner, key, version).distinct()
    rounds = present.select(version).distinct()
    in_order = Window.orderBy(version)
    steps = rounds.select(
        version, F.lag(version).over(in_order).alias("_prev"), F.lead(version).over(in_order).alias("_next")
    )
    per_key = Window.partitionBy(owner, key).orderBy(version)
    marked = (
        present.join(F.broadcast(steps), version)
        .withColumn("_before", F.lag(version).over(per_key))
        .withColumn("_after", F.lead(version).over(per_key))
    )
    kept = marked.select(
        owner, version, F.lit(1).alias("_in"),
        (F.col("_before").isNull() | (F.col("_before") != F.col("_prev"))).cast("int").alias("_added"),
        F.lit(0).alias("_removed"),
    )
    gone = marked.filter(
        F.col("_next").isNotNull() & (F.col("_after").isNull() | (F.col("_after") != F.col("_next")))
    ).select(owner, F.col("_next").alias(version), F.lit(0).alias("_in"), F.lit(0).alias("_added"), F.lit(1).alias("_removed"))
    counted = kept.unionByName(gone).groupBy(owner, version).agg(
        F.sum("_in").cast("long").alias("listings"),
        F.sum("_added").cast("long").alias("_a"),
        F.sum("_removed").cast("long").alias("_r"),
    )
    first = F.col("_prev").isNull()
    return counted.join(F.broadcast(steps.select(version, "_prev")), version).select(
        owner, version, "listings",
        F.when(first, F.lit(None)).otherwise(F.col("_a")).cast("long").alias("added"),
        F.when(first, F.lit(None)).otherwise(F.col("_r")).cast("long").alias("removed"),
    )


def unmatched_names(df: DataFrame, col: str, names: DataFrame, name_col: str, count_name: str = "rows") -> DataFrame:
    """Rows per value of ``col`` that equals no ``name_col`` exactly; null is its own row."""
    known = names.select(F.col(name_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return df.join(known, col, "left_anti").groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def merge_newer(stored: DataFrame | None, incoming: DataFrame, key: str = "id", version: str = "scrape_id") -> DataFrame:
    """Merge rows into a current-state table: a row replaces the stored one only if its version is greater.

    The merge is a union and one keyed aggregate, so rounds can be merged in
    any order with the same result, and an older row never overwrites a newer one.
    """
    both = incoming if stored is None else stored.unionByName(incoming)
    return current_rows(both, [c for c in incoming.columns if c != key], key, version).select(*incoming.columns)


def last_known_values(rows: DataFrame, columns: Sequence[str], key: str = "id", version: str = "scrape_id") -> DataFrame:
    """Per ``key`` its greatest ``version`` and, for each column, the newest value that is not missing.

    NaN counts as missing. ``filled`` is the number of columns whose value
    comes from an older version than the newest.
    """
    types = dict(rows.dtypes)
    values = {c: nan_to_null(c) if types[c] in ("double", "float") else F.col(c) for c in columns}
    seen = {c: F.when(v.isNotNull(), F.col(version)) for c, v in values.items()}
    known = rows.groupBy(key).agg(
        F.max(version).alias(version),
        *[F.max_by(values[c], seen[c]).alias(c) for c in columns],
        *[F.max(seen[c]).alias(f"_{c}_at") for c in columns],
    )
    filled = sum((F.coalesce(F.col(f"_{c}_at") < F.col(version), F.lit(False)).cast("int") for c in columns), F.lit(0))
    return known.select(key, version, *columns, filled.alias("filled"))


def value_history(rows: DataFrame, tracked: Sequence[str], key: str = "id", version: str = "scrape_id") -> DataFrame:
    """One row per ``key`` and longest stretch of successive versions with unchanged ``tracked`` values.

    ``rows`` holds one row per key and version. Versions are numbered over the
    whole table (a short list), so a key that is absent from one starts a new
    stretch. The windows run over one key's versions.
    """
    numbers = rows.select(version).distinct().withColumns({
        "_number": F.row_number().over(Window.orderBy(version)), "_last": F.max(version).over(Window.partitionBy()),
    })
    by_version = Window.partitionBy(key).orderBy(version)
    here = F.struct(F.col("_number").alias("number"), *tracked)
    expected = F.lag(F.struct((F.col("_number") + 1).alias("number"), *tracked)).over(by_version)
    marked = rows.join(F.broadcast(numbers), version).withColumn("_new", (~here.eqNullSafe(expected)).cast("int"))
    stretches = marked.withColumn("_stretch", F.sum("_new").over(by_version)).groupBy(key, "_stretch", "_last", *tracked).agg(
        F.min(version).alias(f"from_{version}"), F.max(version).alias(f"to_{version}"), F.count(F.lit(1)).cast("int").alias("rounds")
    )
    return stretches.select(
        key, f"from_{version}", f"to_{version}", "rounds", (F.col(f"to_{version}") == F.col("_last")).alias("is_open"), *tracked
    )
