"""Gap-filling queries over listing rows, and how far their fills can be trusted."""

from __future__ import annotations

import math
import statistics

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import imputation, profiling, regression
from rentscope.operators.smoothing import fit_series
from rentscope.operators.snapshots import distinct_snapshots
from rentscope.operators.split import train_valid_split
from rentscope.plans.common import analysis, current, listings
from rentscope.plans.regression import PRICE_PREDICTORS
from rentscope.session import materialize

DATES = ["first_review", "last_review"]
# Columns filled by chained forests: rooms, review scores, review rate and review dates (as days).
FOREST_COLUMNS = [
    "bedrooms", "beds", "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location", "review_scores_value",
    "reviews_per_month", *DATES,
]
# Complete columns that serve only as predictors.
FOREST_PREDICTORS = [
    "accommodates", "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "calculated_host_listings_count", "latitude", "longitude",
]
FORECAST_MONTHS = 6


def _dates_as_days(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.unix_date(c) for c in DATES})


def fill_listings(rows: DataFrame) -> DataFrame:
    """``id`` and the twelve columns of listing rows with their gaps filled, with ``_miss_`` and ``_spread_`` of each."""
    filled = imputation.chained_forest_fill(_dates_as_days(rows), "id", FOREST_COLUMNS, FOREST_PREDICTORS)
    return filled.withColumns({c: F.date_from_unix_date(c) for c in DATES})


def impute_chained_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis listings with gaps in twelve columns filled by chained forests, and how much five runs differ in each fill."""
    filled = fill_listings(analysis(spark, folder, [*FOREST_COLUMNS, *FOREST_PREDICTORS]))
    return filled.select(
        "id",
        *FOREST_COLUMNS,
        *[F.col(f"_miss_{c}").alias(f"{c}_was_missing") for c in FOREST_COLUMNS],
        *[F.when(F.col(f"_miss_{c}"), F.col(f"_spread_{c}")).alias(f"{c}_spread") for c in FOREST_COLUMNS],
    )


def imputation_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per column whether the five runs of the chained forests have become alike (r_hat near 1), for analysis listings."""
    rows = _dates_as_days(analysis(spark, folder, [*FOREST_COLUMNS, *FOREST_PREDICTORS]))
    return imputation.agreement(imputation.completed_sets(rows, "id", FOREST_COLUMNS, FOREST_PREDICTORS), FOREST_COLUMNS)


def imputation_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hide about a sixteenth of the known values, fill them with the real gaps, and compare: error per column, and that of the median.

    A value is hidden by its column name and listing id alone. ``rmse`` is the error of the mean of five fills.
    """
    rows = materialize(_dates_as_days(analysis(spark, folder, [*FOREST_COLUMNS, *FOREST_PREDICTORS])), "imputation-check")
    known = {c: ~profiling.missing(rows, c) for c in FOREST_COLUMNS}
    hidden = {c: known[c] & F.md5(F.concat(F.lit(f"{c}:"), F.col("id").cast("string"))).startswith("0") for c in FOREST_COLUMNS}
    left = rows.withColumns({c: F.when(~hidden[c], F.col(c)) for c in FOREST_COLUMNS})
    sets = imputation.completed_sets(left, "id", FOREST_COLUMNS, FOREST_PREDICTORS)
    fills = sets.groupBy("id").agg(*[F.avg(F.col(c).cast("double")).alias(f"fill_{c}") for c in FOREST_COLUMNS])
    values = F.array(*[
        F.struct(F.lit(c).alias("column"), known[c].alias("known"), hidden[c].alias("hidden"), F.col(c).cast("double").alias("value"), F.col(f"fill_{c}").alias("fill"))
        for c in FOREST_COLUMNS
    ])
    medians = profiling.quantiles_from_counts(profiling.value_counts(left, FOREST_COLUMNS), ["column"], [0.5], "median")
    long = rows.join(fills, "id").select(F.explode(values).alias("v")).select("v.*")
    # One median per column.
    compared = long.join(F.broadcast(medians), "column", "left")
    error = lambda guess: F.sqrt(F.avg(F.when(F.col("hidden"), F.pow(guess - F.col("value"), F.lit(2)))))
    found = compared.groupBy("column").agg(
        F.count_if("known").alias("known"), F.count_if("hidden").alias("hidden"), error(F.col("fill")).alias("rmse"), error(F.col("median")[0]).alias("median_rmse")
    )
    return spark.createDataFrame([(c,) for c in FOREST_COLUMNS], "column string").join(found, "column", "left").fillna(0, ["known", "hidden"])


def _estimates(rows: DataFrame) -> tuple[list[float | None], list[float | None], int]:
    """Coefficients and squared standard errors of the log-price fit on ``rows``, None where the data don't determine them."""
    terms = len(PRICE_PREDICTORS) + 1
    try:
        model = regression.ols_fit(rows, "log_price", PRICE_PREDICTORS)
    except np.linalg.LinAlgError:
        return [None] * terms, [None] * terms, rows.count()
    variances = [model.sigma**2 * model.xtx_inv[i, i] for i in range(terms)]
    return list(map(float, model.coef)), [v if math.isfinite(v) else None for v in variances], model.m


def imputed_price_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-price coefficients without dropping listings that lack a bedroom count, next to those of complete listings.

    The gaps of all analysis listings are filled five times from the twelve imputed columns alone, the
    completed tables are written under the shared checkpoint folder, each is fitted, and the fits are
    pooled by Rubin's rules.
    """
    columns = list(dict.fromkeys([*FOREST_COLUMNS, *PRICE_PREDICTORS, "price"]))
    rows = materialize(_dates_as_days(analysis(spark, folder, columns)), "price-rows")
    sets = materialize(imputation.completed_sets(rows, "id", FOREST_COLUMNS).drop("sums"), "completed-sets")
    priced = train_valid_split(rows.filter("price > 0").withColumn("log_price", F.ln("price")))
    train = priced.filter("split = 'train'").select("id", "log_price", *PRICE_PREDICTORS).cache()
    filled = train.drop("bedrooms").join(sets.select("id", "set", "bedrooms").filter("bedrooms is not null"), "id").cache()
    fits = [_estimates(filled.filter(F.col("set") == n)) for n in range(1, 6)]
    complete, _, complete_rows = _estimates(train.filter("bedrooms is not null"))
    out = []
    for i, term in enumerate([regression.INTERCEPT, *PRICE_PREDICTORS]):
        estimates, variances = [f[0][i] for f in fits], [f[1][i] for f in fits]
        estimate = None if None in estimates else statistics.fmean(estimates)
        error = None if None in [*estimates, *variances] else math.sqrt(statistics.fmean(variances) + 1.2 * statistics.variance(estimates))
        out.append((term, estimate, error, complete[i], fits[0][2], complete_rows))
    return spark.createDataFrame(out, "term string, estimate double, std_error double, complete_estimate double, rows long, complete_rows long")


def impute_review_dates_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Review dates of every listing round, gaps filled by smoothing forecasts.

    The series are a neighbourhood's mean review dates by the month in which hosts signed up, so they span years.
    """
    rows = distinct_snapshots(listings(spark, folder).select("id", "scrape_id", "neighbourhood_cleansed", "host_since", *DATES))
    rows = _dates_as_days(rows)
    for c in DATES:
        rows = imputation.forecast_fill(rows, "neighbourhood_cleansed", "host_since", c)
    return rows.select(
        "id", "scrape_id", *[F.date_from_unix_date(F.round(c).cast("int")).alias(c) for c in DATES],
        "first_review_filled", "last_review_filled", "first_review_model", "last_review_model",
    )


def new_listing_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many listings of each neighbourhood will get their first review in each of the six months after the last full one.

    The series counts first reviews per month, months without any included.
    """
    latest = listings(spark, folder).agg(F.trunc(F.max("last_scraped"), "month")).first()[0]
    rows = current(spark, folder, ["neighbourhood_cleansed", "first_review"]).filter("neighbourhood_cleansed is not null and first_review is not null")
    counts = rows.groupBy(F.col("neighbourhood_cleansed").alias("series"), F.trunc("first_review", "month").alias("month")).agg(F.count(F.lit(1)).alias("value")).cache()
    end = F.lit(latest)
    span = counts.groupBy("series").agg(F.min("month").alias("first")).filter(F.col("first") < end)
    months = span.select("series", F.explode(F.sequence("first", F.add_months(end, -1), F.expr("interval 1 month"))).alias("month"))
    series = months.join(counts, ["series", "month"], "left").fillna(0, ["value"])
    found = fit_series(series, ahead=FORECAST_MONTHS).filter(F.col("month") >= end)
    # A neighbourhood whose first reviews are all of the latest month has no series yet.
    ahead = F.explode(F.sequence(end, F.add_months(end, FORECAST_MONTHS - 1), F.expr("interval 1 month")))
    new = counts.select("series").distinct().join(span, "series", "left_anti").select("series", ahead.alias("month"), F.lit(0).alias("months"))
    return found.unionByName(new, allowMissingColumns=True).select(
        F.col("series").alias("neighbourhood_cleansed"), "month", "months", "model", "aicc", "forecast"
    )
