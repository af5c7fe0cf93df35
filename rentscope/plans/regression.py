"""Log-price regression queries on the analysed neighbourhood."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import regression
from rentscope.operators.split import train_valid_split
from rentscope.plans.common import analysis

# Predictors of the final log-price model.
PRICE_PREDICTORS = ["accommodates", "bedrooms", "availability_30", "availability_60", "availability_90"]
# Predictors offered to backward selection; property_type enters as one categorical term.
STEPWISE_PREDICTORS = [
    "accommodates", "bedrooms", "beds", "availability_30", "availability_60", "availability_90", "longitude",
]


def model_rows(spark: SparkSession, folder: str, more: Sequence[str] = ()) -> DataFrame:
    """Analysis rows with a positive price and all predictors, with ``log_price`` and ``split``."""
    rows = analysis(spark, folder, [*PRICE_PREDICTORS, *more, "price"])
    keep = F.col("price") > 0
    for c in PRICE_PREDICTORS:
        keep = keep & F.col(c).isNotNull()
    rows = rows.filter(keep).withColumn("log_price", F.ln("price"))
    return train_valid_split(rows)


def _fit(rows: DataFrame) -> regression.OlsModel:
    return regression.ols_fit(rows.filter(F.col("split") == "train"), "log_price", PRICE_PREDICTORS)


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of log price on five listing numbers, fitted on training rows."""
    return regression.coefficient_table(_fit(model_rows(spark, folder).cache()), spark)


def ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors, t and p values, and overall fit statistics of the log-price fit."""
    return regression.ols_summary(_fit(model_rows(spark, folder).cache()), spark)


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted log price of every kept analysis listing."""
    rows = model_rows(spark, folder).cache()
    model = _fit(rows)
    return rows.select("id", "split", F.col("log_price").alias("actual"), model.prediction().alias("predicted"))


def regression_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Error measures of the log-price fit on training and validation rows."""
    rows = model_rows(spark, folder).cache()
    model = _fit(rows)
    return regression.error_measures(rows, "log_price", model.prediction(), ["split"]).drop("rows")


def price_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the final log-price model on training rows and report its accuracy on both splits."""
    rows = model_rows(spark, folder).cache()
    model = _fit(rows)
    return regression.error_measures(rows, "log_price", model.prediction(), ["split"])


def sums_of_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Total, explained and residual sums of squares on validation rows."""
    rows = model_rows(spark, folder).cache()
    model = _fit(rows)
    valid = rows.filter(F.col("split") == "valid")
    return regression.sums_of_squares(valid, "log_price", model.prediction(), float(model.coef[0]))


def regression_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: fitted value, residuals, leverage, Cook's distance and normal quantile."""
    rows = model_rows(spark, folder).cache()
    model = _fit(rows)
    train = rows.filter(F.col("split") == "train")
    return regression.diagnostics(model, train, "id", "log_price")


def backward_eliminate(spark: SparkSession, folder: str) -> DataFrame:
    """Backward stepwise selection by AIC from seven predictors and property type."""
    rows = analysis(spark, folder, [*STEPWISE_PREDICTORS, "property_type", "price"])
    keep = (F.col("price") > 0) & F.col("property_type").isNotNull()
    for c in STEPWISE_PREDICTORS:
        keep = keep & F.col(c).isNotNull()
    rows = rows.filter(keep).withColumn("log_price", F.ln("price"))
    return regression.backward_eliminate(rows, "log_price", STEPWISE_PREDICTORS, "property_type")


def typed_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and significance of the log-price fit with longitude and one coefficient per property type.

    The first type in code-point order is the baseline.
    """
    train = model_rows(spark, folder, ["longitude", "property_type"]).filter(F.col("split") == "train").cache()
    moments = regression.category_moments(train, "log_price", ["longitude", *PRICE_PREDICTORS], ["property_type"])
    types = [column for column in moments.columns if column[0] == "property_type"]
    order = [(regression.INTERCEPT, None), ("longitude", None), *types[1:], *[(c, None) for c in PRICE_PREDICTORS]]
    schema = (
        "term string, level string, estimate double, std_error double, t_value double, p_value double, "
        "r_squared double, adj_r_squared double, sigma double, f_statistic double"
    )
    return spark.createDataFrame(regression.category_summary(moments, order), schema)
