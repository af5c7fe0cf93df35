"""Profiling queries over the listings table as delivered (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import profiling
from rentscope.plans.common import listings


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, text and date columns with gaps, with their kind and missing count."""
    return profiling.missing_profile(listings(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null or NaN) of every column that has any."""
    return profiling.missing_counts(listings(spark, folder))


def complete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column with its position and whether it has no missing value."""
    return profiling.complete_columns(listings(spark, folder))


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every column classified as numeric, text, date or logical."""
    return profiling.column_kinds(listings(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every column, null counted as one value."""
    return profiling.cardinality_profile(listings(spark, folder))


def tukey_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 1.5-IQR fences of each int and double column except identifiers."""
    return profiling.tukey_fences(listings(spark, folder))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the Tukey fences, for the numeric columns that have gaps."""
    return profiling.outlier_counts(listings(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of each int and double column."""
    return profiling.column_summary(listings(spark, folder))
