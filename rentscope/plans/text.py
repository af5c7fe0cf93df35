"""Word queries over the neighbourhood overviews of current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import text
from rentscope.plans.common import current
from rentscope.sources.tables import read_table


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(current(spark, folder, ["neighborhood_overview"]), "id", "neighborhood_overview")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return text.remove_stop_words(_tokens(spark, folder), read_table(spark, folder, "stop_words"))


def tokenize_overviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence of current overviews, lower-cased, with its position."""
    return _tokens(spark, folder)


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences of current overviews without Spanish and English stop words."""
    return _kept(spark, folder).select("id", "position", "word")


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every non-stop word of current overviews."""
    return text.word_counts(_kept(spark, folder))


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words and occurrences per Porter stem."""
    return text.stem_counts(text.word_counts(_kept(spark, folder)))


def word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent stems of overviews after stop-word removal."""
    return text.top_stems(text.stem_counts(text.word_counts(_kept(spark, folder))), 20)
