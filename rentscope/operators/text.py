"""Word occurrences, stop words and word counts.

Tokenising is a generator (``posexplode``) over a regular-expression
extraction, so each text is split inside the task that reads it. Counting
words is one aggregate with a partial count per partition; stemming runs on
the distinct words only and is followed by a second, small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import stem, words


def tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, position, word)``: one row per word occurrence, position 1-based within the text."""
    return df.select(key, F.posexplode(words(F.col(text))).alias("_pos", "word")).select(
        key, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Token rows whose word equals no stop word exactly (any language)."""
    stops = stop_words.select(F.col("word").alias(word_col)).filter(F.col(word_col).isNotNull()).distinct()
    return tokens.join(stops, word_col, "left_anti")


def word_counts(tokens: DataFrame) -> DataFrame:
    """``(word, n)`` over all token rows."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def stem_counts(counts: DataFrame) -> DataFrame:
    """``(stem, words, n)`` from ``(word, n)``: distinct words per stem and their total occurrences."""
    stemmed = counts.withColumn("stem", stem(F.col("word")))
    return stemmed.groupBy("stem").agg(F.count(F.lit(1)).alias("words"), F.sum("n").cast("bigint").alias("n"))


def top_stems(stems: DataFrame, k: int = 20) -> DataFrame:
    """The k stems with most occurrences, ties by stem, with rank 1..k."""
    from pyspark.sql import Window

    top = stems.orderBy(F.desc("n"), F.asc("stem")).limit(k)
    # The window runs over at most k rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("stem"))).cast("int")
    return top.select("stem", "n", rank.alias("rank"))
