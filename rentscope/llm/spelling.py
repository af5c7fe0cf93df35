"""Spelling variants: which rare words are one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into
the other. They are found by asymmetric chunks. The shorter word is cut into two
disjoint chunks, its first and its last half; one edit leaves one of them whole.
The longer word offers its positional grams of the same length, and a chunk can
only match one at its own place or, if the lengths differ, one place further.
What a chunk and a gram bring together is then verified.

Where very many words share a half, they are compared by what is left of a word
without one of its characters instead, so that no group is compared pair by pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Latin letters. Only A-Z have their case removed.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
_WORDS_AT_ONCE = 1 << 18
#: Words that may share a half before they are compared without it.
CROWDED = 512


def count_words(docs: DataFrame, min_length: int) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` characters occurs in the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes lose the case of A-Z only.
                words = WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace"))
                counts.update(w for w in words if len(w) >= min_length)
                if len(counts) >= _WORDS_AT_ONCE:
                    yield _table(counts)
                    counts.clear()
        if counts:
            yield _table(counts)

    found = docs.select(F.col("text").cast("binary")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every word of ``word, n`` with each word that is exactly one edit away."""
    size = F.length("word")
    chunks = words.select(
        "word", "n", size.alias("size"), F.explode(F.expr("array(struct(true as start, left(word, length(word) div 2) as part), struct(false as start, right(word, length(word) div 2) as part))"))
    ).select("word", "n", "size", "col.start", "col.part")
    # A gram at every place, for chunks of a word of the same length or one shorter; those out of reach go.
    placed = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"))
        .select("*", F.explode(F.expr("sequence(0, length(word) - size div 2)")).alias("place"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("start"))
        .filter(F.expr("place = if(start, 0, length(word) - size div 2)"))
    )
    grams = placed.select("word", "n", "size", "start", F.expr("substring(word, place + 1, size div 2)").alias("part"))
    key = ["size", "start", "part"]
    crowded = chunks.union(grams.select(chunks.columns)).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > CROWDED).select(key)
    short, long = (d.join(crowded, key, "left_anti") for d in (chunks, grams))
    met = short.join(long.withColumnsRenamed({"word": "near", "n": "near_n"}), key)
    pairs = met.filter(
        "(size < length(near) or word < near)"
        # Whoever shares both halves meets once.
        " and (start or left(word, size div 2) <> left(near, size div 2))"
        " and levenshtein(word, near, 1) = 1"
    ).select("word", "n", "near", "near_n")
    in_crowds = chunks.union(grams.select(chunks.columns)).join(crowded, key, "left_semi").select("word", "n").distinct()
    pairs = pairs.union(_near_by_rest(in_crowds)).distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _near_by_rest(words: DataFrame) -> DataFrame:
    """Pairs of near words, by what is left of a word without one of its characters."""
    rests = words.select("word", "n", F.posexplode(F.expr("transform(sequence(1, length(word)), i -> concat(left(word, i - 1), substring(word, i + 1)))")).alias("place", "rest"))
    other = rests.withColumnsRenamed({"word": "near", "n": "near_n"})
    replaced = rests.join(other, ["place", "rest"]).filter("word < near")
    longer = words.join(other, F.col("word") == F.col("rest"))
    return replaced.select("word", "n", "near", "near_n").union(longer.select("word", "n", "near", "near_n"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the texts.

    Words are runs of Latin letters, without the case of A-Z, that have at least
    ``min_length`` characters and occur ``min_count`` times. ``n_near`` counts the words one
    edit away. ``form`` is the most frequent of them (of equally frequent ones the
    first in code-point order) if it occurs at least ``ratio`` times as often as the word,
    else missing. ``root`` is reached by following forms to the last one; a word without
    form is its own. Missing and empty texts have no words; repeated rows count again.
    """
    words = count_words(docs, min_length).filter(F.col("n") >= min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= F.col("n") * ratio
    found = (
        words.join(best, "word", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.col1")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = _last_forms(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the end. Every round doubles the steps, and each step multiplies a word's count."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
