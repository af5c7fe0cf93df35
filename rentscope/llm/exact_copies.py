"""Exact copies of documents, found by progressive refinement.

A text is told from all others by the cheapest measure that does it. Texts are
grouped by their length and, within a length, by a hash of how they begin; only
those that still have company are read whole and told apart by a SHA-256 digest.

Which beginnings have company is kept in a bitmap of a fixed size, small enough
for every executor, so that no text is ever shuffled. Beginnings that fall on one
bit are settled by their digests, so a full bitmap costs time but no correctness.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a text that its first hash covers.
BEGINNING = 64
#: Bits of the bitmap. It reaches the executors as a table of 64 bits a row.
BITS = 1 << 24


def lower_ascii(text: Column | str) -> Column:
    """The text with A-Z in lower case and every other character as it is; empty if missing."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def duplicate_groups(docs: DataFrame, carry: Column | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for every row of ``docs``, and ``carried`` if ``carry`` is given.

    Texts are equal if they are identical but for the case of A-Z; a missing text
    is an empty one. Of equal texts the row with the largest doc_id is kept,
    ``keep_id`` is its id, and ``group_size`` counts the rows. Exactly one row of a
    group is kept: of rows that share the largest doc_id any one, and a row
    without doc_id only if no other has one. ``carry`` is an expression over
    ``docs``, such as a digest, that comes along with every row. Texts may have any
    length; a group may hold any share of the rows.
    """
    text = F.coalesce("text", F.lit(""))
    # The case of A-Z changes no length.
    measured = docs.select(
        "doc_id",
        "text",
        F.octet_length(text).alias("size"),
        F.xxhash64(lower_ascii(F.substring(text, 1, BEGINNING))).alias("head"),
        (F.lit(None) if carry is None else carry).alias("carried"),
    ).withColumn("bit", F.pmod(F.xxhash64("size", "head"), F.lit(BITS)))
    in_company = measured.groupBy("size", "head", "bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bitmap = in_company.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    looked_up = measured.join(F.broadcast(bitmap), F.expr("bit div 64") == F.col("word"), "left")
    shared = F.coalesce(F.getbit("bits", F.col("bit") % 64), F.lit(0)) == 1
    key = F.when(shared, F.unhex(F.sha2(lower_ascii("text"), 256))).otherwise(F.unhex(F.concat(F.hex("size"), F.lpad(F.hex("head"), 16, "0"))))
    rows = looked_up.select("doc_id", F.monotonically_increasing_id().alias("row"), key.alias("key"), "carried").checkpoint()

    # A large group is dealt over as many parts as a shuffle has, and their results are put together.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    whole = Window.partitionBy("key")
    groups = (
        rows.groupBy("key", "part")
        .agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("n"))
        .select("key", "part", F.max("best").over(whole).alias("best"), F.sum("n").over(whole).alias("group_size"))
    )
    found = rows.join(groups, ["key", "part"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "carried"
    )
    return found.drop("carried") if carry is None else found
