"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled with one block of words. Slot ``i``
takes the golden-ratio point ``frac(i * 0.618...)`` through the cumulative
target weights to a source, so every stretch of the mix is close to the target
shares, not only the whole. Documents of a source are laid end to end in hash
order and cut into blocks of equally many words; the source's ``r``-th slot
takes its ``r``-th block and starts over when the blocks are used up, at most
three times.

A small source can get no slot at all in a large mix, and its last block is
seldom full. A source that is short of its target after the schedule gets further
slots, spread evenly over the mix, for its next blocks, the last one in part.

All of it is DataFrame work. Running totals are taken in two steps, per bucket
of hash-ordered rows and then over the buckets' totals, so a source that holds
a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: The step of 2^20 slots at once, so that large slot numbers keep their precision.
GOLDEN_HIGH = GOLDEN * (1 << 20) % 1.0
MAX_PASSES = 3
#: Words in a block of a large mix; a smaller mix takes a smaller block.
BLOCK_WORDS = 2048
#: A mix that is cut into blocks of under BLOCK_WORDS words has about so many slots.
SLOTS = 1 << 21
#: Cells of the unit interval over which slots and sources meet.
CELLS = 4096
_BUCKETS = 1 << 12


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Column | None = None) -> DataFrame:
    """Words that the mix takes from each source.

    ``sized`` has ``source`` and ``size``. Sources in code-point order, the
    missing one last, weigh 1, 2, 3 and so on again, or what ``weights`` says
    of ``source`` and ``position`` (from 0). They share the sum of all sizes by
    weight, but none takes over MAX_PASSES times its own size: the excess goes
    to the others by weight. That is the level at which the sources with the
    least room for their weight are full, found in one pass in order of that
    room.

    Returns ``source, source_size, weight, target``, one row per source.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    placed = per_source.withColumn("position", F.row_number().over(order) - 1)
    weight = weights if weights is not None else F.col("position") % 3 + 1
    room = placed.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") * F.lit(float(MAX_PASSES)))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "position")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = room.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    fits = F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct((F.col("room") / F.col("weight")).alias("r"), F.col("position").alias("p"), F.col("level").alias("level")))
    return levels.withColumn("share", F.min(fits).over(everything)["level"]).select(
        "source", "source_size", "weight", F.least("room", F.col("share") * F.col("weight")).alias("target")
    )


def _running_start(df: DataFrame, group: list[str], bucket: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    Rows are ordered by ``bucket`` and then ``order``. Buckets are summed first,
    so that no task holds a whole group. Missing group values count as a group.
    """
    totals = df.groupBy(*group, bucket).agg(F.sum(amount).alias("_total"))
    over_buckets = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_{c}") for c in [*group, bucket]], F.coalesce(F.sum("_total").over(over_buckets), F.lit(0)).alias("_offset")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, bucket]]
    in_bucket = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, same)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(in_bucket), F.lit(0)))
        .drop("_offset", *[f"_{c}" for c in [*group, bucket]])
    )


def schedule(targets: DataFrame, total: int, block: int) -> DataFrame:
    """The mix's slots: ``slot, source_no, turn`` (its place among its source's slots, from 0)."""
    spark = targets.sparkSession
    ends = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (
        targets.filter("target > 0")
        .withColumn("high", F.sum("target").over(ends) / F.sum("target").over(Window.partitionBy()))
        .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
        .withColumn("high", F.when(F.lead("high").over(Window.orderBy("source_no")).isNull(), F.lit(1.0)).otherwise(F.col("high")))
        .select("source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    )
    i = F.col("id")
    point = F.shiftright(i, 20) * F.lit(GOLDEN_HIGH) + (i % F.lit(1 << 20)) * F.lit(GOLDEN)
    slots = (
        spark.range(-(-total // block))
        .select(i.alias("slot"), (point - F.floor(point)).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    placed = slots.join(shares, "cell").filter("point >= low and point < high")
    placed = placed.select("slot", "source_no", F.shiftright("slot", 12).alias("stretch"), F.lit(1).alias("one"))
    return _running_start(placed, ["source_no"], "stretch", ["slot"], "one", "turn").select("slot", "source_no", "turn")


def filled_slots(targets: DataFrame, total: int, block: int) -> DataFrame:
    """The mix: ``slot, source_no, block, words``, in order of ``slot``.

    A source's turns take its blocks in order and start over after the last, MAX_PASSES
    times at most. ``words`` is less than a block only in the last slot of a source that was
    short of its target.
    """
    n_blocks = F.expr(f"(source_size + {block - 1}) div {block}")
    sources = targets.filter("source_size > 0").select("source_no", "source_size", F.round("target").cast("bigint").alias("target"), n_blocks.alias("n_blocks"))
    scheduled = (
        schedule(targets, total, block)
        .join(sources, "source_no")
        .filter(F.col("turn") < F.col("n_blocks") * MAX_PASSES)
        .select(F.col("slot").cast("double").alias("slot"), "source_no", "turn", (F.col("turn") % F.col("n_blocks")).alias("block"), F.lit(block).cast("long").alias("words"))
        .checkpoint()
    )
    # Words in the turns before this one.
    before = F.expr(f"turn div n_blocks * source_size + least(turn % n_blocks * {block}, source_size)")
    short = (
        sources.join(scheduled.groupBy("source_no").agg(F.count(F.lit(1)).alias("turns")), "source_no", "left")
        .withColumn("turn", F.coalesce("turns", F.lit(0).cast("long")))
        .withColumn("lacking", F.col("target") - before)
        .filter("lacking > 0")
        # Every pass may end with a block that is not full.
        .withColumn("turn", F.explode(F.sequence("turn", F.col("turn") + F.expr(f"lacking div {block}") + MAX_PASSES)))
        .withColumn("lacking", F.col("target") - before)
        .filter((F.col("lacking") > 0) & (F.col("turn") < F.col("n_blocks") * MAX_PASSES))
    )
    own = Window.partitionBy("source_no")
    spread = (F.row_number().over(own.orderBy("turn")) - 0.5) / F.count(F.lit(1)).over(own) * F.lit(float(-(-total // block)))
    # A source's last block counts as taken whole if all its words are.
    whole = F.col("lacking") >= F.least(F.lit(block), F.expr(f"source_size - turn % n_blocks * {block}"))
    words = F.when(whole, F.lit(block)).otherwise(F.col("lacking"))
    more = short.select(spread.alias("slot"), "source_no", "turn", (F.col("turn") % F.col("n_blocks")).alias("block"), words.alias("words"))
    return scheduled.union(more).drop("turn")


def _laid_out(docs: DataFrame, weights: Column | None, block_words: int | None) -> tuple[DataFrame, DataFrame, int]:
    """Every document with its stretch of its source's words, the slots of the mix, and the words in a block."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place")).checkpoint()
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    block = block_words or max(1, min(BLOCK_WORDS, total // SLOTS))
    targets = source_targets(sized, weights).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).checkpoint()
    known = targets.select(F.col("source").alias("_source"), "source_no", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    rows = (
        sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("bucket", F.shiftrightunsigned("place", 64 - _BUCKETS.bit_length() + 1))
        # Equal rows lie side by side; counting them keeps each one's stretch apart.
        .groupBy("doc_id", "source_no", "source_size", "target", "size", "place", "bucket")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("copies")
    )
    laid = _running_start(rows, ["source_no"], "bucket", ["place", "doc_id", "copy"], "size", "start")
    return laid, filled_slots(targets, total, block), block


def mix(docs: DataFrame, weights: Column | None = None, block_words: int | None = None) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken``, one row per row of
    ``docs``: its words, its source's words and target, and the words taken,
    repeats counted, never over MAX_PASSES times ``size``. A missing text is
    empty; an empty document or table gives zeros or no rows. Repeated rows are
    documents of their own, and a long text just fills more blocks. The result depends
    on the rows alone, not on their order or layout.

    ``block_words``: words in a slot; without it, BLOCK_WORDS, or fewer if the
    mix would have under SLOTS slots, so that small sources keep their share.
    """
    laid, slots, block = _laid_out(docs, weights, block_words)
    covered = F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))
    # An empty document lies in no block.
    pieces = laid.withColumn("block", F.explode(F.when(F.col("size") > 0, covered).otherwise(F.array(F.lit(-1).cast("long")))))
    used = slots.groupBy("source_no", "block").agg(F.count_if(F.col("words") == block).alias("passes"), F.max(F.when(F.col("words") < block, F.col("words"))).alias("part"))
    first = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    last = F.least(F.col("start") + F.col("size") - F.col("block") * block, F.lit(block))
    taken = F.coalesce("passes", F.lit(0)) * (last - first) + F.greatest(F.least(last, F.coalesce("part", F.lit(0))) - first, F.lit(0))
    return (
        pieces.join(used, ["source_no", "block"], "left")
        .groupBy("source_no", "place", "doc_id", "copy", "size", "source_size", "target")
        .agg(F.sum(F.when(F.col("block") >= 0, taken).otherwise(0)).cast("bigint").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in its order, with the columns of ``docs``.

    A document comes whole with every slot that takes its middle word, so every long stretch
    of the rows is near the target shares. Documents that aren't taken, and empty ones, go.
    Equal texts of one doc_id come and go together.
    """
    laid, slots, block = _laid_out(docs, None, None)
    middle = F.col("start") + F.expr("size div 2")
    placed = (
        laid.filter("size > 0 and copy = 1")
        .select("source_no", "place", (middle - middle % block).alias("from"), F.expr(f"(start + size div 2) div {block}").alias("block"), middle.alias("middle"))
        .join(slots, ["source_no", "block"])
        .filter(F.col("middle") - F.col("from") < F.col("words"))
        .select("place", "slot", "middle")
    )
    rows = docs.select(F.xxhash64("doc_id", "text").alias("place"), F.struct(*docs.columns).alias("row"))
    return rows.join(placed, "place").orderBy("slot", "middle", "place").select("row.*")
