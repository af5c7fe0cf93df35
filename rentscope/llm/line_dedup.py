"""Removing lines that a document shares with earlier ones, by pairwise alignment.

Every line points to the first document that holds it. So a line in a million
documents makes a million links, not a pair for any two of them, and no line is
too common to count. A document and the earlier ones that it shares lines with
are aligned by patience diff: lines that stand once on both sides are the
anchors, and the longest run of anchors in the same order on both sides is the
alignment. Runs of aligned lines are deleted from the later document if they
hold enough words. The first document with a line always keeps it.

The first document with a line can have it in another order than later ones. So
a document whose lines stay open after that is aligned with further partners:
with all earlier documents that share one of its rare lines, and, for lines of
any frequency, with the first document that has the same two shared lines in a
row. A line brings few partners either way, so twice the documents make twice the
pairs. Only the order of shared lines counts in this: documents with the same shared
lines in the same order stand for each other, and the first of them is compared for all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A shared block of fewer words stays: short lines recur by chance.
MIN_WORDS = 5
#: A line that more orders of lines have is not rare.
RARE = 8


def line_keys(text: str) -> list[tuple[int, int]]:
    """Place and hash of the lines that have text.

    The second and later copies of a line within a document get hashes of
    their own, so that each key stands once in a document and can be an anchor.
    """
    seen: Counter[str] = Counter()
    keys = []
    for place, line in enumerate(text.split("\n")):
        line = line.strip()
        if line:
            seen[line] += 1
            hashed = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), seen[line])
            keys.append((place, hashed - (1 << 64) if hashed >> 63 else hashed))
    return keys


def aligned(anchors: list[tuple[int, int]]) -> list[int]:
    """Places of the longest run of anchors (place here, place there) that keeps its order on both sides."""
    tops: list[int] = []
    piles: list[int] = []
    below: dict[int, int | None] = {}
    anchors = sorted(anchors)
    for i, (_, there) in enumerate(anchors):
        pile = bisect_left(tops, there)
        below[i] = piles[pile - 1] if pile else None
        tops[pile : pile + 1] = [there]
        piles[pile : pile + 1] = [i]
    out, at = [], piles[-1] if piles else None
    while at is not None:
        out.append(anchors[at][0])
        at = below[at]
    return out[::-1]


def settled(shared: list[tuple[int, int, int, int]], own: int) -> tuple[list[int], list[int]]:
    """Places of lines that are aligned with the first document that has them, and of those that are still open.

    ``shared`` has place, key, first document and place there of each shared
    line of the document ``own``. The lines that it has first are neither.
    """
    by_document = defaultdict(list)
    for here, _, document, there in shared:
        if document != own:
            by_document[document].append((here, there))
    common = {place for anchors in by_document.values() for place in aligned(anchors)}
    return sorted(common), sorted({here for anchors in by_document.values() for here, _ in anchors} - common)


def without_blocks(text: str, common: set[int], min_words: int) -> tuple[str, list[int]]:
    """The text without blocks of common lines, and the places of the lines that went.

    Lines without text inside or after a block go with it.
    """
    lines = text.split("\n")
    gone: list[int] = []
    block: list[int] = []
    words = 0
    for place in range(len(lines) + 1):
        if place < len(lines) and (place in common or block and not lines[place].strip()):
            block.append(place)
            words += len(lines[place].split())
            continue
        if words >= min_words:
            gone += block
        block, words = [], 0
    dropped = set(gone)
    return "\n".join(line for place, line in enumerate(lines) if place not in dropped), gone


def shared_lines(docs: DataFrame) -> DataFrame:
    """The shared lines of each document that has some, in order.

    Returns ``doc_id, places, keys, common, open, order``: ``common`` and
    ``open`` are places as ``settled`` tells them, ``order`` is a hash of ``keys``.
    """

    @F.arrow_udf("array<struct<place:int,key:long>>")
    def keyed(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("place", pa.int32()), ("key", pa.int64())]))
        return pa.array([[{"place": p, "key": k} for p, k in line_keys(t.as_py() or "")] for t in texts], kind)

    @F.arrow_udf("struct<common:array<int>,open:array<int>>")
    def split(ids: pa.Array, shared: pa.Array) -> pa.Array:
        rows = []
        for own, found in zip(ids.to_pylist(), shared):
            common, still_open = settled([(s["place"], s["key"], s["document"], s["there"]) for s in found.as_py()], own)
            rows.append({"common": common, "open": still_open})
        return pa.array(rows, pa.struct([("common", pa.list_(pa.int32())), ("open", pa.list_(pa.int32()))]))

    lines = docs.filter("doc_id is not null").select("doc_id", F.explode(keyed("text")).alias("line")).select("doc_id", "line.place", "line.key")
    first = (
        lines.groupBy("key")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
        .filter("last > first.doc_id")
        .select("key", F.col("first.doc_id").alias("document"), F.col("first.place").alias("there"))
    )
    held = lines.join(first, "key").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("place", "key", "document", "there"))).alias("shared"))
    return held.withColumn("split", split("doc_id", "shared")).select(
        "doc_id", F.col("shared.place").alias("places"), F.col("shared.key").alias("keys"), "split.common", "split.open", F.xxhash64("shared.key").alias("order")
    )


def _further_partners(unlike: DataFrame, holders: DataFrame) -> DataFrame:
    """``doc_id, partner``: earlier ``holders`` of a rare open line of the documents ``unlike``, and the first one of each two lines in a row."""
    lines = unlike.select("doc_id", "open", F.explode(F.arrays_zip("places", "keys")).alias("line"))
    open_lines = lines.filter(F.array_contains("open", F.col("line.places"))).select("doc_id", F.col("line.keys").alias("key")).checkpoint()
    held = holders.select(F.col("doc_id").alias("partner"), F.explode("keys").alias("key")).join(open_lines.select("key").distinct(), "key")
    rare = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") <= RARE).select("key")
    by_line = open_lines.join(rare, "key").join(held, "key").select("doc_id", "partner")
    # A document's last shared line makes a step of its own.
    steps = F.explode(F.zip_with("keys", F.slice("keys", F.lit(2), F.size("keys")), lambda a, b: F.xxhash64(a, b))).alias("step")
    first = holders.select("doc_id", steps).groupBy("step").agg(F.min("doc_id").alias("partner"))
    by_step = unlike.select("doc_id", steps).join(first, "step").select("doc_id", "partner")
    return by_line.union(by_step).filter("partner < doc_id").distinct()


def common_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, common``: places of the lines that are aligned with an earlier document, for each document with such lines."""

    @F.arrow_udf("array<int>")
    def matched(places: pa.Array, keys: pa.Array, other_places: pa.Array, other_keys: pa.Array) -> pa.Array:
        rows = []
        for here, key, there, other in zip(places, keys, other_places, other_keys):
            place_of = dict(zip(other.as_py(), there.as_py()))
            rows.append(aligned([(p, place_of[k]) for p, k in zip(here.as_py(), key.as_py()) if k in place_of]))
        return pa.array(rows, pa.list_(pa.int32()))

    held = shared_lines(docs).checkpoint()
    firsts = held.groupBy("order").agg(F.min("doc_id").alias("doc_id"))
    # Later documents of an order have all their shared lines in its first one.
    unlike = held.filter(F.size("open") > 0).join(firsts.select("doc_id"), "doc_id", "left_semi")
    pairs = _further_partners(unlike, held.join(firsts.select("doc_id"), "doc_id", "left_semi"))
    partners = held.select(F.col("doc_id").alias("partner"), F.col("places").alias("other_places"), F.col("keys").alias("other_keys"))
    found = (
        pairs.join(held.select("doc_id", "places", "keys"), "doc_id")
        .join(partners, "partner")
        .select("doc_id", F.explode(matched("places", "keys", "other_places", "other_keys")).alias("place"))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("more"))
    )
    whole = F.col("doc_id") > F.col("first_doc_id")
    return (
        held.join(firsts.select("order", F.col("doc_id").alias("first_doc_id")), "order")
        .join(found, "doc_id", "left")
        .select("doc_id", F.when(whole, F.col("places")).when(F.col("more").isNull(), F.col("common")).otherwise(F.array_union("common", "more")).alias("common"))
        .filter(F.size("common") > 0)
    )


def remove_shared_lines(docs: DataFrame, min_words: int = MIN_WORDS, report: str = "removed_lines") -> DataFrame:
    """``docs`` with ``text`` cleaned, and the column ``report``: the places of the lines that went.

    All other columns stay as they are; only one with the name of ``report`` is replaced.
    Documents are earlier if their doc_id is smaller; rows of one doc_id are the same
    document. Rows without doc_id or text stay as they are. A document that repeats
    earlier ones wholly is left with an empty text. A text may have any length, but
    the hashes of its lines have to fit into a task.
    """

    @F.arrow_udf("struct<text:string,removed:array<int>>")
    def cleaned(texts: pa.Array, common: pa.Array) -> pa.Array:
        rows = []
        for text, places in zip(texts, common):
            text, places = text.as_py(), places.as_py()
            gone: list[int] = []
            if text is not None and places:
                text, gone = without_blocks(text, set(places), min_words)
            rows.append({"text": text, "removed": gone})
        return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.int32()))]))

    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    joined = rows.join(common_lines(docs), "doc_id", "left").select("row", cleaned("row.text", "common").alias("cleaned"))
    kept = [F.col("cleaned.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != report]
    return joined.select(*kept, F.col("cleaned.removed").alias(report))
