"""Near-duplicate documents by SimHash, compared in bit slices.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set. Two fingerprints link when at most ``radius`` bits differ.

Equal fingerprints are one node. To find the links between different ones, the
64 bits are cut into ``radius + 2`` bands: of two fingerprints within the
radius at least two bands are equal, so each fingerprint is filed under every
pair of its bands. Fingerprints filed together are compared in blocks of
bounded size. A block stores them as bit planes, one machine word holding the
same bit of 64 fingerprints, and counts differing bits in carry-save counters;
a fingerprint leaves the comparison once it is too far from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.components import components, local_roots

BITS = 64
#: Fingerprints compared with each other at once; larger groups are cut and their parts paired.
BLOCK = 2048
_HASHES_AT_ONCE = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit number; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = words[start : min(n, start + _HASHES_AT_ONCE) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if n > 1 or len(words) == shingle_words else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of fingerprints that differ in at most ``radius`` bits."""
    n = len(prints)
    planes = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    words = -(-n // 64)
    packed = np.zeros((BITS, words * 8), np.uint8)
    packed[:, : -(-n // 8)] = np.packbits(planes, axis=1, bitorder="little")
    packed = packed.view("<u8")
    flip = np.where(planes, _ALL, np.uint64(0))
    # Pairs are told once: what lies at or before a fingerprint counts as too far.
    far = np.zeros((n, words * 64), np.uint8)
    far[:, n:] = 1
    far[np.tri(n, words * 64, dtype=bool)] = 1
    over = np.packbits(far, axis=1, bitorder="little").view("<u8")
    rows = np.arange(n)
    depth = int(radius).bit_length()
    slack = (1 << depth) - 1 - radius
    digits = [np.full_like(over, _ALL if slack >> k & 1 else 0) for k in range(depth)]
    for bit in range(BITS):
        carry = packed[bit] ^ flip[bit][rows, None]
        for k in range(depth):
            digits[k], carry = digits[k] ^ carry, digits[k] & carry
        over |= carry
        if bit % 8 == 7:
            near = (over != _ALL).any(axis=1)
            if not near.all():
                rows, over, digits = rows[near], over[near], [d[near] for d in digits]
            if not len(rows):
                break
    if not len(rows):
        return rows, rows
    i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links between nodes whose fingerprints are within the radius.

    ``prints`` has one row ``node, fingerprint`` per different fingerprint. Returns
    ``a, b`` (b the smaller): not every pair, but enough to reach every node
    of a group from any other.
    """
    bands = radius + 2
    edges = [BITS * k // bands for k in range(bands + 1)]
    masks = [sum(1 << b for b in range(edges[k], edges[k + 1])) for k in range(bands)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(n).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[x] | masks[y]))).alias("bits")) for n, (x, y) in enumerate(combinations(range(bands), 2))]
    filed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("node", "fingerprint", "key.band", "key.bits")
    half = BLOCK // 2
    crowded = filed.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > half)
    parts = F.coalesce(F.ceil(F.col("n") / half), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    filed = (
        filed.join(crowded, ["band", "bits"], "left")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "fingerprint", F.xxhash64("band", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            node = np.sort(block["node"].to_numpy())
            order = np.argsort(block["node"].to_numpy(), kind="stable")
            i, j = near_pairs(np.ascontiguousarray(block["fingerprint"].to_numpy()[order]), radius)
            root = local_roots(len(node), i, j)
            joined = np.flatnonzero(root != np.arange(len(node)))
            if len(joined):
                found = pd.DataFrame({"a": node[joined], "b": node[root[joined]]})
                yield found[found["a"] != found["b"]]

    return filed.repartition("block").sortWithinPartitions("block").mapInPandas(linked, "a long, b long")


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut rows sorted by ``block`` into pieces of about BLOCK rows that keep each block whole."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ends = np.flatnonzero(np.diff(rest["block"].to_numpy())) + 1
        start = 0
        while len(rest) - start > BLOCK:
            fits = ends[(ends > start) & (ends <= start + BLOCK)]
            later = ends[ends > start + BLOCK]
            end = fits[-1] if len(fits) else later[0] if len(later) else None
            if end is None:
                break
            yield rest.iloc[start:end]
            start = end
        rest = rest.iloc[start:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a signed 64-bit number; ``component_id`` is the smallest
    doc_id reachable over links, the document itself included. Documents
    without words, missing texts included, have fingerprint 0 and link like any
    other. Repeated rows share a group. A row without doc_id gets its group's
    component, or none if no document of its fingerprint has an id.
    """
    hashed = with_fingerprints(docs, shingle_words).checkpoint()
    nodes = hashed.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = components(near_links(nodes, radius))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return hashed.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that of the smallest doc_id.

    Rows without doc_id come after all others. Of rows with one doc_id, and of
    those without, the smallest hash of the whole row decides.
    """
    mark = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    marked = docs.select(F.struct(*docs.columns).alias("row"), mark.alias("mark"))
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "mark")
    hashed = with_fingerprints(marked.select(place.alias("doc_id"), "row.text"), shingle_words)
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fingerprint")).checkpoint()
    roots = components(near_links(nodes.select("node", "fingerprint"), radius))
    groups = nodes.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("group")).agg(F.min("first").alias("first"))
    kept = marked.join(groups.select("first.mark"), "mark", "left_semi")
    # Equal rows have one mark.
    copy = F.row_number().over(Window.partitionBy("mark").orderBy("mark"))
    return kept.withColumn("copy", copy).filter("copy = 1").select("row.*")
