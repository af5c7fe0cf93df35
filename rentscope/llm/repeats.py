"""Removing long passages that an earlier document already has, byte by byte.

A byte goes if some string of ``length`` bytes covers it that also starts in a
document with a smaller doc_id. Equal strings are found by their hashes, here
called ranks, in two steps; no suffixes are sorted. A position leaves as soon as
its string is unique:

1. by a shorter string within the ``length`` bytes, the *anchor*, which the
   smallest hash of eight bytes there selects. Neighbouring positions mostly
   share it, so they travel as one run, with a rank of the whole stretch of bytes
   that the run's strings cover. If an earlier document has the same stretch,
   it goes. If only the anchor also stands elsewhere, the run stays open;
2. by the ``length`` bytes themselves, for each position of an open run: these
   are the ends of shared passages.

Spark deals the ranks out by value, and the first document of equal ones keeps
its bytes. Ranks travel packed, many to a row, as a row for each would cost
several times its size. Each task first settles what repeats within its own
rows, so a passage that a third of all documents have is no hot group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.session import materialize

LENGTH = 50
#: Positions of a very long text that are handled at once.
_AT_ONCE = 1 << 18
#: Bytes of text that a task ranks at once, besides those of one long text.
_TEXT_AT_ONCE = 8 << 20
#: Bytes of text whose ranks one task compares at once, at most about.
_TEXT_PER_TASK = 32 << 20
#: Runs of a task with one anchor, beyond which they are taken as open at once.
_COMMON = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9)

#: What is known of the positions in a row of packed ranks.
_COMPARE, _REPEATED, _OPEN = 0, 1, 2
_KINDS = {"rank": "<i8", "anchor": "<u4", "doc": "<i8", "start": "<i4", "size": "<i4"}
_PACKED = "part int, kind int, " + ", ".join(f"{name} binary" for name in _KINDS)
_SPAN = "doc_id long, start int, end int, open boolean"


class Runs(NamedTuple):
    """Runs of positions with one anchor: first position, number, rank of the anchor and of the stretch."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    stretch: np.ndarray


def _joined(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The rank of a string from the ranks of two parts that cover it."""
    both = one * _MIX
    both ^= both >> np.uint64(32)
    both *= _MIX_AGAIN
    both ^= both >> np.uint64(29)
    both += other
    both *= _MIX
    return both ^ (both >> np.uint64(32))


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def _ranks(eights: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes from the given positions on."""
    rank = eights[at]
    for offset in [*range(8, length - 8, 8), length - 8]:
        rank = _joined(rank, eights[at + offset])
    return rank


def _runs_within(data: bytes, length: int) -> Runs:
    eights = _eights(data)
    anchor_length = length * 3 // 5
    # Of the eights within ``length`` bytes, the leftmost one with the smallest hash.
    low = _joined(eights, eights)
    at, span, window = np.arange(len(low), dtype=np.int32), 1, length - 7
    while span < window:
        step = min(span, window - span)
        right = low[step:] < low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        span += step
    # The anchor starts there, or so many whole steps before that it ends within the ``length`` bytes.
    here = np.arange(len(at), dtype=np.int32)
    at = here + (at - here) % (length - anchor_length + 1)
    start = np.flatnonzero(_first_of(at))
    count = np.diff(np.append(start, len(at)))
    anchor = _ranks(eights, at[start], anchor_length) & np.uint64(0xFFFFFFFF)
    # The first and the last string of a run overlap, so they cover its stretch.
    stretch = _joined(_ranks(eights, start, length), _ranks(eights, start + count - 1, length) + count.astype(np.uint64))
    return Runs(start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), stretch.view(np.int64))


def runs(data: bytes, length: int = LENGTH) -> Runs:
    """The runs of all positions at which ``length`` bytes start."""
    parts = []
    for first in range(0, max(len(data) - length + 1, 0), _AT_ONCE):
        part = _runs_within(data[first : first + _AT_ONCE + length - 1], length)
        parts.append(part._replace(start=part.start + first))
    return Runs(*map(np.concatenate, zip(*parts))) if parts else Runs(*(np.empty(0, np.int64) for _ in range(4)))


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in portions of bounded text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = np.append(np.flatnonzero(_first_of(ends // _TEXT_AT_ONCE)), len(ends)).tolist()
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def _first_of(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _repeated(rank: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same rank."""
    order = np.lexsort((doc, rank))
    new = _first_of(rank[order])
    first = doc[order][new][np.cumsum(new) - 1]
    out = np.empty(len(rank), bool)
    out[order] = doc[order] > first
    return out


def _shared(rank: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether another document has the same rank, how many rows have it, and whether a row has its first or last document."""
    order = np.lexsort((doc, rank))
    new = _first_of(rank[order])
    last = np.roll(new, -1)
    group = np.cumsum(new) - 1
    shared, rows, outer = np.empty(len(rank), bool), np.empty(len(rank), np.int64), np.empty(len(rank), bool)
    shared[order] = doc[order][last][group] > doc[order][new][group]
    rows[order] = np.diff(np.append(np.flatnonzero(new), len(new)))[group]
    outer[order] = new | last
    return shared, rows, outer


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches ``row, start, end`` that intervals of each row cover, without overlap, in order."""
    row = row.astype(np.int64) << 32
    order = np.argsort(row + start, kind="stable")
    starts, reach = (row + start)[order], np.maximum.accumulate((row + end)[order])
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] > reach[:-1]
    starts, ends = starts[first], reach[np.roll(first, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _packed(kind: int, part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, which holds its share of every column."""
    order = np.argsort(part, kind="stable")
    edges = np.append(np.flatnonzero(_first_of(part[order])), len(part))
    out = {"part": pa.array(part[order][edges[:-1]], pa.int32()), "kind": pa.array(np.full(len(edges) - 1, kind, np.int32))}
    for name, dtype in _KINDS.items():
        if name not in columns:
            out[name] = pa.nulls(len(edges) - 1, pa.binary())
            continue
        values = np.ascontiguousarray(columns[name][order], dtype).view(np.uint8).reshape(len(part), np.dtype(dtype).itemsize)
        # The bytes of equal weight stand together, as most of the high ones are equal and compress away.
        out[name] = pa.array([values[a:b].T.tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def _unpacked(rows: list[dict], name: str) -> np.ndarray:
    dtype = np.dtype(_KINDS[name])
    parts = [np.frombuffer(r[name], np.uint8).reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel() for r in rows]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, is_open: bool) -> pa.RecordBatch:
    columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(start + size, pa.int32()), pa.array(np.full(len(doc), is_open))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "open"])


def _ranked(packed: DataFrame, parts: int, length: int) -> DataFrame:
    """``doc_id, start, end, open``: stretches of bytes that are repeated, and positions of open runs."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == _COMPARE:
                    waiting.append(row)
                else:
                    yield _spans(*(_unpacked([row], c) for c in ("doc", "start", "size")), row["kind"] == _OPEN)
        if not waiting:
            return
        rank, doc, start = (_unpacked(waiting, c) for c in ("rank", "doc", "start"))
        by_anchor = waiting[0]["anchor"] is not None
        size = _unpacked(waiting, "size") if by_anchor else np.ones(len(doc), np.int32)
        gone = _repeated(rank, doc)
        yield _spans(doc[gone], start[gone], size[gone] + length - 1, False)
        if by_anchor:
            doc, start, size = doc[~gone], start[~gone], size[~gone]
            unsure, _, _ = _shared(_unpacked(waiting, "anchor")[~gone], doc)
            yield _spans(doc[unsure], start[unsure], size[unsure], True)

    return packed.repartitionById(parts, "part").mapInArrow(compare, _SPAN)


def _settled(doc: np.ndarray, start: np.ndarray, size: np.ndarray, parts: int) -> pa.RecordBatch:
    """Repeated stretches of a task's documents, which only pass through: dealt out evenly."""
    ids, row = np.unique(doc, return_inverse=True)
    row, start, end = merged(row, start, start + size)
    return _packed(_REPEATED, row % parts, doc=ids[row], start=start, size=end - start)


def _by_anchor(docs: DataFrame, length: int, parts: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            found = [runs(_utf8(t.as_py()), length) for t in batch.column("text")]
            doc = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), [len(r.start) for r in found])
            start, count, anchor, stretch = map(np.concatenate, zip(*found))
            gone = _repeated(stretch, doc)
            yield _settled(doc[gone], start[gone], count[gone] + length - 1, parts)
            doc, start, count, anchor, stretch = (c[~gone] for c in (doc, start, count, anchor, stretch))
            # Of a common anchor two documents travel on as unlike all others: so every run with it is open.
            shared, rows, outer = _shared(anchor, doc)
            common = shared & (rows > _COMMON)
            stretch = np.where(common, stretch ^ (doc * 1_000_003 + start), stretch)
            passing = common & ~outer
            yield _packed(_OPEN, np.flatnonzero(passing) % parts, doc=doc[passing], start=start[passing], size=count[passing])
            doc, start, count, anchor, stretch = (c[~passing] for c in (doc, start, count, anchor, stretch))
            yield _packed(_COMPARE, anchor % parts, rank=stretch, anchor=anchor, doc=doc, start=start, size=count)

    return _ranked(docs.mapInArrow(cut, _PACKED), parts, length)


def _by_position(docs: DataFrame, length: int, parts: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            ranks, docs_, starts = [], [], []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans")):
                span = spans.values
                is_open = span.field("open").to_numpy(zero_copy_only=False)
                start, end = (span.field(c).to_numpy(zero_copy_only=False)[is_open].astype(np.int64) for c in ("start", "end"))
                size = end - start
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                ranks.append(_ranks(_eights(_utf8(text.as_py())), at, length).view(np.int64))
                starts.append(at)
                docs_.append(np.full(len(at), doc))
            rank, doc, start = map(np.concatenate, (ranks, docs_, starts))
            gone = _repeated(rank, doc)
            yield _settled(doc[gone], start[gone], np.full(gone.sum(), length), parts)
            rank, doc, start = rank[~gone], doc[~gone], start[~gone]
            yield _packed(_COMPARE, rank % parts, rank=rank, doc=doc, start=start)

    return _ranked(docs.mapInArrow(cut, _PACKED), parts, length)


def _kept(text: Column, whole: Column, single: Column) -> Column:
    kind = pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def closed(spans: pa.Array) -> tuple[np.ndarray, ...]:
        inner = spans.flatten()
        row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        sure = ~inner.field("open").to_numpy(zero_copy_only=False).astype(bool)
        return row[sure], *(inner.field(c).to_numpy(zero_copy_only=False)[sure].astype(np.int64) for c in ("start", "end"))

    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    def remove(texts: pa.Array, found: pa.Array, points: pa.Array) -> pa.Array:
        row, start, end = merged(*map(np.concatenate, zip(closed(found), closed(points))))
        edges = np.searchsorted(row, np.arange(len(texts) + 1))
        rows = []
        for text, a, b in zip(texts, edges[:-1], edges[1:]):
            data, gone = _utf8(text.as_py()), list(zip(start[a:b].tolist(), end[a:b].tolist()))
            cuts = [0, *(x for span in gone for x in span), len(data)]
            rows.append({"kept": b"".join(data[x:y] for x, y in zip(cuts[::2], cuts[1::2])), "removed": [{"start": x, "end": y} for x, y in gone]})
        return pa.array(rows, kind)

    return remove(text, whole, single)


def _of_documents(spans: DataFrame, name: str) -> DataFrame:
    return spans.groupBy(F.col("doc_id").alias(f"{name}_doc")).agg(F.collect_list(F.struct("start", "end", "open")).alias(name))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, removed`` for every row of ``docs``: the bytes that stay, and the stretches that went.

    Texts are judged as they come, in UTF-8; ``removed`` counts bytes. Missing
    texts are empty. Repeated rows of one doc_id, which have one text, are the
    same document. Rows without doc_id have no place in the order: they lose nothing and take nothing
    from others. ``length`` is at least 17.
    """
    # Plain columns, so that Spark shuffles the texts once for both joins.
    texts = docs.select("doc_id", "text")
    placed = texts.filter("doc_id is not null")
    n_bytes = placed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // _TEXT_PER_TASK)
    spans = materialize(_of_documents(_by_anchor(placed, length, parts), "spans"), "repeats")
    with_spans = placed.join(spans, F.col("doc_id") == F.col("spans_doc"), "left").select("doc_id", "text", "spans")
    unsure = with_spans.filter(F.exists("spans", lambda s: s["open"]))
    points = _of_documents(_by_position(unsure, length, parts), "points")
    judged = with_spans.join(points, F.col("doc_id") == F.col("points_doc"), "left").select("doc_id", "text", "spans", "points")
    none = F.lit(None).cast("array<struct<start:int,end:int,open:boolean>>")
    unplaced = texts.filter("doc_id is null").select("doc_id", "text", none.alias("spans"), none.alias("points"))
    result = _kept(F.col("text"), F.col("spans"), F.col("points"))
    return judged.union(unplaced).select("doc_id", result.alias("result")).select("doc_id", "result.kept", "result.removed")
