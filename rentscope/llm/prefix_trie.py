"""Prefix trie of conversations: which openings they share, and what storing each opening once would save.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Conversations are dealt by id into shards of bounded size. A
shard holds, for every position and turn, the set of its conversations that have
this turn there, as a bitmap. Walking down from the root, the members of a node
intersected with such a set are the members of a child.

Nodes of different shards are one node if a hash over their turns agrees, and
their counts add up. What may be counted only once, such as a leaf or a child, is
left to the node's owner, the conversation of the smallest id: a first walk finds
from which depth on each conversation owns its nodes, a second one counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A shard ends at the first conversation that brings it to so many conversations or turns.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 16
_ROWS_AT_ONCE = 1 << 14
_ROOT = bytes(16)


@dataclass
class Shard:
    """Conversations by ascending id: their turns, the depth from which they own nodes, and whether they own a leaf."""

    ids: list[int] = field(default_factory=list)
    turns: list[list[tuple[bytes, int]]] = field(default_factory=list)
    owned_from: list[int | None] = field(default_factory=list)
    leaves: int = 0
    size: int = 0

    def add(self, conv_id: int, turn: bytes | None, n_bytes: int | None, owned_from: int | None, leaf: bool | None) -> None:
        if not self.ids or self.ids[-1] != conv_id:
            self.ids.append(conv_id)
            self.turns.append([])
            self.owned_from.append(None)
        if turn is not None:
            self.turns[-1].append((turn, n_bytes))
            self.size += 1
        if owned_from is not None:
            self.owned_from[-1] = owned_from
            self.leaves |= bool(leaf) << len(self.ids) - 1


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Cut rows sorted by conversation and position into shards; a conversation is never cut."""
    shard = Shard()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "n_bytes", "owned_from", "leaf"))):
            full = len(shard.ids) >= SHARD_CONVERSATIONS or shard.size >= SHARD_TURNS
            if full and row[0] != shard.ids[-1]:
                yield shard
                shard = Shard()
            shard.add(*row)
    if shard.ids:
        yield shard


@dataclass(slots=True)
class Node:
    """A node within one shard; ``members`` and ``ends`` are bitmaps of conversations."""

    key: bytes
    parent: int
    depth: int
    n_bytes: int
    members: int
    ends: int = 0
    owned: bool = False
    children: int = 0
    saved: int = 0


def walk(shard: Shard) -> list[Node]:
    """All nodes of a shard, every parent before its children."""
    postings: dict[tuple[int, bytes], int] = {}
    for n, turns in enumerate(shard.turns):
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] = postings.get((position, turn), 0) | 1 << n
    nodes = [Node(_ROOT, -1, 0, 0, (1 << len(shard.ids)) - 1)]
    todo = [0]
    while todo:
        at = todo.pop()
        node = nodes[at]
        first = (node.members & -node.members).bit_length() - 1
        node.owned = shard.owned_from[first] is not None and shard.owned_from[first] <= node.depth
        rest = node.members
        while rest:
            lowest = rest & -rest
            turns = shard.turns[lowest.bit_length() - 1]
            if len(turns) == node.depth:
                node.ends |= lowest
                rest ^= lowest
                continue
            turn, n_bytes = turns[node.depth]
            members = node.members & postings[node.depth, turn]
            key = hashlib.blake2b(node.key + turn, digest_size=16).digest()
            todo.append(len(nodes))
            nodes.append(Node(key, at, node.depth + 1, n_bytes, members))
            rest &= ~members
    for node in reversed(nodes):
        node.saved += node.n_bytes * (node.members.bit_count() - node.owned)
        if node.parent >= 0:
            nodes[node.parent].saved += node.saved
            nodes[node.parent].children += node.owned
    return nodes


def _ids(shard: Shard, bitmap: int) -> list[int]:
    found = []
    while bitmap:
        lowest = bitmap & -bitmap
        found.append(shard.ids[lowest.bit_length() - 1])
        bitmap ^= lowest
    return found


_FOUND = "node binary, depth int, conv_id long, inner boolean"
_COUNTED = "node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends array<long>"


def _rows(nodes: list[Node], row, names: str) -> Iterator[pa.RecordBatch]:
    columns = [c.split()[0] for c in names.split(", ")]
    types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in names.split(", ")])
    for start in range(0, len(nodes), _ROWS_AT_ONCE):
        values = zip(*map(row, nodes[start : start + _ROWS_AT_ONCE]))
        yield pa.RecordBatch.from_pydict(dict(zip(columns, map(list, values))), schema)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        first = lambda members: shard.ids[(members & -members).bit_length() - 1]
        yield from _rows(walk(shard), lambda n: (n.key, n.depth, first(n.members), n.ends != n.members), _FOUND)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        nodes = walk(shard)

        def row(n: Node) -> tuple:
            first = shard.ids[(n.members & -n.members).bit_length() - 1]
            parent = nodes[n.parent].key if n.parent >= 0 else None
            leaves = (n.members & shard.leaves).bit_count()
            return n.key, parent, n.depth, first, n.members.bit_count(), n.children, leaves, n.saved, _ids(shard, n.ends)

        yield from _rows(nodes, row, _COUNTED)


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn_no", "turn")


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each of them.

    ``turns`` has rows ``conv_id, turn, role, text``, in any order. A conversation's
    turns are ordered by ``turn``, missing ones first, and among equal ones by a hash
    of their content, so repeated rows are repeated turns. A missing role or text
    is an empty one. A row whose three other columns are all missing only says that the
    conversation exists, so one without turns is a member of the root. Rows without
    conv_id belong to no conversation and are left out.

    Nodes: ``node`` (a 128-bit hash of its turns), ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree) and ``saved_bytes`` (UTF-8 bytes of text in its subtree that
    members repeat of others). Ends: ``node, ends``, one row per shard, with ascending
    conversation ids; a node's rows never overlap, so ordered by ``ends[0]`` they
    are one ascending list.

    A turn takes a few hundred bytes in a shard whatever its text is; a single
    conversation has to fit into a task in this form.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    exists_only = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    light = (
        turns.filter("conv_id is not null")
        .select(
            "conv_id",
            F.col("turn").cast("long").alias("turn_no"),
            F.when(~exists_only, F.unhex(F.substring(content, 1, 32))).alias("turn"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.lit(None).cast("long").alias("owned_from"),
            F.lit(None).cast("boolean").alias("leaf"),
        )
        .checkpoint()
    )
    found = _in_order(light).mapInArrow(_find, _FOUND)
    found = found.groupBy("node").agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"))
    owners = found.groupBy("conv_id").agg(F.min("depth").cast("long").alias("owned_from"), F.max(~F.col("inner")).alias("leaf"))
    counted = _in_order(light.unionByName(owners, allowMissingColumns=True)).mapInArrow(_count, _COUNTED).checkpoint()
    nodes = counted.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
    )
    return _with_parents(nodes), counted.filter("size(ends) > 0").select("node", "ends")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. The children of one node may be most of all nodes, so they are dealt over parts."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = nodes.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts))).checkpoint()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    asked = nodes.filter("parent is not null").groupBy("parent", "part").agg(F.count(F.lit(1)).alias("n")).join(parents, "parent")
    return nodes.join(asked, ["parent", "part"], "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of each node's ending conversations, as decimal ids joined by commas.

    The ids stream through the digest in order and are never held together.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends")):
                listed = ",".join(map(str, ids.as_py())).encode()
                if key == node:
                    digest.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = ends.withColumn("first", F.col("ends")[0]).repartition("node").sortWithinPartitions("node", "first")
    return ordered.mapInArrow(digests, "node binary, ends_sha256 string")
