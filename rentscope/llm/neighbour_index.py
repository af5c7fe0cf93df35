"""Approximate nearest neighbours by cosine with an inverted multi-index.

Each half of the vectors has a codebook of its own, and a vector is filed in
the cell of its two nearest centroids: K centroids a half make K x K cells. A
search visits cells by the sum of their two distances, nearest first, which a
heap yields without sorting them all, until the visited cells hold a given
share of all vectors, and enough of them for a full answer however few there
are. What lies in them is ranked by exact cosine.

The codebooks are fitted on a bounded sample; every vector is indexed. Vectors
meet queries in blocks of bounded size, so a cell that holds a third of all
vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the codebooks are fitted on, at most; those of the smallest hash of vec_id are taken.
SAMPLE = 20_000
CENTROIDS = 32
#: Share of all vectors that a search visits. Vectors without clusters need about this much for a recall of 0.9.
SHARE = 0.5
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
_AT_ONCE = 128


class Codebooks(NamedTuple):
    """Centroids of the first and of the second half of unit vectors."""

    first: np.ndarray
    second: np.ndarray


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points * points).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids * centroids).sum(axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    points = np.ascontiguousarray(points)
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_codebooks(sample: np.ndarray, count: int = CENTROIDS) -> Codebooks:
    """K-means centroids of both halves of the sample's unit vectors."""
    sample = units(sample)
    half = max(1, sample.shape[1] // 2)
    return Codebooks(_centroids(sample[:, :half], count), _centroids(sample[:, half:], count))


def halves(books: Codebooks, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances of unit vectors to the centroids of either half."""
    half = books.first.shape[1]
    return distances(vectors[:, :half], books.first), distances(vectors[:, half:], books.second)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Cells in order of summed distance until they hold ``enough`` vectors. Empty cells are passed."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[by_first[0]] + second[by_second[0]], 0, 0)]
    cells, held = [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        a, b = by_first[i], by_second[j]
        if sizes[a, b]:
            cells.append((int(a), int(b)))
            held += sizes[a, b]
        # Each pair is reached once: along the second half, and along the first half at its start.
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[a] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[b], i + 1, 0))
    return cells


def usable(vector: Column, size: int) -> Column:
    """Whether a vector can be compared: of the common length, all numbers finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, allowed: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` nearest allowed vectors of each query, by cosine and then id.

    ``allowed`` tells for each query and vector whether the search visits it.
    Products of whole matrices choose who can be among the nearest; their
    cosines are then computed pair by pair, so that equal vectors tie exactly.
    """
    found = []
    sides = units(vectors)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for at in range(0, len(queries), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        scores = np.where(allowed[part] & (ids != query_ids[part, None]), units(queries[part]) @ sides.T, -np.inf)
        worst = np.partition(scores, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(scores), -2.0)
        q, v = np.nonzero((scores >= worst[:, None] - 1e-9) & (scores > -np.inf))
        own = queries[part][q]
        exact = (own * vectors[v]).sum(axis=1) / (np.sqrt((own * own).sum(axis=1)) * lengths[v])
        frame = pd.DataFrame({"query_id": query_ids[part][q], "vec_id": ids[v], "score": exact})
        found.append(frame.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count))
    return pd.concat(found)


def search(vectors: DataFrame, queries: Column, count: int = 5, share: float = SHARE, centroids: int = CENTROIDS, sample: int = SAMPLE) -> DataFrame:
    """The nearest vectors found for every row where ``queries`` holds.

    ``vectors`` has ``vec_id, embedding``. Returns ``query_id, rank, vec_id,
    score``: at most ``count`` rows a query, by cosine (double precision), ties
    by smaller vec_id; a row of the query's own id is no answer. Missing, zero
    and non-finite vectors, and those of another length than most, take no part;
    nor do rows without vec_id. Repeated rows are candidates each.
    """
    rows = vectors.filter("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    rows = rows.filter(usable(F.col("embedding"), length))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()["embedding"]
    empty = rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    if not len(chosen):
        return empty
    books = fit_codebooks(np.stack(chosen), centroids)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first, second = halves(books, units(np.stack(batch["embedding"])))
                yield batch.assign(first=first.argmin(axis=1), second=second.argmin(axis=1))

    index = rows.mapInPandas(filed, "vec_id long, embedding array<double>, asks boolean, first int, second int").checkpoint()
    # One row per cell: at most centroids squared.
    sizes = np.zeros((len(books.first), len(books.second)), np.int64)
    asked = 0
    for first, second, n, asks in index.groupBy("first", "second").agg(F.count(F.lit(1)), F.count_if("asks")).collect():
        sizes[first, second] = n
        asked += asks
    # A query's own rows lie in the visited cells too, but are no answers.
    own = index.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0
    enough = max(share * sizes.sum(), count + own)
    blocks = [int(n) for n in -(-sizes.sum(axis=1) // BLOCK_VECTORS)]
    query_blocks = -(-asked // BLOCK_QUERIES)

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            out = []
            for row, first, second in zip(batch.itertuples(), *halves(books, units(np.stack(batch["embedding"])))):
                seconds: dict[int, list[int]] = {}
                for a, b in visited_cells(first, second, sizes, enough):
                    seconds.setdefault(a, []).append(b)
                out += [(row.vec_id, row.embedding, a, cells) for a, cells in seconds.items()]
            yield pd.DataFrame(out, columns=["query_id", "query", "first", "cells"])

    block_of = F.element_at(F.array(*map(F.lit, blocks)), F.col("first") + 1)
    asking = (
        index.filter("asks").select("vec_id", "embedding")
        .mapInPandas(routed, "query_id long, query array<double>, first int, cells array<int>")
        .withColumn("block", F.explode(F.sequence(F.lit(0), block_of - 1)))
        .withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(max(query_blocks, 1))))
    )
    held = (
        index.select("vec_id", "embedding", "first", "second")
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), block_of).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(query_blocks, 1) - 1).cast("bigint"))))
    )

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        visits = np.zeros((len(right), len(books.second)), bool)
        for n, cells in enumerate(right["cells"]):
            visits[n, cells] = True
        return nearest(np.stack(left["embedding"]), left["vec_id"].to_numpy(), np.stack(right["query"]), right["query_id"].to_numpy(), visits[:, left["second"]], count)

    key = ["first", "block", "group"]
    best = held.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(compared, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
