import os

import numpy as np
from pyspark.sql import functions as F

from rentscope.llm import neighbour_index
from tests.conftest import data_root


def cosines(a, b):
    return (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())


def test_recall_against_brute_force(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.1", "embeddings.parquet"))
    rows = table.toPandas()
    vectors, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    found = neighbour_index.search(table, F.col("vec_id") % 50 == 0).toPandas()
    near = hits = 0
    for query in ids[ids % 50 == 0]:
        own = vectors[ids == query][0]
        scores = np.array([cosines(own, v) for v in vectors])
        scores[ids == query] = -2
        best = set(ids[np.lexsort((ids, -scores))[:5]])
        mine = found[found["query_id"] == query].sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(mine["score"], [scores[ids == v][0] for v in mine["vec_id"]])
        hits += len(best & set(mine["vec_id"]))
        near += 5
    assert hits / near >= 0.9


def test_blocks_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbour_index, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(neighbour_index, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(0)
    rows = [(n, [1.0, 2.0, 3.0]) for n in range(60)] + [(n, rng.normal(size=3).tolist()) for n in range(60, 90)]
    odd = [(100, None), (150, [0.0, 0.0, 0.0]), (200, [1.0, None, 1.0]), (250, [float("nan"), 1.0, 1.0]), (300, [1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = neighbour_index.search(table, F.col("vec_id") % 50 == 0, share=1.0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, n) for n in range(1, 6)] + [(50, n) for n in range(5)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    asks = F.col("vec_id") % 50 == 0
    assert [(r.rank, r.vec_id) for r in neighbour_index.search(table, asks, share=1.0).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert neighbour_index.search(table.limit(0), asks).count() == 0


def test_small_tables_give_full_answers(spark):
    rng = np.random.default_rng(1)
    for n in (3, 6, 9):
        rows = [(i, rng.normal(size=4).tolist()) for i in [0, 0, *range(n)]]
        found = neighbour_index.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1).collect()
        assert len(found) == min(5, n + 1)
        found = neighbour_index.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == n - 1).collect()
        assert len(found) == min(5, n + 1)
