"""Exact neighbour search against brute force, voting and confusion measures."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import neighbours
from rentscope.plans import neighbours as neighbour_queries


def _brute(q, t, k):
    out = {}
    for qid, qv in q:
        d = sorted(((float(np.sum((np.array(qv) - np.array(tv)) ** 2)), tid) for tid, tv in t))[:k]
        out[qid] = [tid for _, tid in d]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_knn_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Clustered points with exact duplicates and a far outlier, and cells so small that there are several levels.
    train = [(i, (float(rnd.randint(0, 3)), rnd.gauss(0, 1), rnd.gauss(0, 0.1))) for i in range(300)]
    train += [(1000 + i, (1.0, 0.0, 0.0)) for i in range(20)]
    train += [(5000, (40.0, -30.0, 9.0))]
    queries = [(10_000 + i, (rnd.uniform(-2, 5), rnd.gauss(0, 2), rnd.gauss(0, 1))) for i in range(60)]
    queries += [(20_000, (1.0, 0.0, 0.0)), (20_001, (100.0, 100.0, 100.0))]
    schema = "id long, a double, b double, c double"
    tdf = spark.createDataFrame([(i, *v) for i, v in train], schema).repartition(3)
    qdf = spark.createDataFrame([(i, *v) for i, v in queries], schema)
    got = neighbours.knn_join(qdf, tdf, ["a", "b", "c"], 7, cell_rows=10).toPandas()
    want = _brute(queries, train, 7)
    for qid, ids in want.items():
        g = got[got.query_id == qid].sort_values("rank")
        assert list(g.neighbour_id) == ids
        assert list(g["rank"]) == list(range(1, 8))


def test_rows_compared_do_not_grow_with_skewed_data(spark):
    """Half of the rows crowd around one point; ten times the rows still mean about as many comparisons a query."""
    rng = np.random.default_rng(5)
    compared = {}
    for n in (2_000, 20_000):
        points = np.concatenate([rng.normal(0, 1e-3, (n // 2, 2)), rng.pareto(1.0, (n // 2, 2)) * 100])
        points[:: 4, 1] = 0.0
        rows = spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(points)], "tid long, t array<double>").withColumn("cell", F.lit("")).checkpoint()
        queries = rows.filter(F.col("tid") % (n // 100) == 0).select(F.col("tid").alias("qid"), F.col("t").alias("q"), "cell")
        _, levels = neighbours._deal(rows, 2, cell_rows=50)
        per_query = neighbours._near_cells(queries, levels, 5, slack=0.0).groupBy("qid").agg(F.sum("n").alias("n"))
        compared[n] = per_query.agg(F.avg("n"), F.max("n")).first()
    assert compared[20_000][0] < 1.5 * compared[2_000][0] < 1000
    assert compared[20_000][1] < 2000


def test_few_pairs_leave_the_cells(spark):
    """Of the thousands of rows a query is compared with, hardly more than its k nearest are passed on."""
    points = np.random.default_rng(3).normal(size=(4_000, 6))
    rows = spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(points)], "tid long, t array<double>").withColumn("cell", F.lit("")).checkpoint()
    queries = rows.select(F.col("tid").alias("qid"), F.col("t").alias("q"), "cell")
    dealt, levels = neighbours._deal(rows, 6, cell_rows=500)
    first = neighbours._compare(neighbours._near_cells(queries, levels, 12, slack=0.0, first=True), dealt, 12, slack=0.0)
    per_query = first.groupBy("qid").count().agg(F.count("count"), F.min("count"), F.max("count")).first()
    assert per_query[0] == 4_000 and per_query[1] >= 12 and per_query[2] < 100


def test_far_rows_do_not_spoil_the_cells(spark):
    """A few rows far off in every feature leave cells so compact that a query visits a small part of them."""
    rng = np.random.default_rng(7)
    points = rng.normal(size=(20_000, 4))
    points[rng.random((20_000, 4)) < 0.01] *= 100
    rows = spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(points)], "tid long, t array<double>").withColumn("cell", F.lit("")).checkpoint()
    queries = rows.filter("tid % 20 = 0").select(F.col("tid").alias("qid"), F.col("t").alias("q"), "cell")
    dealt, levels = neighbours._deal(rows, 4, cell_rows=200)
    first = neighbours._compare(neighbours._near_cells(queries, levels, 5, slack=0.0, first=True), dealt, 5, slack=0.0)
    limits = first.groupBy("qid").agg(F.get(F.sort_array(F.collect_list("squares")), F.lit(4)).alias("limit"))
    visited = neighbours._near_cells(queries.join(limits, "qid"), levels, 5, slack=0.0).count() / 1_000
    assert visited < levels[-1].num_rows / 10


def test_queries_are_not_joined_between_the_rounds(spark):
    """Each round shuffles once, by cell, and the last shuffle ranks; keys may be null or come twice, and groups may lack training rows."""
    rng = np.random.default_rng(11)
    train = [(i, i % 3, *map(float, rng.normal(size=2))) for i in range(600)]
    queries = [(None if i == 0 else i // 2, i % 4, *map(float, rng.normal(size=2))) for i in range(80)]
    schema = "id long, kind int, a double, b double"
    found = neighbours.knn_join(spark.createDataFrame(queries, schema), spark.createDataFrame(train, schema), ["a", "b"], 4, cell_rows=40, within=["kind"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("RepartitionByExpression") == 2
    want = {}
    for qid, kind, *q in queries:
        want.setdefault(qid, []).extend((float(np.hypot(*np.subtract(q, t))), tid) for tid, k, *t in train if k == kind)
    got = {}
    for r in found.orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.neighbour_id)
    assert got == {qid: [tid for _, tid in sorted(near)[:4]] for qid, near in want.items() if near}


def test_knn_smaller_training_table(spark):
    tdf = spark.createDataFrame([(1, 0.0), (2, 1.0)], "id long, x double")
    qdf = spark.createDataFrame([(9, 0.4)], "id long, x double")
    got = neighbours.knn_join(qdf, tdf, ["x"], 5).orderBy("rank").collect()
    assert [r.neighbour_id for r in got] == [1, 2]


def test_vote_known_answer(spark):
    train = spark.createDataFrame([(1, 0.0, False), (2, 1.0, False), (3, 3.0, True), (4, 4.0, True)], "id long, x double, y boolean")
    q = spark.createDataFrame([(9, 2.0)], "id long, x double")
    found = neighbours.knn_join(q, train, ["x"], 3)
    votes = {r.k: r for r in neighbours.vote(found, train, "y", ks=[2, 3]).collect()}
    assert [r.neighbour_id for r in found.orderBy("rank").collect()] == [2, 3, 1]
    assert votes[2].predicted is False and votes[2].share == pytest.approx(0.5)
    assert votes[3].predicted is False and votes[3].share == pytest.approx(2 / 3)


def test_confusion_known_answer(spark):
    rows = [(False, False)] * 3 + [(False, True)] + [(True, False)] * 2 + [(True, True)] * 4
    df = spark.createDataFrame(rows, "predicted boolean, actual boolean")
    r = neighbours.confusion_report(df, "actual", "predicted", positive=False).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (3, 2, 1, 4)
    assert r.accuracy == pytest.approx(0.7)
    assert r.kappa == pytest.approx(0.4)
    assert r.sensitivity == pytest.approx(0.6)
    assert r.specificity == pytest.approx(0.8)


def test_amenity_queries_agree(spark, folder_sf001):
    from rentscope.plans import neighbours as plan

    sweep = {r.k: r.accuracy for r in plan.knn_accuracy_sweep(spark, folder_sf001).collect()}
    job = {r.k: r.accuracy for r in plan.amenity_knn_job(spark, folder_sf001).collect()}
    assert sorted(sweep) == list(range(1, 13))
    assert job[3] == pytest.approx(sweep[3]) and job[6] == pytest.approx(sweep[6])
    cls = plan.knn_classify(spark, folder_sf001)
    acc = cls.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc == pytest.approx(sweep[6])


def test_scenario_records_equal_brute_force(spark, folder_sf001):
    columns = neighbour_queries.KNN_FEATURES
    rows, _ = neighbour_queries._scenario_search(spark, folder_sf001)
    rows = rows.toPandas().sort_values("id")
    wanted = spark.read.parquet(f"{folder_sf001}/what_if.parquet").toPandas().dropna(subset=columns)
    x, spread = rows[columns].to_numpy(float), rows[columns].std().to_numpy(float)
    got = neighbour_queries.scenario_neighbour_records(spark, folder_sf001).toPandas().sort_values(["scenario_id", "rank"])
    assert len(got) == 6 * len(wanted)
    for scenario, found in got.groupby("scenario_id"):
        q = wanted[wanted["scenario_id"] == scenario][columns].to_numpy(float)[0]
        distance = np.sqrt((((x - q) / spread) ** 2).sum(axis=1))
        assert np.allclose(found["distance"], np.sort(distance)[:6])
        own = found[columns].to_numpy(float)
        assert np.allclose(np.sqrt((((own - q) / spread) ** 2).sum(axis=1)), found["distance"])
