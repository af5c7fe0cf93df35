"""Known answers and NumPy cross-checks for scaling, tests, ranks and least squares."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.functions.distributions import normal_quantile, t_two_sided
from rentscope.operators import features, regression, stats
from rentscope.operators.ranking import global_rank
from rentscope.operators.split import train_valid_split
from rentscope.plans import regression as regression_queries


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.1, 0.3, 0.425, 0.5, 0.6, 0.925, 0.99, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_welch_known_answer(spark):
    rows = [(True, float(v)) for v in (1, 2, 3, 4, 5)] + [(False, float(v)) for v in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "g boolean, x double")
    r = stats.welch_screen(df, "g", ["x"]).first()
    assert r["t"] == pytest.approx(-1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p"] == pytest.approx(0.107531, abs=1e-6)
    assert t_two_sided(0.0, 3.0) == pytest.approx(1.0)


def test_ols_known_answer(spark):
    df = spark.createDataFrame([(i, float(i), y) for i, y in zip(range(1, 6), (2.0, 4.0, 5.0, 4.0, 5.0))], "id int, x double, y double")
    model = regression.ols_fit(df, "y", ["x"])
    assert model.coef == pytest.approx([2.2, 0.6])
    summary = {r["term"]: r for r in regression.ols_summary(model, spark).collect()}
    assert summary["x"]["std_error"] == pytest.approx(0.282843, abs=1e-6)
    assert summary["x"]["p_value"] == pytest.approx(0.124027, abs=1e-6)
    ss = regression.sums_of_squares(df, "y", model.prediction(), 4.0).first()
    assert (ss["sst"], ss["ssr"], ss["sse"]) == pytest.approx((6.0, 3.6, 2.4))
    diag = {r["id"]: r for r in regression.diagnostics(model, df, "id", "y").collect()}
    assert [diag[i]["leverage"] for i in range(1, 6)] == pytest.approx([0.6, 0.3, 0.2, 0.3, 0.6])
    assert sum(diag[i]["leverage"] for i in diag) == pytest.approx(2.0)
    steps = regression.backward_eliminate(df, "y", ["x"]).collect()
    assert steps[0]["aic"] == pytest.approx(0.330154, abs=1e-6)


def test_price_fit_matches_numpy(spark, folder_sf001):
    rows = regression_queries.model_rows(spark, folder_sf001)
    train = rows.filter(F.col("split") == "train").select("log_price", *regression_queries.PRICE_PREDICTORS).toPandas()
    x = np.column_stack([np.ones(len(train)), train[regression_queries.PRICE_PREDICTORS].to_numpy(float)])
    want, *_ = np.linalg.lstsq(x, train["log_price"].to_numpy(float), rcond=None)
    got = regression_queries.ols_fit(spark, folder_sf001).collect()
    assert [r["estimate"] for r in got] == pytest.approx(list(want), rel=1e-8, abs=1e-10)


def test_backward_steps_lower_aic(spark, folder_sf001):
    steps = regression_queries.backward_eliminate(spark, folder_sf001).collect()
    aics = [r["aic"] for r in steps]
    assert all(b < a for a, b in zip(aics, aics[1:]))
    assert steps[0]["dropped"] is None


def test_split_is_exact_and_layout_free(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "key")
    one = train_valid_split(df.repartition(1), "key").filter(F.col("split") == "train")
    seven = train_valid_split(df.repartition(7), "key").filter(F.col("split") == "train")
    a = sorted(r[0] for r in one.select("key").collect())
    b = sorted(r[0] for r in seven.select("key").collect())
    assert len(a) == 600 and a == b
    small = spark.range(0, 11).withColumnRenamed("id", "key")
    assert train_valid_split(small, "key").filter(F.col("split") == "train").count() == 6


def test_global_rank_is_exact(spark):
    df = spark.createDataFrame([(i, float((i * 7919) % 13)) for i in range(200)], "id int, v double")
    ranked = {r["id"]: r["rank"] for r in global_rank(df, ["v", "id"], "rank", partitions=5).collect()}
    order = sorted(range(200), key=lambda i: (float((i * 7919) % 13), i))
    assert [ranked[i] for i in order] == list(range(1, 201))


def test_standardize_known_answer(spark):
    df = spark.createDataFrame([(float(v), 2.0) for v in (1, 2, 3, 4, 5)] + [(None, 2.0)], "x double, c double")
    stats_ = features.scaling_stats(df, ["x"])
    assert stats_["x"][0] == pytest.approx(3.0)
    assert stats_["x"][1] == pytest.approx(1.581139, abs=1e-6)
    out = features.standardize(df, ["x", "c"]).collect()
    assert [r["c"] for r in out] == [0.0] * 6
    assert out[-1]["x"] is None


def test_equal_frequency_cuts_merge(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 4.5, 4.8, 5, 5, 5)], "r double")
    assert features.equal_frequency_cuts(df, "r", 4) == [1.0, 3.0, 4.5, 5.0]
    assert not math.isnan(features.equal_frequency_cuts(df, "r", 3)[0])
