"""Gap filling: observed cells stay, fills come from the data, and models are chosen as they should be."""

import hashlib
import random
from datetime import date

import tracemalloc

import numpy as np
import pytest

from rentscope.operators import smoothing
from rentscope.plans import imputation as queries


def _months(values):
    return [(date(2020 + n // 12, n % 12 + 1, 1), v) for n, v in enumerate(values)]


def test_a_trend_wins_where_there_is_one():
    rng = np.random.default_rng(1)
    rising = 10 + 3.0 * np.arange(40) + rng.normal(0, 1, 40)
    found = smoothing.choose_model(rising)
    assert found["model"] == "trend" and found["level"] + found["slope"] == pytest.approx(130, abs=3)
    assert smoothing.choose_model(10 + rng.normal(0, 1, 40))["model"] == "level"
    assert smoothing.choose_model(np.full(9, 4.0))["aicc"] is None and smoothing.choose_model(np.full(9, 4.0))["model"] == "level"
    assert smoothing.choose_model(np.arange(9.0))["model"] == "trend" and smoothing.choose_model(np.arange(4.0)) is None


@pytest.mark.parametrize("model", ["level", "trend"])
def test_no_random_parameters_fit_better(model):
    rng = np.random.default_rng(7)
    for y in (rng.poisson(4, 60).astype(float), np.cumsum(rng.normal(0, 2, 30)), rng.poisson(0.3, 12).astype(float)):
        best = smoothing.fit_model(y, model)
        k, n = smoothing._PARAMETERS[model], len(y)
        for _ in range(3000):
            a = rng.random()
            b = a * rng.random() if model == "trend" else 0.0
            level, slope, total = y[0] + rng.normal(0, 1), rng.normal(0, 0.5) if model == "trend" else 0.0, 0.0
            for value in y:
                level += slope
                error = value - level
                level, slope, total = level + a * error, slope + b * error, total + error**2
            aicc = n * np.log(total / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
            assert best["aicc"] <= aicc + 0.5


@pytest.fixture(scope="module")
def gappy():
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a = float(rnd.randint(1, 6))
        x = int(a * 20 + rnd.random() * 5)
        rows.append((i, None if rnd.random() < 0.2 else x, None if rnd.random() < 0.2 else x + a, a, None))
    return [*rows, (999, None, float("nan"), 3.0, None)]


def test_both_queries_fill_a_gap_alike_and_hidden_values_are_counted(spark, folder_sf001):
    filled = queries.impute_chained_forest(spark, folder_sf001).toPandas()
    assert filled.filter(regex="^(?!.*_spread$)").notna().all().all()
    rows = queries.analysis(spark, folder_sf001, [*queries.FOREST_COLUMNS, *queries.FOREST_PREDICTORS, "room_type"])
    again = queries.fill_listings(rows).toPandas()
    key = ["id", *queries.FOREST_COLUMNS]
    assert filled[key].sort_values("id").reset_index(drop=True).equals(again[key].sort_values("id").reset_index(drop=True))
    check = {r.column: r for r in queries.imputation_check_job(spark, folder_sf001).collect()}
    for c in queries.FOREST_COLUMNS:
        known = filled.loc[~filled[f"{c}_was_missing"], "id"]
        hidden = sum(hashlib.md5(f"{c}:{i}".encode()).hexdigest()[0] == "0" for i in known)
        assert (check[c].known, check[c].hidden) == (len(known), hidden)
    assert check["review_scores_rating"].rmse < check["review_scores_rating"].median_rmse


def test_pooled_regression(spark, folder_sf001):
    found = {r.term: r for r in queries.imputed_price_regression_job(spark, folder_sf001).collect()}
    assert len(found) == 6 and all(r.rows > r.complete_rows for r in found.values())
    assert found["accommodates"].estimate == pytest.approx(found["accommodates"].complete_estimate, abs=5 * found["accommodates"].std_error)


def test_first_reviews_ahead(spark, folder_sf001):
    found = queries.new_listing_forecast_job(spark, folder_sf001).toPandas()
    assert (found.groupby("neighbourhood_cleansed")["month"].agg(["min", "max", "count"]) == [date(2026, 12, 1), date(2027, 5, 1), 6]).all().all()
    fitted = found[found["months"] >= 5]
    assert fitted["forecast"].notna().all() and set(fitted["model"]) <= {"level", "trend"}
    assert found.loc[found["months"] < 5, ["model", "aicc", "forecast"]].isna().all().all()
