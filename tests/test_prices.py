"""Price comparisons and regressions with categories against least squares in NumPy and direct comparisons."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import prices, regression
from rentscope.plans import exports
from rentscope.plans import prices as price_queries
from rentscope.plans import regression as regression_queries


def test_item_ratios_equal_pairwise_comparison(spark):
    texts = ['["A", "B"]', '["A", "A"]', "[]", '["B", "say \\"hi\\", ok"]', '[ "A" ]', None, "A, B", '["A", 1]', '["C"]']
    rows = [(i, "xy"[i % 2], text, float(i * i + 1)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, kind string, text string, log_price double")
    df = df.withColumn("items", prices.listed_items("text")).filter("items is not null")
    got = {r["item"]: (r["listings"], r["compared"], r["price_ratio"]) for r in prices.item_price_ratios(df, ["kind"]).collect()}
    used = [(kind, set(json.loads(text)), y) for i, kind, text, y in rows if i not in (5, 6, 7)]
    assert set(got) == {"A", "B", "C", 'say "hi", ok'}
    for item, (listings, compared, ratio) in got.items():
        above = []
        for kind, items, y in used:
            others = [z for k, other, z in used if k == kind and item not in other]
            if item in items and others:
                above.append(y - sum(others) / len(others))
        assert (listings, compared) == (sum(item in items for _, items, _ in used), len(above))
        assert ratio == (pytest.approx(math.exp(sum(above) / len(above))) if above else None)


def test_typed_regression_matches_numpy(spark, folder_sf001):
    numbers = ["longitude", *regression_queries.PRICE_PREDICTORS]
    train = regression_queries.model_rows(spark, folder_sf001, ["longitude", "property_type"]).filter("split = 'train'").toPandas()
    types = sorted(set(train["property_type"]))[1:]
    x = np.column_stack([np.ones(len(train)), train[numbers].to_numpy(float), *[train["property_type"] == t for t in types]])
    y = train["log_price"].to_numpy(float)
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    sigma = math.sqrt(((y - x @ coef) ** 2).sum() / (len(x) - x.shape[1]))
    # Centring longitude keeps the inverse exact; the errors of the slopes stay the same.
    x[:, 1] -= x[:, 1].mean()
    errors = sigma * np.sqrt(np.diag(np.linalg.inv(x.T @ x)))
    names = [("(Intercept)", None), *[(n, None) for n in numbers], *[("property_type", t) for t in types]]
    got = {(r["term"], r["level"]): r for r in regression_queries.typed_price_regression(spark, folder_sf001).collect()}
    assert set(got) == set(names)
    for name, estimate, error in zip(names, coef, errors):
        assert got[name]["estimate"] == pytest.approx(estimate, rel=1e-6, abs=1e-9)
        if name[0] != "(Intercept)":
            assert got[name]["std_error"] == pytest.approx(error, rel=1e-6)
    assert got["longitude", None]["sigma"] == pytest.approx(sigma)


def test_determined_columns_are_left_out(spark):
    rows = [(float(x), 7.1, float(x > 2), "ab"[x > 2], 1.0 + 2 * x + (x % 2) * 0.1) for x in range(6)]
    df = spark.createDataFrame(rows, "x double, same double, late double, kind string, y double")
    moments = regression.category_moments(df, "y", ["x", "same", "late"], ["kind"])
    order = [(regression.INTERCEPT, None), ("x", None), ("same", None), ("kind", "b"), ("late", None)]
    found = {r[:2]: r[2] for r in regression.category_summary(moments, order)}
    assert [column for column in order if found[column] is None] == [("same", None), ("late", None)]
    x = np.array([[1, r[0], r[2]] for r in rows])
    want = np.linalg.lstsq(x, np.array([r[4] for r in rows]), rcond=None)[0]
    assert [found[c] for c in (order[0], order[1], order[3])] == pytest.approx(list(want))


def test_as_many_rows_as_coefficients(spark):
    df = spark.createDataFrame([(1.0, "a", 3.0), (2.0, "a", 5.0)], "x double, kind string, y double")
    moments = regression.category_moments(df, "y", ["x"], ["kind"])
    rows = regression.category_summary(moments, [(regression.INTERCEPT, None), ("x", None)])
    assert [r[2] for r in rows] == pytest.approx([1.0, 2.0])
    assert all(r[3:] == (None, None, None, pytest.approx(1.0), None, None, None) for r in rows)


def test_contrasts_of_separate_levels(spark):
    # Round 3 shares no area with the others, so its level cannot be told from its area's.
    rows = [(1, "n", 1.0), (1, "s", 2.0), (2, "n", 1.5), (2, "s", 2.5), (3, "w", 9.0)]
    df = spark.createDataFrame(rows, "round int, area string, y double")
    moments = regression.category_moments(df.withColumn("x", F.lit(1.0)), "y", ["x"], ["area", "round"])
    assert regression.level_contrasts(moments, "round") == {1: 0.0, 2: pytest.approx(0.5), 3: None}


def test_price_index_matches_numpy(spark, folder_sf001):
    got = {r["scrape_id"]: r for r in price_queries.price_index_job(spark, folder_sf001).collect()}
    rows = spark.read.parquet(f"{folder_sf001}/listings.parquet").dropDuplicates(["id", "scrape_id"]).toPandas()
    price = rows["price"].str.replace(r"[\s$,]", "", regex=True)
    rows["price"] = [float(p) if isinstance(p, str) and p.replace(".", "").isdigit() else np.nan for p in price]
    rows = rows[rows["price"] > 0].dropna(subset=[*price_queries.INDEX_NUMBERS, *price_queries.INDEX_CATEGORIES])
    rounds = sorted(set(rows["scrape_id"]))
    dummies = [rows[c] == v for c in price_queries.INDEX_CATEGORIES for v in sorted(set(rows[c]))[1:]]
    x = np.column_stack([np.ones(len(rows)), rows[price_queries.INDEX_NUMBERS].to_numpy(float), *dummies])
    coef = np.linalg.lstsq(x, np.log(rows["price"].to_numpy(float)), rcond=None)[0]
    want = [100.0, *(100 * np.exp(coef[-len(rounds) + 1 :]))]
    assert [got[r]["price_index"] for r in rounds] == pytest.approx(want, rel=1e-7)
    assert sum(r["listings"] for r in got.values()) == len(rows)


def test_comparables_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    n = 3000
    spots = np.column_stack([rng.normal(41.0, 0.05, n), rng.normal(2.0, 0.05, n)])
    # A third of all listings in one building, copies of spots, and both sides of the date line.
    spots[: n // 3] = 41.01, 2.02
    spots[n // 3 : n // 2] = spots[n // 2 : n // 2 + n // 2 - n // 3]
    spots[-4:] = [[0.0, 179.9999], [0.0, -179.9999], [0.0, 179.999], [-89.9, 5.0]]
    kinds = rng.integers(0, 3, n)
    kinds[-4:], kinds[0] = 1, 9
    price = rng.integers(1, 40, n).astype(float)
    rows = [(i, float(price[i]), *map(float, spots[i]), int(kinds[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, price double, latitude double, longitude double, kind int")
    found = {r["id"]: r[1:] for r in prices.comparable_prices(df, ["kind"], count=5).collect()}
    assert len(found) == n and found[0] == (price[0], 0, None, None, 0)
    lat, lon = np.radians(spots).T
    for i in [*range(1, n, 37), *range(n - 4, n)]:
        bow = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        far = np.round(2 * prices.EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(bow, 1))), 2)
        others = [j for j in np.lexsort((np.arange(n), far)) if kinds[j] == kinds[i] and j != i][:5]
        want = (price[i], 5, pytest.approx(far[others[-1]], abs=1e-6), np.median(price[others]), int((price[others] < price[i]).sum()))
        assert found[i] == want


def test_comparables_are_gathered_where_they_are_ranked(spark):
    """One shuffle by cell and one by listing; null ids and ids that come twice keep their rows and exact prices."""
    rows = [(1, 0.1 + 0.2, 41.0, 2.0, 1), (2, 1e-7, 41.001, 2.0, 1), (2, 1e22, 41.002, 2.0, 1), (None, 5.0, 41.003, 2.0, 1), (3, 7.0, 0.0, 0.0, 2)]
    found = prices.comparable_prices(spark.createDataFrame(rows, "id long, price double, latitude double, longitude double, kind int"), ["kind"], count=5)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    got = {(r["id"], r["price"]): (r["comparables"], r["median_price"], r["cheaper"]) for r in found.collect()}
    assert got == {
        (1, 0.1 + 0.2): (2, (1e-7 + 1e22) / 2, 1), (2, 1e-7): (1, 0.1 + 0.2, 0), (2, 1e22): (1, 0.1 + 0.2, 1), (None, 5.0): (0, None, 0), (3, 7.0): (0, None, 0),
    }


def test_suggested_prices_match_numpy(spark, folder_sf001):
    records = {(r["drop_id"], r["line_no"]): r for r in exports.load_csv_exports(spark, folder_sf001).collect()}
    got = price_queries.export_pricing_job(spark, folder_sf001).collect()
    assert {(r["drop_id"], r["line_no"]) for r in got} == set(records) and len(got) == len(records)
    terms = ["accommodates", "bedrooms", "property_type", "neighbourhood_cleansed"]
    rows = price_queries.current(spark, folder_sf001, [*terms, "price"]).filter("price > 0").dropna(subset=terms).toPandas()
    levels = [(c, v) for c in terms[2:] for v in sorted(set(rows[c]))]
    design = lambda r: np.array([1.0, r["accommodates"], r["bedrooms"], *[r[c] == v for c, v in levels]], float)
    x, y = np.array([design(r) for _, r in rows.iterrows()]), np.log(rows["price"].to_numpy())
    inverse = np.linalg.pinv(x.T @ x)
    coef = inverse @ x.T @ y
    spare = len(x) - np.linalg.matrix_rank(x)
    sigma = math.sqrt(((y - x @ coef) ** 2).sum() / spare)
    known, priced = set(levels), 0
    for r in got:
        record = records[r["drop_id"], r["line_no"]]
        if any(record[c] is None for c in terms) or not {(c, record[c]) for c in terms[2:]} <= known:
            assert r["suggested_price"] is r["price_low"] is r["price_high"] is None
            continue
        row = design(record)
        # With this many rows, t is close to the normal quantile.
        beyond = 1.96 * sigma * math.sqrt(1 + row @ inverse @ row)
        assert r["suggested_price"] == pytest.approx(math.exp(row @ coef), rel=1e-6)
        assert (r["price_low"], r["price_high"]) == pytest.approx((math.exp(row @ coef - beyond), math.exp(row @ coef + beyond)), rel=5e-3)
        priced += 1
    assert priced > len(got) / 2


def test_range_of_undetermined_rows(spark):
    fitted = spark.createDataFrame([(1.0, "a", 3.0), (2.0, "a", 5.0), (3.0, "a", 7.6), (5.0, "b", 1.0)], "x double, kind string, y double")
    new = spark.createDataFrame([(4.0, "a"), (5.0, "b"), (4.0, "c"), (None, "a"), (1.0, None)], "x double, kind string")
    found = regression.predict_with_range(regression.category_moments(fitted, "y", ["x"], ["kind"]), new).collect()
    # Slope and level of "a" from its three rows; 12.706 is the 97.5% quantile of t with one degree of freedom.
    line = 5.2 + 2.3 * 2
    sigma = math.sqrt(sum((y - 5.2 - 2.3 * (x - 2)) ** 2 for x, y in ((1, 3.0), (2, 5.0), (3, 7.6))))
    beyond = 12.7062 * sigma * math.sqrt(1 + 1 / 3 + 4 / 2)
    assert found[0][2:] == pytest.approx((line, line - beyond, line + beyond), rel=1e-5)
    assert found[1]["fitted"] == pytest.approx(1.0)
    assert [r[2:] for r in found[2:]] == [(None, None, None)] * 3
    none = regression.predict_with_range(regression.category_moments(fitted.limit(0), "y", ["x"], ["kind"]), new)
    assert [r[2:] for r in none.collect()] == [(None, None, None)] * 5
    constant = regression.category_moments(fitted.withColumn("x", F.lit(7.1)), "y", ["x"], ["kind"])
    rows = regression.predict_with_range(constant, new.union(spark.createDataFrame([(7.1, "a")], new.schema))).collect()
    assert rows[0]["fitted"] is None and rows[5]["fitted"] == pytest.approx(5.2)
