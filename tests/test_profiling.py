"""Column profiles of small tables whose answers are worked out by hand or by NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import profiling

_SCHEMA = "id long, scrape_id long, host_id long, beds int, score double, host_is_superhost string, name string"


@pytest.fixture(scope="module")
def table(spark):
    rows = [(10, 1, 7, 1, 1.0, None, "a"), (20, 1, 7, None, float("nan"), None, "a "), (30, 2, 8, 4, None, None, None), (40, 2, 8, 100, None, None, "b" * 90)]
    return spark.createDataFrame(rows, _SCHEMA).withColumn("empty", F.lit(None).cast("int"))


def test_summary_covers_identifiers_and_empty_columns(table):
    rows = {r.column: r[1:] for r in profiling.column_summary(table).collect()}
    assert rows["id"] == (10.0, 17.5, 25.0, 25.0, 32.5, 40.0, 0)
    assert rows["scrape_id"] == (1.0, 1.0, 1.5, 1.5, 2.0, 2.0, 0)
    assert rows["host_id"] == (7.0, 7.0, 7.5, 7.5, 8.0, 8.0, 0)
    assert rows["beds"] == (1.0, 2.5, 4.0, 35.0, 52.0, 100.0, 1)
    assert rows["score"] == (1.0,) * 6 + (3,)
    assert rows["empty"] == (None,) * 6 + (4,)


def test_kinds_do_not_depend_on_values(table):
    kinds = {r.column: r.kind for r in profiling.column_kinds(table).collect()}
    assert kinds["host_is_superhost"] == "logical" and kinds["name"] == "text" and kinds["empty"] == "numeric"
    assert {r.column for r in profiling.missing_profile(table).collect()} == {"beds", "score", "name", "empty"}


def test_every_column_with_gaps_has_outlier_counts(table):
    assert {r.column: r.outliers for r in profiling.outlier_counts(table).collect()} == {"beds": 0, "score": 0, "empty": 0}
    assert {r.column: r.outliers for r in profiling.outlier_counts(table, ["beds"], k=0.5).collect()} == {"beds": 1}


def test_long_texts_count_as_different_values(table):
    assert {r.column: r.distinct_values for r in profiling.cardinality_profile(table).collect()}["name"] == 4


def test_quantiles_over_many_slices_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = {None: rng.integers(0, 9, 500), "a": rng.normal(size=1001).round(2), "b": np.array([5.0])}
    rows = [(g, float(v), int(n)) for g, vs in values.items() for v, n in zip(*np.unique(vs, return_counts=True))]
    counts = spark.createDataFrame(rows, "g string, value double, cnt long").repartition(6)
    probs = [0, 0.1, 0.25, 1 / 3, 0.5, 0.99, 1]
    found = {r.g: r.q for r in profiling.quantiles_from_counts(counts, ["g"], probs).collect()}
    assert found.keys() == values.keys()
    for g, q in found.items():
        assert q == pytest.approx(list(np.quantile(values[g], probs)))
