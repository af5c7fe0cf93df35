"""Measures of classifiers on tables whose figures are known."""

import math

import pytest

from rentscope.functions.distributions import binomial_at_least, binomial_interval, chi_square_upper
from rentscope.operators import evaluation
from rentscope.plans import evaluation as queries


def test_distributions():
    # 682 of 925 plants, a textbook example of the exact interval.
    assert binomial_interval(682, 925) == pytest.approx((0.7076683, 0.7654066), abs=1e-6)
    assert binomial_interval(0, 10) == pytest.approx((0.0, 1 - 0.025 ** 0.1)) and binomial_interval(10, 10)[1] == 1.0
    want = sum(math.comb(20, k) * 0.3**k * 0.7 ** (20 - k) for k in range(9, 21))
    assert binomial_at_least(9, 20, 0.3) == pytest.approx(want) and binomial_at_least(0, 20, 0.3) == 1.0
    # Critical values of the chi-square table at 5%.
    for df, x in ((1, 3.841459), (2, 5.991465), (3, 7.814728), (6, 12.591587)):
        assert chi_square_upper(x, df) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_upper(0.0, 3) == 1.0


def test_accuracy_report_of_two_classes():
    got = evaluation.accuracy_report({("a", "a"): 794, ("a", "b"): 150, ("b", "a"): 86, ("b", "b"): 570}, ["a", "b"])
    assert (got["rows"], got["correct"], got["accuracy"]) == (1600, 1364, 0.8525)
    assert got["no_information_rate"] == 0.59 and got["p_better"] < 1e-12
    assert got["mcnemar_p"] == pytest.approx(math.erfc(math.sqrt(63**2 / 236 / 2)), abs=1e-12)
    assert got["kappa"] == pytest.approx(0.6996, abs=1e-4)
    assert evaluation.accuracy_report({}, ["a", "b"]) == {"rows": 0, "correct": 0}
    alone = evaluation.accuracy_report({("a", "a"): 5}, ["a", "b"])
    assert alone["kappa"] is None and alone["mcnemar_p"] is None and alone["accuracy"] == 1.0


def test_class_measures_of_three_classes(spark):
    table = {("x", "x"): 5, ("x", "y"): 1, ("y", "y"): 3, ("z", "x"): 2, ("z", "z"): 4}
    counts = spark.createDataFrame([("s", a, p, n) for (a, p), n in table.items()], "split string, actual string, predicted string, rows long")
    got = {r["class"]: r for r in evaluation.class_measures(counts, "split", ["x", "y", "z", "none"]).collect()}
    assert got["x"][2:6] == (5, 1, 2, 7) and got["y"][2:6] == (3, 0, 1, 11) and got["z"][2:6] == (4, 2, 0, 9)
    assert got["x"].sensitivity == pytest.approx(5 / 6) and got["x"].ppv == pytest.approx(5 / 7) and got["x"].prevalence == pytest.approx(6 / 15)
    assert got["none"].sensitivity is None and got["none"].balanced_accuracy is None and got["none"].specificity == 1.0
    assert evaluation.accuracy_report(table, ["x", "y", "z"])["mcnemar_p"] is None


def test_classifiers_side_by_side(spark, folder_sf001):
    rows = queries.classifier_evaluation_job(spark, folder_sf001).toPandas()
    assert rows[["model", "split"]].apply(tuple, axis=1).tolist() == [("neighbours", "valid"), ("bayes", "train"), ("bayes", "valid"), ("tree", "train"), ("tree", "valid")]
    assert ((rows["accuracy_low"] < rows["accuracy"]) & (rows["accuracy"] < rows["accuracy_high"])).all()
    judged = queries.trees.tree_class_measures(spark, folder_sf001).groupBy("split").sum("tp", "fn", "fp").toPandas().set_index("split")
    tree = rows[rows["model"] == "tree"].set_index("split")
    assert (judged["sum(tp)"] == tree["correct"]).all() and (judged["sum(fn)"] == judged["sum(fp)"]).all()
