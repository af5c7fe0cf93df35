"""Confusion counts of the instant-booking model against its predictions."""

from pyspark.sql import functions as F

from rentscope.plans import bayes


def test_confusion_counts_follow_predictions(spark, folder_sf001):
    report = {r["split"]: r for r in bayes.bayes_confusion_report(spark, folder_sf001).collect()}
    predicted = bayes.naive_bayes_predict(spark, folder_sf001).groupBy("actual", "predicted").agg(F.count("*").alias("n"))
    counts = {(r["actual"], r["predicted"]): r["n"] for r in predicted.collect()}
    valid = report["valid"]
    want = [counts.get(pair, 0) for pair in (("f", "f"), ("f", "t"), ("t", "f"), ("t", "t"))]
    assert [valid[c] for c in ("tp", "fn", "fp", "tn")] == want
    sizes = bayes.bayes_rows(spark, folder_sf001).groupBy("split").count().collect()
    assert {s: sum(r[c] for c in ("tp", "fn", "fp", "tn")) for s, r in report.items()} == {r["split"]: r["count"] for r in sizes}
