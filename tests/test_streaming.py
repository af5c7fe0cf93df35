"""Streaming jobs: same result as the batch queries, and restarts neither lose nor repeat rows."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from rentscope.plans import exports
from rentscope.sources import csv_exports
from rentscope.streaming import exports as exports_stream
from rentscope.streaming.exports import not_stored, start_export_stream


def test_export_stream_restart_and_redelivery(spark, folder_sf001):
    drops = exports.read_drops(spark, folder_sf001).orderBy("received_at").collect()
    work = tempfile.mkdtemp(prefix="export-stream-")
    landing = os.path.join(work, "landing")
    paths = dict(table=os.path.join(work, "t"), quarantine=os.path.join(work, "q"), checkpoint=os.path.join(work, "c"))

    def land(i, rows):
        spark.createDataFrame(rows, csv_exports.DROPS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    def run():
        start_export_stream(spark, os.path.join(landing, "*"), **paths).awaitTermination()

    half = len(drops) // 2
    land(0, drops[:half])
    run()
    land(1, drops[half:])
    land(2, drops[:1])  # the first file delivered again
    run()
    got = spark.read.parquet(paths["table"])
    want = exports.load_csv_exports(spark, folder_sf001)
    assert got.count() == want.count()
    assert got.groupBy("drop_id", "line_no").count().filter(F.col("count") > 1).count() == 0
    bad = spark.read.parquet(paths["quarantine"])
    assert bad.count() == exports.quarantine_csv_records(spark, folder_sf001).count()


def test_export_batch_does_not_move_stored_rows(spark):
    """Only keys of the batch's files are looked up, also in a table too large to be sent around."""
    table = os.path.join(tempfile.mkdtemp(prefix="export-stream-"), "t")
    spark.createDataFrame([(f, n) for f in range(9) for n in range(5)], "drop_id long, line_no int").write.parquet(table)
    rows = spark.createDataFrame([(8, 4), (8, 5), (9, 0)], "drop_id long, line_no int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        new = not_stored(rows, table, ["drop_id", "line_no"], rows.select("drop_id"))
        assert sorted(map(tuple, new.collect())) == [(8, 5), (9, 0)]
        assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_exports_are_looked_at_only_after_a_cut_off_batch(spark, monkeypatch):
    """Files that come twice are loaded once; rows that a batch left behind before it listed its file are completed."""
    work = tempfile.mkdtemp(prefix="export-stream-")
    landing = os.path.join(work, "landing")
    at = datetime.datetime(2024, 1, 1)
    # Made-up exports of two records, the second of them without a valid id.
    land = lambda i, ids: spark.createDataFrame(
        [(d, "f", at, f"id,host_id\n{100 if d is None else d},1\nx,2\n") for d in ids], csv_exports.DROPS_SCHEMA
    ).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    lookups = []
    monkeypatch.setattr(exports_stream, "not_stored", lambda rows, path, *rest: lookups.append(path) or not_stored(rows, path, *rest))

    def run(name, checkpoint):
        paths = [os.path.join(work, name, part) for part in ("t", "q", checkpoint)]
        start_export_stream(spark, os.path.join(landing, "*"), *paths).awaitTermination()
        return [sorted(r[0] or 0 for r in spark.read.parquet(p).select("drop_id").collect()) for p in paths[:2]]

    for i, ids in enumerate([[1, 1, 2, None, None], [2, 3], [4, 1]]):
        land(i, ids)
    assert run("a", "c") == [[0, 1, 2, 3, 4]] * 2 and not lookups
    spark.read.parquet(os.path.join(work, "a", "t")).filter("drop_id = 3").write.parquet(os.path.join(work, "b", "t"))
    assert run("b", "c") == [[0, 1, 2, 3, 4]] * 2 and lookups


def test_export_bodies_are_not_shuffled_to_find_repeats(spark):
    drops = spark.createDataFrame([(1, "f", None, "a"), (1, "f", None, "a"), (2, "f", None, "b")], csv_exports.DROPS_SCHEMA)
    new, files = exports_stream.first_deliveries(drops, spark.createDataFrame([(2,)], "drop_id long"))
    assert [r["body"] for r in new.collect()] == ["a"] and [r["drop_id"] for r in files.collect()] == [1]
    plan = exports_stream.first_deliveries(drops, None)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(drop_id") == 1 and "first(body" not in plan
