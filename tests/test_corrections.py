"""Small tables with answers worked out by hand."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rentscope.operators.charts import density_by_group
from rentscope.plans import common, exports
from rentscope.plans.trees import lowest_error
from rentscope.sources import csv_exports
from rentscope.sources.tables import read_if_written
from rentscope.streaming.exports import start_export_stream


def test_density_of_equal_values_is_null_and_others_keep_their_curves(spark):
    rows = [("same", 4.7), ("same", 4.7), ("same", 4.7), ("other", 1.0), ("other", 5.0), ("single", 3.0)]
    found = density_by_group(spark.createDataFrame(rows, "kind string, rating double"), "kind", "rating", points=9).collect()
    density = found[0].asDict().keys() - {"kind", "point", "x", "rating"}
    (name,) = [c for c in density if "dens" in c]
    by_kind = {k: [r[name] for r in found if r.kind == k] for k in ("same", "other", "single")}
    assert by_kind["same"] == [None] * 9 and by_kind["single"] == []
    assert len(by_kind["other"]) == 9 and min(by_kind["other"]) > 0


def test_sweep_includes_the_tree_pruned_at_the_value():
    table = [(0.4, 0, 1.0, 1.0, 0.1), (0.06, 1, 0.6, 0.57, 0.1), (0.03, 2, 0.4, 0.35, 0.1), (0.01, 5, 0.3, 0.4, 0.1)]
    assert [lowest_error(table, cp) for cp in (0.5, 0.1, 0.06, 0.05, 0.01)] == [1.0, 0.57, 0.57, 0.35, 0.35]


def test_listing_that_moved_away_is_not_current_in_its_old_neighbourhood(spark):
    folder = tempfile.mkdtemp(prefix="moved-")
    rows = [(1, 10, "A", "$5.00"), (1, 20, "B", "$6.00"), (2, 10, "A", "$7.00"), (2, 20, "A", "$8.00"), (2, 20, "A", "$8.00"), (3, 10, None, "$9.00")]
    table = spark.createDataFrame(rows, "id long, scrape_id long, neighbourhood_cleansed string, price string")
    table.write.parquet(os.path.join(folder, "listings.parquet"))
    found = common.analysis(spark, folder, ["price"], neighbourhood="A").collect()
    assert [(r.id, r.price) for r in found] == [(2, 8.0)]


def test_export_delivered_again_with_more_lines_adds_nothing(spark, folder_tiny):
    first = exports.read_drops(spark, folder_tiny).limit(1).collect()[0].asDict()
    lines = first["body"].rstrip("\r\n").split("\n")
    work = tempfile.mkdtemp(prefix="again-")
    paths = dict(table=os.path.join(work, "t"), quarantine=os.path.join(work, "q"), checkpoint=os.path.join(work, "c"))
    counts = []
    for n, body in enumerate(("\n".join(lines[:-1]), first["body"])):
        row = spark.createDataFrame([{**first, "body": body}], csv_exports.DROPS_SCHEMA)
        row.write.parquet(os.path.join(work, "landing", f"part{n}"))
        start_export_stream(spark, os.path.join(work, "landing", "*"), **paths).awaitTermination()
        counts.append(spark.read.parquet(paths["table"]).count())
    assert counts[0] == counts[1] > 0


def test_only_a_missing_table_counts_as_new(spark):
    folder = tempfile.mkdtemp(prefix="damaged-")
    assert read_if_written(spark, os.path.join(folder, "none")) is None
    damaged = os.path.join(folder, "table")
    os.mkdir(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w") as file:
        file.write("not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_if_written(spark, damaged)
