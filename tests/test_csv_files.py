"""Listing CSV files: quoting, missing values and typing, and a round trip of the export records."""

import os
import tempfile

from pyspark.sql import functions as F

from rentscope.plans.exports import load_csv_exports
from rentscope.sources.csv_files import read_listing_csv


def test_quoting_missing_and_types(spark):
    # Made-up listing rows for the test.
    text = (
        'id,host_id,price,instant_bookable,last_review,review_scores_rating,amenities\n'
        '1,10,"$1,200.00",t,2026-03-01,4.5,"[""Wifi"", ""TV""]"\n'
        '2,NA,N/A,f,,NA,"line one\nline two, with comma"\n'
        '3,30, $0.00,x,2026-13-40,five,[]\n'
    )
    folder = tempfile.mkdtemp(prefix="csv-files-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.id: r for r in read_listing_csv(spark, folder).collect()}
    assert rows[1].host_id == 10 and rows[1].price == 1200.0 and rows[1].instant_bookable is True
    assert str(rows[1].last_review) == "2026-03-01" and rows[1].review_scores_rating == 4.5
    assert rows[1].amenities == '["Wifi", "TV"]'
    assert rows[2].host_id is None and rows[2].price is None and rows[2].instant_bookable is False
    assert rows[2].last_review is None and rows[2].review_scores_rating is None
    assert rows[2].amenities == "line one\nline two, with comma"
    assert rows[3].price == 0.0 and rows[3].instant_bookable is None
    assert rows[3].last_review is None and rows[3].review_scores_rating is None


def test_round_trip_of_export_records(spark, folder_tiny):
    cols = ["id", "host_id", "room_type", "accommodates", "bedrooms", "price", "last_review", "review_scores_rating",
            "neighborhood_overview", "instant_bookable"]
    want = load_csv_exports(spark, folder_tiny).select(*cols)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-files-"), "export")
    want.select(
        *[c for c in cols if c != "instant_bookable"],
        F.when(F.col("instant_bookable"), "t").when(~F.col("instant_bookable"), "f").alias("instant_bookable"),
    ).write.option("header", True).option("escape", '"').option("nullValue", "NA").csv(out)
    got = read_listing_csv(spark, out).select(*cols)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
