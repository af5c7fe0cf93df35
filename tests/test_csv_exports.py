"""CSV export parsing against Python's csv module on the delivered bodies, and odd records."""

import csv
import datetime
import io
import os
import re

import duckdb
import pytest

from rentscope.plans import exports
from rentscope.sources import csv_exports


def _python_parse(folder):
    con = duckdb.connect()
    rows = con.sql(f"SELECT drop_id, body FROM read_parquet('{os.path.join(folder, 'csv_drops.parquet')}')").fetchall()
    good, bad, per_file = {}, {}, {}
    for drop_id, body in rows:
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, recs = recs[0], recs[1:]
        n_ok = 0
        for i, rec in enumerate(recs, start=1):
            vals = [None if v in ("", "NA") else v for v in rec]
            d = dict(zip(header, vals))
            ok = len(rec) == len(header)
            if ok:
                ok = all(d[c] is not None and re.fullmatch(r"[+-]?\d+", d[c]) for c in ("id", "host_id"))
                ok = ok and all(d[c] is None or re.fullmatch(r"[+-]?\d+", d[c]) for c in ("accommodates", "bedrooms"))
                r = d["review_scores_rating"]
                ok = ok and (r is None or re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", r) is not None)
                lr = d["last_review"]
                if ok and lr is not None:
                    try:
                        ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}", lr) is not None and datetime.date.fromisoformat(lr) is not None
                    except ValueError:
                        ok = False
            if ok:
                good[(drop_id, i)] = d
                n_ok += 1
            else:
                bad[(drop_id, i)] = rec
        per_file[drop_id] = (len(recs), n_ok)
    return good, bad, per_file


@pytest.mark.parametrize("which", ["folder_sf001", "folder_odd"])
def test_exports_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad, per_file = _python_parse(folder)
    drops = exports.read_drops(spark, folder)
    got_good, got_bad = csv_exports.split_exports(drops)
    rows = {(r.drop_id, r.line_no): r for r in got_good.collect()}
    assert set(rows) == set(good)
    for key, d in good.items():
        r = rows[key]
        assert r.id == int(d["id"]) and r.host_id == int(d["host_id"])
        assert r.neighborhood_overview == d["neighborhood_overview"]
        assert r.amenities == d["amenities"]
        assert r.room_type == d["room_type"]
    assert {(r.drop_id, r.line_no) for r in got_bad.collect()} == set(bad)
    audit = {r.drop_id: (r.records, r.valid, r.rejected) for r in csv_exports.audit(drops).collect()}
    assert audit == {k: (n, v, n - v) for k, (n, v) in per_file.items()}


def test_raw_record_keeps_text(spark):
    # Made-up export body for the test, with a short record.
    body = ",".join(csv_exports.EXPORT_COLUMNS) + "\n" + "1,2\n\n"
    drops = spark.createDataFrame([(1, "x.csv", None, body)], csv_exports.DROPS_SCHEMA)
    _, bad = csv_exports.split_exports(drops)
    r = bad.first()
    assert (r.line_no, r.raw_record) == (1, "1,2")
