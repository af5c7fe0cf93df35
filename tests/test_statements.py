"""Every query that has a DuckDB statement returns the same rows as DuckDB.

Runs on the sf0.01 tables and on the small odd-row copy (nulls, repeated
rows and repeated keys).
"""

import pytest

from rentscope.plans import sql
from rentscope.plans.catalog import QUERIES
from tests.frames import assert_same_rows, duck_run

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["folder_sf001", "folder_odd"])
def test_query_matches_statement(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = QUERIES[name](spark, folder).toPandas()
    want = duck_run(folder, sql.statement(name))
    assert_same_rows(got, want)


def test_every_statement_has_a_query():
    assert set(NAMES) <= set(QUERIES)
