"""Host portfolio changes between scrape rounds, on rows built here with known answers."""

from rentscope.operators.snapshots import portfolio_changes


def test_portfolio_changes_known_answer(spark):
    rows = [
        # host 1 holds listings 10 and 11 in scrape round 1; 11 is delivered twice.
        (1, 10, 1), (1, 11, 1), (1, 11, 1),
        # scrape round 2: 10 stays, 11 moves to host 2, 12 is new.
        (1, 10, 2), (2, 11, 2), (1, 12, 2),
        # scrape round 3: host 1 loses everything; 10 comes back in scrape round 4 after a gap.
        (2, 11, 3),
        (1, 10, 4), (2, 11, 4),
    ]
    df = spark.createDataFrame(rows, "host_id long, id long, scrape_id long")
    got = {(r.host_id, r.scrape_id): (r.listings, r.added, r.removed) for r in portfolio_changes(df).collect()}
    assert got == {
        (1, 1): (2, None, None),
        (1, 2): (2, 1, 1),
        (2, 2): (1, 1, 0),
        (1, 3): (0, 0, 2),
        (2, 3): (1, 0, 0),
        (1, 4): (1, 1, 0),
        (2, 4): (1, 0, 0),
    }
