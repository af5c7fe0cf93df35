import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentscope.llm import exact_copies


def plain(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)


def result(df):
    return sorted(map(tuple, exact_copies.duplicate_groups(df).collect()))


@pytest.fixture(params=["as set", "one bit", "no beginning"])
def measures(request, monkeypatch):
    """The usual measures, and ones that leave everything to the digests."""
    if request.param == "one bit":
        monkeypatch.setattr(exact_copies, "BITS", 1)
    if request.param == "no beginning":
        monkeypatch.setattr(exact_copies, "BEGINNING", 0)


def test_documents_equal_brute_force(documents, measures):
    assert result(documents) == brute_force([(r.doc_id, r.text) for r in documents.collect()])


def test_texts_that_differ_late_or_in_other_letters(spark, measures):
    long = "the same beginning " * 5000
    texts = [long + "a", long + "b", long + "A", "É", "é", "e", "E", "", None, " ", "\0", "ab", "a\0b"]
    rows = list(enumerate(texts)) + [(100 + n, "One text that many rows have") for n in range(500)]
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == brute_force(rows)


def test_odd_rows(odd_documents, no_documents):
    found = exact_copies.duplicate_groups(odd_documents, carry=F.length("text")).collect()
    assert len(found) == odd_documents.count()
    texts = {plain(r.text) for r in odd_documents.collect()}
    assert sum(r.kept for r in found) == len(texts)
    # The missing and the empty text are one group; its row without an id goes.
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found if not r.carried) == [(0, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    # Two equal rows share the largest id: one of them is kept.
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found if r.group_size == 3 and r.carried) == [(1, 5, False), (5, 5, False), (5, 5, True)]
    assert [(r.keep_id, r.kept) for r in found if r.doc_id is None and r.carried] == [(None, True)]
    assert exact_copies.duplicate_groups(no_documents).count() == 0
