import re
from collections import Counter

import pytest

from rentscope.llm import mixing


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: n % 3 + 1 for n, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full) or 1
        target = {s: 3 * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def check(docs, near):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    texts = {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))): r.source for r in docs.collect()}
    for r in rows:
        source = texts[r.doc_id, r.size]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    want = plain_targets(dict(sizes))
    assert all(r.source_size == sizes[texts[r.doc_id, r.size]] for r in rows)
    for source, words in want.items():
        assert target[source] == pytest.approx(words)
        assert abs(taken[source] - words) <= near * words + 15
    return sorted((r.doc_id or -1, r.taken) for r in rows)


def test_sources_meet_their_targets_whatever_the_layout(documents):
    assert check(documents, 0.01) == check(documents.repartition(5), 0.01)


def test_small_sources_are_full_and_the_rest_is_shared(spark):
    rows = [(n, "word " * (n % 7), "big") for n in range(2000)] + [(5000, "a b c", "tiny"), (5001, "x", None), (5002, None, "void")]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string"), 0.01)


def test_larger_blocks(documents):
    taken = mixing.mix(documents, block_words=64).groupBy().sum("taken", "size").first()
    assert taken[0] == pytest.approx(taken[1], rel=0.02)


def test_small_sources_meet_their_targets_in_large_blocks(spark):
    sizes = {"a": 300, "b": 2100, "c": 5000, "d": 400_000, "e": 700_000}
    rows = [(n, "word " * 100, source) for source, size in sizes.items() for n in range(size // 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, block_words=2048).groupBy("source_size").agg({"taken": "sum", "target": "max"}).collect()
    got = {r.source_size: (r["sum(taken)"], r["max(target)"]) for r in found}
    assert [got[sizes[s]] for s in "abc"] == [(900, 900), (6300, 6300), (15000, 15000)]
    assert all(taken == pytest.approx(target, rel=0.02) for taken, target in got.values())


def test_mixed_documents_come_as_often_as_taken(documents):
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(documents).select("doc_id").collect())
    want = {r.doc_id: round(r.taken / r.size) for r in mixing.mix(documents).collect() if r.size}
    assert sum(abs(mixed[i] - n) for i, n in want.items()) <= 2
    assert max(mixed.values()) <= 3


def test_every_long_stretch_is_near_the_target_shares(spark):
    sizes = {"a": 20_000, "b": 3_000, "c": 90_000, "d": 60_000}
    rows = [(n * 7 + k, "word " * (10 + n % 11), source) for k, (source, size) in enumerate(sizes.items()) for n in range(size // 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [(r.source, len(r.text.split())) for r in mixing.mixed_documents(docs).collect()]
    targets = plain_targets({s: sum(len(t.split()) for _, t, source in rows if source == s) for s in sizes})
    total, stretch = sum(targets.values()), len(mixed) // 20
    for start in range(0, len(mixed) - stretch, stretch):
        words = Counter()
        for source, size in mixed[start : start + stretch]:
            words[source] += size
        for source, target in targets.items():
            assert words[source] / words.total() == pytest.approx(target / total, abs=0.03)


def test_names_of_the_operator_may_be_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5, 6), (2, "c", "y", 7, 8)], "doc_id long, text string, source string, _doc_id int, place int")
    assert {(r.doc_id, r._doc_id, r.place) for r in mixing.mixed_documents(docs).collect()} <= {(1, 5, 6), (2, 7, 8)}


def test_odd_rows(odd_documents, no_documents):
    assert mixing.mix(odd_documents).count() == odd_documents.count()
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix(no_documents).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
