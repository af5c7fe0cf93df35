import random

import pyarrow as pa

from rentscope.llm import repeats


def brute_force(rows, length):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            key = data[p : p + length]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < doc_id:
                gone[p : p + length] = b"\1" * length
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def result(df, length=50):
    return sorted((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(df, length).filter("doc_id is not null").collect())


def test_documents_equal_brute_force(documents):
    assert result(documents) == brute_force([(r.doc_id, r.text) for r in documents.collect()], 50)


def test_overlapping_passages_equal_brute_force(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choices("ab ", k=400)) for _ in range(4)] + ["ab" * 200, "a" * 300]
    rows = []
    for n in range(150):
        pieces = [p[(a := rng.randrange(300)) : a + rng.randrange(20, 100)] for p in rng.choices(pool, k=rng.randrange(1, 8))]
        rows.append((n * 7 % 150, "é".join(pieces)))
    rows += rows[:9]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(df, 20) == brute_force(rows, 20)
    assert result(df.repartition(7), 50) == brute_force(rows, 50)


def test_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id is not None]
    assert result(odd_documents) == brute_force(rows, 50)
    without_id = repeats.remove_repeats(odd_documents).filter("doc_id is null").collect()
    assert len(without_id) == 2 and all(not r.removed for r in without_id)
    assert repeats.remove_repeats(no_documents).count() == 0


def test_long_texts_are_cut_without_loss(monkeypatch):
    monkeypatch.setattr(repeats, "_AT_ONCE", 300)
    data = "".join(random.Random(5).choices("abcdef ", k=2000)).encode()
    found = repeats.runs(data, 50)
    positions = [p for a, n in zip(found.start, found.count) for p in range(a, a + n)]
    assert positions == list(range(len(data) - 49))


def test_portions_keep_every_row(monkeypatch):
    monkeypatch.setattr(repeats, "_TEXT_AT_ONCE", 10)
    texts = ["abcd", None, "", "x" * 35, "efgh", "ijkl", "mnop"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    empty = batch.slice(0, 0)
    portions = [p.column("text").to_pylist() for p in repeats._portions(iter([empty, batch]))]
    assert len(portions) > 2 and sum(portions, []) == texts


def test_common_anchors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_COMMON", 2)
    rng = random.Random(1)
    pool = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(5)]
    rows = [(n * 7 % 150, "".join(p[(a := rng.randrange(200)) : a + rng.randrange(20, 100)] for p in rng.choices(pool, k=6))) for n in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(df) == brute_force(rows, 50)
