import os

import numpy as np
from pyspark.sql import functions as F

from rentscope.llm import crf, toxicity
from tests.conftest import data_root


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = toxicity.fit(toxicity.training_rows(docs, labels.filter(~held_out)))
    rows = toxicity.score_documents(docs, tagger).join(labels.filter(held_out), "doc_id").select("score", "toxic").toPandas()
    caught = rows.score >= 0.7
    assert caught[rows.toxic == 1].mean() > 0.8
    assert caught[rows.toxic == 0].mean() < 0.01


def test_spans_mark_toxic_words(spark):
    # Made-up sentences; "grumbak" and "zofflig" play the insults.
    names = [f"w{n}" for n in range(50)]
    words = lambda n, *extra: " ".join([names[n * 7 % 50], *(x for k, e in enumerate(extra) for x in (e, names[(n * 3 + k) % 50])), names[n % 50]])
    rows = [(words(n, *(["grumbak", "zofflig"] if n % 3 == 0 else ["fine", "calm"])), int(n % 3 == 0)) for n in range(300)]
    tagger = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    long = "x" * 70_000
    docs = spark.createDataFrame(
        [(1, "you grumbak, go"), (2, "all is fine"), (3, None), (4, ""), (5, "you/grumbak-go"), (6, long), (7, f"{long} grumbak zofflig")], "doc_id long, text string"
    )
    found = {r.doc_id: r for r in toxicity.score_documents(docs, tagger).collect()}
    assert [(s.start, s.end) for s in found[5].spans] == [(4, 11)] and found[5].score > 0.7
    assert found[6].score < 0.1 and [s.start for s in found[7].spans] == [70_001, 70_009]
    assert found[1].score > 0.7 and [(s.start, s.end) for s in found[1].spans] == [(4, 12)]
    assert all(found[i].score < 0.1 and not found[i].spans for i in (2, 3, 4))


def test_scripts_without_blanks(spark):
    # Made-up strings of characters; the two of `bad` play an insult.
    bad, plain = "\u9f98\u9750", [chr(0x4E00 + n) for n in range(60)]
    clause = lambda n, extra: "".join(plain[(n * 7 + k * (n % 11 + 1)) % 60] for k in range(80)) + extra + plain[n % 60] + plain[n * 3 % 60]
    rows = [(clause(n, bad if n % 3 == 0 else plain[n % 50]), int(n % 3 == 0)) for n in range(300)]
    tagger = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, clause(301, bad)), (2, clause(302, plain[5]))], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, tagger).collect()}
    assert found[1].score > 0.7 and any(s.start == 80 for s in found[1].spans)
    assert found[2].score < 0.3 and not found[2].spans


def test_no_toxic_examples(spark, odd_documents, no_documents):
    tagger = toxicity.fit(spark.createDataFrame([("a b c", 0)], "text string, toxic int"))
    assert {r.score for r in toxicity.score_documents(odd_documents, tagger).collect()} == {0.0}
    assert toxicity.score_documents(no_documents, tagger).count() == 0


def test_chain_equals_enumeration():
    rng = np.random.default_rng(0)
    chain = crf.Chain(["a", "b"], {"x": 0, "y": 1}, rng.normal(size=(2, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    batch = [[["x"], ["y"], []], [["y"]]]
    for sequence, chances, best in zip(batch, crf.marginals(chain, batch), crf.viterbi(chain, batch)):
        paths = {}
        for path in np.ndindex(*[2] * len(sequence)):
            score = chain.first[path[0]] + sum(chain.move[a, b] for a, b in zip(path, path[1:]))
            paths[path] = score + sum(chain.emit[chain.features[f], y] for y, step in zip(path, sequence) for f in step)
        total = sum(map(np.exp, paths.values()))
        want = [[sum(np.exp(s) for p, s in paths.items() if p[t] == y) / total for y in (0, 1)] for t in range(len(sequence))]
        assert np.allclose(chances, want)
        assert best == ["ab"[y] for y in max(paths, key=paths.get)]
