"""Tokens, stop words and stems against a plain-Python version of the same rules."""

import collections
import os

import duckdb
import pytest
import regex

from rentscope.functions.text import porter_stem
from rentscope.operators import text
from rentscope.plans import text as text_queries

# The same word rule, in the Python regex module.
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:(?:(?<=\p{L})'(?=\p{L})|(?<=\p{N})\.(?=\p{N}))[\p{L}\p{M}\p{N}]+)*")


def _current_overviews(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "listings.parquet")
    return con.sql(
        f"SELECT id, neighborhood_overview FROM read_parquet('{path}') "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1"
    ).fetchall()


def _stop_words(folder):
    con = duckdb.connect()
    return {r[0] for r in con.sql(f"SELECT word FROM read_parquet('{os.path.join(folder, 'stop_words.parquet')}')").fetchall()}


def test_tokenize_known_answer(spark):
    df = spark.createDataFrame([(1, "Está cerca.<br />It's 3.5 km, café-bar")], "id long, t string")
    got = [r.word for r in text.tokenize(df, "id", "t").orderBy("position").collect()]
    assert got == ["está", "cerca", "br", "it's", "3.5", "km", "café", "bar"]


def test_porter_published_examples():
    examples = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop", "filing": "file",
                "happy": "happi", "relational": "relat", "generalizations": "gener", "oscillators": "oscil"}
    assert {w: porter_stem(w) for w in examples} == examples


@pytest.mark.parametrize("which", ["folder_tiny", "folder_odd"])
def test_word_and_stem_counts_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    stops = _stop_words(folder)
    counts = collections.Counter()
    for _, t in _current_overviews(folder):
        if t is None:
            continue
        counts.update(w for w in WORD.findall(t.lower()) if w not in stops)
    got = {r.word: r.n for r in text_queries.word_frequencies(spark, folder).collect()}
    assert got == dict(counts)
    stems = collections.defaultdict(lambda: [0, 0])
    for w, n in counts.items():
        s = stems[porter_stem(w)]
        s[0] += 1
        s[1] += n
    got_stems = {r.stem: [r.words, r.n] for r in text_queries.stem_vocabulary(spark, folder).collect()}
    assert got_stems == dict(stems)
    top = text_queries.word_frequency_job(spark, folder).orderBy("rank").collect()
    want = sorted(stems.items(), key=lambda kv: (-kv[1][1], kv[0]))[:20]
    assert [(r.stem, r.n, r.rank) for r in top] == [(s, v[1], i + 1) for i, (s, v) in enumerate(want)]


def test_positions_count_all_words(spark, folder_tiny):
    toks = text_queries.tokenize_overviews(spark, folder_tiny)
    kept = text_queries.remove_stop_words(spark, folder_tiny)
    assert kept.count() <= toks.count()
    per_text = {i: len(WORD.findall(t.lower())) for i, t in _current_overviews(folder_tiny) if t}
    got = {r.id: r.m for r in toks.groupBy("id").agg({"position": "max"}).withColumnRenamed("max(position)", "m").collect()}
    assert got == {i: n for i, n in per_text.items() if n}
