import random
import re
from collections import Counter

import pytest

from rentscope.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(texts, min_length=6, min_count=5, ratio=5):
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    rows, forms = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if near(w, v)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        rows[w] = [n, len(close), forms[w], counts.get(forms[w])]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w].append(root)
    return {w: tuple(r) for w, r in rows.items()}


def result(df, **limits):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(df, **limits).collect()}


@pytest.fixture(params=[512, 3])
def crowd(request, monkeypatch):
    monkeypatch.setattr(spelling, "CROWDED", request.param)


def test_documents_equal_brute_force(documents):
    texts = [r.text for r in documents.collect()]
    assert result(documents) == brute_force(texts)


def test_made_up_words_equal_brute_force(spark, crowd):
    rng = random.Random(4)
    words = {"".join(rng.choices("abÉ", k=rng.randrange(1, 9))) for _ in range(250)} | {"aaaaaaa", "aaaaaaaa", "abababa", "bababab"}
    texts = [" ".join([w] * rng.choice([1, 2, 12, 70, 400])) for w in sorted(words)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    assert result(df, min_length=1, min_count=2) == brute_force(texts, 1, 2)


def test_counts_are_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_WORDS_AT_ONCE", 2)
    df = spark.createDataFrame([("one two three two",), ("Two ONE-two",)], "text string").coalesce(1)
    assert {r.word: r.n for r in spelling.count_words(df, 2).collect()} == {"one": 2, "two": 4, "three": 1}


def test_odd_rows(odd_documents, no_documents):
    assert result(odd_documents, min_count=1) == brute_force([r.text for r in odd_documents.collect()], min_count=1)
    assert result(no_documents) == {}
