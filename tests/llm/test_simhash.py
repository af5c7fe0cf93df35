import re
from collections import Counter

import numpy as np
import xxhash

from rentscope.llm import simhash
from rentscope.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    for n, i in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[n + 1 :] ^ values[n]) <= 3):
            a, b = sorted((find(i), find(ids[n + 1 + m])))
            root[b] = a
    return {i: find(i) for i in ids}


def test_groups_equal_brute_force(documents):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)


def test_near_pairs_equal_brute_force_at_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for k in (0, 1, 2, 3, 4, 5)]
    prints = np.concatenate([base ^ f for f in flips])
    for radius in (0, 1, 3, 4):
        want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= radius}
        assert set(zip(*map(np.ndarray.tolist, simhash.near_pairs(prints, radius)))) == want


def test_crowded_bands_are_cut_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    # A chain: each value is one bit from the next, and all share their upper bits.
    gray = [n ^ n >> 1 for n in range(300)]
    prints = spark.createDataFrame([(n, g) for n, g in enumerate(gray)], "node long, fingerprint long")
    roots = {r.node: r.root for r in components(simhash.near_links(prints, 3)).collect()}
    assert roots == {n: 0 for n in range(1, 300)}


def test_components_of_long_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 260)] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(101, 161)} | {n: 7 for n in range(200, 260)}


def test_odd_rows(odd_documents, no_documents):
    found = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert groups[2] == groups[3] == groups[4] == 2 and groups[5] == 1
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    kept = simhash.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    # The row without an id has words of its own, so it stays as well.
    assert Counter(r.doc_id for r in kept.collect()) == Counter({None: 1} | dict.fromkeys(groups.values(), 1))


def test_one_row_stays_of_each_group(spark):
    # Made-up rows: one delivered twice, one id with two texts, and rows without an id.
    rows = [(1, "a clean text of its own"), (1, "a clean text of its own"), (2, "a clean text of its own"), (3, "some other words stand here"),
            (None, "no id but words that nobody else has"), (None, "no id but words that nobody else has"), (None, "some other words stand here")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, rows[4][1]), (1, rows[0][1]), (3, rows[3][1])]
