import hashlib
import random
from collections import defaultdict

import pytest

from rentscope.llm import prefix_trie


def brute_force(conversations):
    """Every prefix with its members, from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    children = lambda p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p]
    out = []
    for p, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q)
        parent = min(members[p[:-1]]) if p else -1
        leaves = sum(not children(q) for q in below(p))
        out.append((min(ids), len(p), parent, len(ids), len(children(p)), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def result(df):
    nodes, ends = prefix_trie.prefix_trie(df)
    digests = {r.node: r.ends_sha256 for r in prefix_trie.end_digests(ends).collect()}
    assert len(digests) == ends.select("node").distinct().count()
    found = []
    for r in nodes.collect():
        parent = -1 if r.parent_conv_id is None else r.parent_conv_id
        digest = digests.get(r.node, hashlib.sha256(b"").hexdigest())
        found.append((r.conv_id, r.depth, parent, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digest))
    return sorted(found)


@pytest.fixture(params=[2048, 3, 1])
def shard_size(request, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", request.param)


def test_shared_openings_equal_brute_force(spark, shard_size):
    # Made-up chats of few different turns, so that many openings and whole chats are shared.
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "Größe?"), ("user", "")]
    chats = {i * 7: rng.choices(turns, [6, 2, 1, 1], k=rng.randrange(0, 6)) for i in range(120)}
    chats[1] = chats[8] = [turns[0]] * 40
    rows = [(i, n, *t) for i, chat in chats.items() for n, t in enumerate(chat)] + [(i, None, None, None) for i in chats]
    rng.shuffle(rows)
    assert result(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)) == brute_force(chats)


def test_odd_rows(spark):
    # Made-up rows: no id, no turn number, no role or text, a turn delivered twice, and names that the trie uses itself.
    rows = [(None, 1, "user", "lost", 0), (5, None, "user", "a", 0), (5, 1, None, None, 0), (3, 0, "user", "a", 0), (3, 0, "user", "a", 0), (9, 2, "a", ":b", 0), (8, 2, "a:", "b", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    assert result(df) == brute_force({5: [("user", "a"), ("", "")], 3: [("user", "a")] * 2, 9: [("a", ":b")], 8: [("a:", "b")]})
    assert result(df.limit(0)) == []
