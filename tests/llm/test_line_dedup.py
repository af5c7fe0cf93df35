from collections import defaultdict

from pyspark.sql import functions as F

from rentscope.llm import line_dedup

A, B, C, D = (f"{w} is a line of several words" for w in ("first", "second", "third", "fourth"))


def clean(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.text for r in line_dedup.remove_shared_lines(df, **options).collect()}


def test_shared_blocks_go_from_the_later_document(spark):
    rows = [(1, f"{A}\n{B}\nyes"), (2, f"new words here\n{A}\n{B}\nmore"), (3, f"{C}\nyes\n{D}"), (4, f"{A}\n{B}\nyes")]
    assert clean(spark, rows) == {1: rows[0][1], 2: "new words here\nmore", 3: rows[2][1], 4: ""}


def test_lines_in_another_order_are_not_aligned(spark):
    got = clean(spark, [(1, f"{A}\n{B}\n{C}"), (2, f"{C}\n{A}\n{B}")])
    assert got[2] == C


def test_a_block_goes_whichever_earlier_document_has_its_order(spark):
    rows = [(1, f"{B}\n{A}"), (2, f"{A}\n{B}"), (3, f"{A}\n{B}"), (4, f"{C}\n{A}\n{D}\n{B}"), (5, f"{B}\n{A}")]
    got = clean(spark, rows)
    assert got[3] == got[5] == ""
    assert got[4] == f"{C}\n{D}"


def test_pairs_grow_with_the_documents(spark):
    """Two common lines in either order, and shared lines that make every order of lines different."""
    pairs = {}
    for n in (200, 400):
        rows = [(i, "\n".join([*((A, B) if i % 2 else (B, A)), f"line {i} has a twin in the next", f"line {i - 1} has a twin in the next"])) for i in range(n)]
        held = line_dedup.shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).checkpoint()
        assert held.select("order").distinct().count() == n
        pairs[n] = line_dedup._further_partners(held.filter(F.size("open") > 0), held).count()
    assert 0 < pairs[400] < 2.2 * pairs[200] < 2000


def test_nothing_but_shared_lines_goes(documents):
    texts = {r.doc_id: r.text.split("\n") for r in documents.collect()}
    first = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id]:
            first.setdefault(line.strip(), doc_id)
    for r in line_dedup.remove_shared_lines(documents).collect():
        lines, gone = texts[r.doc_id], set(r.removed_lines)
        assert all(not lines[place].strip() or first[lines[place].strip()] < r.doc_id for place in gone)
        assert r.text == "\n".join(line for place, line in enumerate(lines) if place not in gone)


def test_names_of_the_operator_may_be_columns(spark):
    df = spark.createDataFrame([(1, f"{A}", 5, 6), (2, f"{A}\n{B}", 7, 8)], "doc_id long, text string, _doc_id int, common int")
    found = line_dedup.remove_shared_lines(df)
    assert found.columns == ["doc_id", "text", "_doc_id", "common", "removed_lines"]
    assert {tuple(r)[:4] for r in found.collect()} == {(1, A, 5, 6), (2, B, 7, 8)}


def test_lines_that_any_earlier_document_aligns_go(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    removed = {r.doc_id: set(r.removed_lines) for r in line_dedup.remove_shared_lines(documents).collect()}
    holders = defaultdict(list)
    for doc_id in sorted(texts):
        here = {key: place for place, key in line_dedup.line_keys(texts[doc_id])}
        shared = defaultdict(list)
        for key, place in here.items():
            for earlier, there in holders[key]:
                shared[earlier].append((place, there))
            holders[key].append((doc_id, place))
        lines = texts[doc_id].split("\n")
        common = {place for anchors in shared.values() for place in line_dedup.aligned(anchors)}
        assert {place for place in common if len(lines[place].split()) >= 5} <= removed[doc_id]


def test_repeats_within_a_document_stay(spark):
    assert clean(spark, [(1, f"{A}\n{A}\n{A}"), (2, f"{A}\n{A}\n{A}\n{A}")]) == {1: f"{A}\n{A}\n{A}", 2: A}


def test_every_line_survives_once(documents):
    before = {line.strip() for r in documents.collect() for line in r.text.split("\n")}
    after = line_dedup.remove_shared_lines(documents).collect()
    assert {line.strip() for r in after for line in r.text.split("\n")} | {""} == before | {""}
    assert sum(len(r.removed_lines) for r in after) > 100


def test_odd_rows(odd_documents, no_documents):
    found = line_dedup.remove_shared_lines(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r.doc_id: r.text for r in found}[5] == ""
    assert [r.text for r in found if r.doc_id == 2] == [None]
    assert line_dedup.remove_shared_lines(no_documents).count() == 0
