import pytest

from rentscope.llm import bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    return bpe.vocabulary()


def whole(ranks, text):
    return bpe.encoding(ranks).encode_ordinary(text or "")


def test_small_chunks_give_the_tokens_of_the_whole_text(odd_documents, ranks):
    found = bpe.decode_documents(bpe.encode_documents(odd_documents, ranks, chunk_chars=200, overlap_chars=60), ranks).collect()
    want = sorted(whole(ranks, r.text) for r in odd_documents.collect())
    assert sorted(r.token_ids for r in found) == want
    assert sorted(bytes(r.content) for r in found) == sorted((r.text or "").encode() for r in odd_documents.collect())


def test_documents_round_trip(documents, ranks):
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in bpe.decode_documents(bpe.encode_documents(documents, ranks, chunk_chars=5000), ranks).toLocalIterator():
        assert row.token_ids == whole(ranks, texts[row.doc_id])
        assert bytes(row.content).decode() == texts[row.doc_id]


def test_no_rows(no_documents, ranks):
    assert bpe.decode_documents(bpe.encode_documents(no_documents, ranks), ranks).count() == 0
    assert token_counts.count_section_tokens(no_documents, ranks).count() == 0


def test_section_counts_add_up_and_follow_the_middle_rule(odd_documents, ranks):
    rows = token_counts.count_section_tokens(odd_documents, ranks).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect() if r.doc_id and r.doc_id != 5}
    for doc_id, text in texts.items():
        sections = sorted(by_doc[doc_id], key=lambda r: r.section)
        assert "".join(text[r.start : r.end] for r in sections) == text
        want, at = [0] * len(sections), 0
        ends = [len(text[: r.end].encode()) for r in sections]
        for token in whole(ranks, text):
            size = len(bpe.encoding(ranks).decode_single_token_bytes(token))
            want[next(n for n, e in enumerate(ends) if 2 * at + size <= 2 * e)] += 1
            at += size
        assert [r.n_tokens for r in sections] == want
