import re

from rentscope.llm import pii

# Made-up addresses and numbers, many of them wrong on purpose.
TEXTS = [
    "a.b@mail.example.com_x@y.z and @a.b or c@d, e@f.g.h.",
    "1.2.3.4.5 300.1.1.1 001.002.003.004 12.34.56.78.90.12 1.1.1.1000 9999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5500 0000  0000 0004",
    "+1 (544) 555-8128 +49 30 123456 +12 +1 2 +1 234 567 890 123 456 789 ++44 20 7946 0018.",
    "é🎉 x@é.com me@a-b.co.uk",
]


def plain_spans(text):
    digits = lambda m: re.sub(r"\D", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m.group())]


def test_patterns(documents):
    for text in TEXTS + [r.text for r in documents.collect()]:
        assert [tuple(s) for s in pii.pattern_spans(text)] == plain_spans(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_tagger_on_sentences_it_was_not_fitted_on():
    # Made up for the test.
    with_data = ["reach me at 555-867-5309 please", "my phone is (415) 867-5309 now", "tel. 040 8675309 or mail", "mobile 07911 123456 please"]
    without = ["built in 1975 and sold in 2003", "version 3.1.4 of the terms", "order 55512345 was sent on 2025-01-02", "rooms 12 and 14 cost 90.00 a night", "terms CC BY 4.0. apply here"]
    found = pii.tagged_spans(with_data + without, [[] for _ in with_data + without])
    assert [[s.kind for s in f] for f in found[: len(with_data)]] == [["phone"]] * len(with_data)
    assert found[len(with_data) :] == [[]] * len(without)


def test_tagger_leaves_documents_without_personal_data_alone(documents):
    rows = pii.find_personal_data(documents).collect()
    assert sum(len(r.found) for r in rows) > 20
    assert sum(len(r.added) for r in rows) == 0


def test_odd_rows(odd_documents, no_documents):
    assert all(not r.found and not r.added for r in pii.find_personal_data(odd_documents).collect())
    assert pii.find_personal_data(no_documents).count() == 0
