"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers with a country code. A linear-chain conditional random field over word
shapes, fitted on the small labelled table below, then tags what is written
otherwise, such as phone numbers without a country code. It reads the words
around every word that holds a digit or ``@``; its spans always hold one, so no
other word can add any. Its spans are kept where no pattern has matched.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm import crf

KINDS = ("email", "ip", "card", "phone")

#: Labelled sentences: personal data stands in [kind ...]. All names, numbers and addresses are made up.
LABELLED = """
call me at [phone 555-201-3344] tomorrow
my phone is [phone (555) 201-3344] after six
phone: [phone 555.201.3344]
tel. [phone 030 2013344] or write
you can reach us under [phone 0171 2013344] at any time
tel [phone 01 42 68 53 00] pour les visites
llama al [phone 655 201 334] por la tarde
mobile [phone 07700 900123] please
fax [phone 555-201-3345] office
ring [phone 020 7946 0018] and ask
number [phone (020) 7946 0018] for bookings
contact [phone 1-800-555-0199] toll free
telefon [phone 089/2013344] im haus
text [phone 5552013344] when you arrive
write to [email ana.perez@mail] soon
mail [email jo_smith@localhost] for keys
email [email info@rentals] today
the server at [ip 10.0.0.12:8080] is down
open [ip 192.168.1.20/24] in the browser
pay with [card 4111.1111.1111.1111] now
card [card 5500/0000/0000/0004] was charged
card number [card 4111_1111_1111_1111] expires soon
the flat has 3 rooms and 2 baths
built in 1998 and renovated in 2015
open from 10:00 to 18:30 every day
it costs 1,250.00 a month or 45.50 a night
licensed under version 2.0 of the terms
the general license, version 3. applies
terms CC BY-NC 4.0. apply here
order 20394857 was sent on 2024-05-17
invoice 2024-00172 is due 17.05.2024
isbn 978-3-16-148410-0 second edition
see pages 112-118 and table 4.2
token = "8b540ef2c226668020056c2469c653445539f8d7" in the file
key = "AKIA5QTR2XK7M" was removed
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixes it
the score was 3-2 after 90 minutes
room 1204 on floor 12
about 120,000 people live here
flight LH2013 leaves at gate B42
a share of 12.5% in 2023
version 10.15.7 or later is needed
the run took 0.0034 seconds on 16 cores
id 4963198541998638 has no owner
number 123456789012 is not in use
follow @cityguide for news
prices @ 20 each
between 1.5 and 2.5 km away
section 4.2.1 of the manual
route 66 and highway 101
"""

_MARKED = re.compile(r"\[(\w+) ([^]]+)\]|(\S+)")
_WORD = re.compile(r"\S+")
_SIGNAL = re.compile(r"[0-9@]")
_EDGE = " \t\r\n\v\f.,;:!?\"'()[]<>{}|*#%$"
_AROUND = 3
_SHAPE = str.maketrans({**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins: from a later digit the same run would fail in the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the digits end in their right check digit."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """An address holds one ``@``; going from one to the next keeps long runs of letters cheap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(Span("email", start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost and without overlap within a kind; by kind, then start."""
    if not _SIGNAL.search(text):
        return []
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group()) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def word_shape(word: str) -> str:
    """Letters and digits by kind; the shape of a very long word is that of its first characters and its length."""
    shape = word[:24].translate(_SHAPE)
    return shape if len(word) <= 24 else f"{re.sub(r'(.)\1+', r'\1', shape)}~"


def word_features(words: list[str]) -> crf.Sequence:
    """Shape of each word and of its neighbours, and the word before it."""
    shapes = [word_shape(w.strip('.,;:!?"')) for w in words]
    short = ["".join(dict.fromkeys(s)) for s in shapes]
    out = []
    for i, shape in enumerate(shapes):
        before, after = (short[i - 1] if i else "<"), (short[i + 1] if i + 1 < len(words) else ">")
        known = words[i - 1].lower().strip(":.") if i else "<"
        out.append(["any", f"shape {shape}", f"kinds {short[i]}", f"before {before} {short[i]}", f"after {short[i]} {after}", f"word {known}", f"digits {sum(c == '9' for c in shape)}"])
    return out


def labelled_sequences(table: str) -> tuple[list[crf.Sequence], list[list[str]]]:
    """Features and labels of the words of marked sentences, one a line."""
    sequences, tags = [], []
    for line in filter(None, map(str.strip, table.splitlines())):
        words, labels = [], []
        for kind, inside, outside in _MARKED.findall(line):
            new = inside.split() if kind else [outside]
            words += new
            labels += [kind or "none"] * len(new)
        sequences.append(word_features(words))
        tags.append(labels)
    return sequences, tags


@lru_cache(maxsize=1)
def model() -> crf.Chain:
    """The tagger, fitted on LABELLED once per process; fitting has no random part."""
    return crf.fit(*labelled_sequences(LABELLED), labels=["none", *KINDS], l2=0.05)


def _windows(text: str) -> list[list[re.Match]]:
    """Stretches of words around those that hold a digit or ``@``, within a line."""
    windows = []
    for line in re.finditer(r"[^\n]+", text):
        if not _SIGNAL.search(text, *line.span()):
            continue
        words = list(_WORD.finditer(text, *line.span()))
        parts: list[list[int]] = []
        for i, word in enumerate(words):
            if _SIGNAL.search(text, *word.span()):
                first, last = max(0, i - _AROUND), min(len(words), i + _AROUND + 1)
                if parts and first <= parts[-1][1]:
                    parts[-1][1] = last
                else:
                    parts.append([first, last])
        windows += [words[first:last] for first, last in parts]
    return windows


def _plausible(kind: str, text: str) -> bool:
    """Checks that hold for each kind however it is written."""
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return {"phone": 7 <= len(digits) <= 15, "email": "@" in text[1:-1], "ip": text.count(".") >= 3}[kind]


def tagged_spans(texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to those already taken in each text."""
    owners, windows = [], []
    for n, text in enumerate(texts):
        if _SIGNAL.search(text):
            for window in _windows(text):
                owners.append(n)
                windows.append(window)
    added: list[list[Span]] = [[] for _ in texts]
    by_length = sorted(range(len(windows)), key=lambda i: len(windows[i]))
    for at in range(0, len(by_length), 1024):
        batch = by_length[at : at + 1024]
        for i, labels in zip(batch, crf.viterbi(model(), [word_features([w.group() for w in windows[i]]) for i in batch])):
            n, start = owners[i], 0
            while start < len(labels):
                end = start + 1
                while end < len(labels) and labels[end] == labels[start]:
                    end += 1
                if labels[start] != "none":
                    a, b = windows[i][start].start(), windows[i][end - 1].end()
                    inner = texts[n][a:b].strip(_EDGE)
                    a = texts[n].index(inner, a) if inner else a
                    span = Span(labels[start], a, a + len(inner))
                    if inner and _plausible(span.kind, inner) and all(span.end <= s.start or s.end <= span.start for s in taken[n]):
                        added[n].append(span)
                start = end
    return added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found, added`` for every row of ``docs``: what the patterns find and what the tagger adds.

    Both are arrays of ``kind, start, end`` (characters, end exclusive), by kind
    in the order of KINDS and then start; empty for missing and empty texts.
    """

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<found:{spans},added:{spans}>")
    def search(column: pa.Array) -> pa.Array:
        texts = [t.as_py() or "" for t in column]
        found = [pattern_spans(t) for t in texts]
        order = lambda s: (KINDS.index(s.kind), s.start)
        rows = [{"found": [s._asdict() for s in f], "added": [s._asdict() for s in sorted(set(a), key=order)]} for f, a in zip(found, tagged_spans(texts, found))]
        return pa.array(rows, pa.struct([("found", kind), ("added", kind)]))

    return docs.select("doc_id", search("text").alias("spans")).select("doc_id", "spans.found", "spans.added")
