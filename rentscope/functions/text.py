"""Word tokens and Porter stems.

``words`` is a column expression (Java regular expressions inside Spark).
``porter_stem`` is the original 1980 Porter suffix-stripping algorithm; it
is applied through an Arrow-batched pandas UDF to the distinct vocabulary,
which Spark has already counted, never to every word occurrence.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of letters, marks and digits; an apostrophe between two letters
# and a period between two digits stay inside the word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:(?:(?<=\p{L})'(?=\p{L})|(?<=\p{N})\.(?=\p{N}))[\p{L}\p{M}\p{N}]+)*"


def words(text: Column) -> Column:
    """Array of the lower-cased words of a text column, in order; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), F.lit(0))


_VOWELS = frozenset("aeiou")


def _consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m, i, n = 0, 0, len(stem)
    while i < n and _consonant(stem, i):
        i += 1
    while i < n:
        while i < n and not _consonant(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _consonant(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (
        n >= 3
        and _consonant(w, n - 3)
        and not _consonant(w, n - 2)
        and _consonant(w, n - 1)
        and w[-1] not in "wxy"
    )


def _apply(word: str, rules, condition) -> str:
    """Apply the rule with the longest matching suffix; if its condition fails, leave the word."""
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if condition(stem) else word
    return word


def _sorted(rules):
    return sorted(rules, key=lambda r: -len(r[0]))


# Step 2 and 3 suffix replacements and step 4 suffix removals of the 1980 algorithm.
_STEP2 = _sorted([
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
])
_STEP3 = _sorted([
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""),
])
_STEP4 = _sorted([
    ("al", ""), ("ance", ""), ("ence", ""), ("er", ""), ("ic", ""), ("able", ""), ("ible", ""), ("ant", ""),
    ("ement", ""), ("ment", ""), ("ent", ""), ("ion", ""), ("ou", ""), ("ism", ""), ("ate", ""), ("iti", ""),
    ("ous", ""), ("ive", ""), ("ize", ""),
])


def porter_stem(word: str) -> str:
    """Stem of a lower-case word by the original Porter (1980) algorithm."""
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        removed = False
        for suffix in ("ed", "ing"):
            if w.endswith(suffix) and _has_vowel(w[: -len(suffix)]):
                w = w[: -len(suffix)]
                removed = True
                break
        if removed:
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_consonant(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _apply(w, _STEP2, lambda s: _measure(s) > 0)
    w = _apply(w, _STEP3, lambda s: _measure(s) > 0)
    # Step 4: 'ion' also needs the stem to end in s or t.
    for suffix, _ in _STEP4:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            ok = _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t")))
            if ok:
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def _stem_batch(words_: pd.Series) -> pd.Series:
    return words_.map(lambda w: None if w is None else porter_stem(w))


def stem(word: Column) -> Column:
    """Porter stem of a word column, as an Arrow-batched UDF (apply it to distinct words)."""
    return F.pandas_udf(_stem_batch, "string")(word)


# Workers may not have this package installed; its functions travel with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
