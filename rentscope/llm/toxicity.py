"""Toxic spans and document scores from a conditional random field.

Labels say which documents are toxic, not which words. So words and word
beginnings are counted over labelled documents first, and those that stand in
toxic ones far more often than chance allows mark the toxic words there. A
linear-chain conditional random field is fitted on these labelled words.

Forward-backward gives every word its probability of being toxic. A document's
score comes from their sum, the highest of them and the document's length, as a
logistic regression on the labelled documents weighs them: one doubtful word in
a long text means less than several in a short one. Words without a known
beginning are background; only the words around a known one are run through
the model.

Words end at blanks, slashes, hyphens and dashes.
Chinese, Japanese, Thai and some other scripts have no blanks between words.
There, the few characters from each character on take the place of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import crf

#: Labelled documents that a model is fitted on, at most; those of the smallest hash of doc_id are taken.
TRAINING_DOCUMENTS = 20_000
#: Labelled windows for the fit, at most.
WINDOWS = 4_000
_BEGINNINGS = range(4, 8)
_AROUND = 3
_REMEMBERED = 200_000
#: Characters of scripts without blanks: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
_FIRST_UNSPACED = "\u0e00"
#: Characters taken together in such scripts.
_GROUP = 4
#: Characters besides blanks that end a word; the hyphen is last, where it makes no range in a pattern.
_JOINTS = "/\u2013\u2014-"
#: Words of a labelled stretch that are fitted together; longer stretches make several.
_STRETCH = 64
_LONG_WORD = 64
_TRIM = " .,;:!?\"'()[]<>{}|*#%$-_"


def places_of(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each word; in scripts without blanks, of overlapping groups of characters."""
    for stretch in re.finditer(rf"[^\s{_JOINTS}]+", text):
        at = stretch.start()
        for run in _UNSPACED.finditer(text, at, stretch.end()):
            if at < run.start():
                yield at, run.start()
            at = run.end()
            yield from ((i, min(i + _GROUP, at)) for i in range(run.start(), max(run.start() + 1, at - 1)))
        if at < stretch.end():
            yield at, stretch.end()


def words_of(text: str) -> list[str]:
    """The words at ``places_of`` a text."""
    if text.isascii() or not _UNSPACED.search(text):
        for joint in _JOINTS:
            text = text.replace(joint, " ")
        return text.split()
    return [text[start:end] for start, end in places_of(text)]


def cues_of(word: str) -> list[str]:
    """The word in lower case without punctuation at its ends (a very long one: its digest), and its beginnings."""
    if word[:1] >= _FIRST_UNSPACED and _UNSPACED.match(word):
        return [word[:k] for k in range(2, len(word) + 1)]
    word = word.strip(_TRIM).lower()
    if len(word) < 3:
        return []
    whole = f"={word}" if len(word) <= _LONG_WORD else f"={word[:3]}{sha256(word.encode()).hexdigest()}"
    return [whole, *(word[:k] for k in _BEGINNINGS if len(word) > k)]


class Known(dict):
    """Word -> its cues that a model knows; remembers the answers for as many words as fit."""

    def __init__(self, cues: set[str]):
        self.cues = cues
        self.heads = {c.removeprefix("=")[:3] for c in cues}

    def __missing__(self, word: str) -> list[str] | tuple:
        if len(self) >= _REMEMBERED:
            self.clear()
        # Few words begin like a cue, so most are settled by their first letters.
        begins = word[:1] >= _FIRST_UNSPACED or word.strip(_TRIM)[:3].lower()[:3] in self.heads
        found = [c for c in cues_of(word) if c in self.cues] if begins else ()
        if len(word) <= _LONG_WORD:
            self[word] = found
        return found


class Window(NamedTuple):
    """Cues of the words in a stretch, and the first word's number."""

    first: int
    steps: list[list[str]]


def windows(words: list[str], known: Known) -> list[Window]:
    """Stretches around the words with known cues."""
    parts: list[list[int]] = []
    for i in (i for i, found in enumerate(map(known.__getitem__, words)) if found):
        first, last = max(0, i - _AROUND), min(len(words), i + _AROUND + 1)
        if parts and first <= parts[-1][1]:
            parts[-1][1] = last
        else:
            parts.append([first, last])
    return [Window(first, [["any", *known[w]] for w in words[first:last]]) for first, last in parts]


def telling_cues(examples: DataFrame) -> list[str]:
    """Words and beginnings that mark toxic documents, from rows ``text, toxic``.

    Occurrences after different words are counted, so that copies of one
    document count once. A cue is kept if its share of toxic occurrences is so
    far above that of all words that chance would not bring up one such cue in
    the whole vocabulary.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text or "")
                cues = {(c, crc32(before.encode()) >> 1) for before, word in zip(["", *words], words) for c in cues_of(word)}
                if cues:
                    frame = pd.DataFrame(list(cues), columns=["cue", "before"])
                    yield frame.assign(toxic=int(toxic))

    seen = examples.mapInPandas(contexts, "cue string, before int, toxic int")
    counts = seen.groupBy("cue", "before").agg(F.avg("toxic").alias("toxic")).groupBy("cue").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).checkpoint()
    total, toxic, cues = counts.agg(F.sum("n"), F.sum("t"), F.count(F.lit(1))).first()
    if not toxic or toxic == total:
        return []
    share = toxic / total
    t, n = F.col("t").cast("double"), F.col("n").cast("double")
    clean = n - t
    gain = t * F.log(t / n / share) + F.when(clean > 0, clean * F.log(clean / n / (1 - share))).otherwise(0.0)
    strong = counts.filter(t / n > (1 + share) / 2).withColumn("gain", gain).filter(F.col("gain") > log(cues) + 2)
    # The examples are bounded, and so are their words.
    return [r[0] for r in strong.orderBy(F.desc("gain"), "cue").select("cue").collect()]


class Tagger(NamedTuple):
    """A chain that tags words, and the weights that turn its tags into a document's score."""

    chain: crf.Chain
    weights: np.ndarray


class Evidence(NamedTuple):
    """What the tags of a text amount to, and its toxic words: number and probability."""

    total: float
    highest: float
    n_words: int
    toxic: dict[int, float]

    def measures(self) -> list[float]:
        return [1.0, np.log(self.total + 0.01), self.highest, np.log(self.n_words + 1.0)]


def gather(texts: list[str], chain: crf.Chain) -> list[Evidence]:
    """Tag the words of each text."""
    known = Known({c for c in chain.features if c != "any"})
    owners, found, sizes = [], [], []
    for n, text in enumerate(texts):
        words = words_of(text)
        here = windows(words, known)
        owners += [n] * len(here)
        found += here
        sizes.append(len(words))
    total, highest = np.zeros(len(texts)), np.zeros(len(texts))
    toxic: list[dict[int, float]] = [{} for _ in texts]
    order = sorted(range(len(found)), key=lambda i: len(found[i].steps))
    for at in range(0, len(order), 1024):
        batch = order[at : at + 1024]
        for i, chances in zip(batch, crf.marginals(chain, [found[i].steps for i in batch])):
            chance = chances[:, 1]
            total[owners[i]] += chance.sum()
            highest[owners[i]] = max(highest[owners[i]], chance.max())
            toxic[owners[i]].update({found[i].first + int(k): float(chance[k]) for k in np.flatnonzero(chance > 0.5)})
    return list(map(Evidence, total, highest, sizes, toxic))


def _logistic(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (truth - chance) - 0.1 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def fit(examples: DataFrame, window_limit: int = WINDOWS) -> Tagger:
    """Fit a tagger on a bounded number of rows ``text, toxic`` (0 or 1). Without toxic words to learn, all scores are 0."""
    # Three passes read these rows, which were picked from a far larger table.
    examples = examples.select("text", "toxic").checkpoint()
    found = telling_cues(examples)
    if not found:
        return Tagger(crf.fit([], [], ["clean", "toxic"]), np.array([-np.inf, 0.0, 0.0, 0.0]))

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Known(set(found))
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                parts = (w.steps[i : i + _STRETCH] for w in windows(words_of(text or ""), known) for i in range(0, len(w.steps), _STRETCH))
                steps = {"\n".join("\t".join(s) for s in part) for part in parts}
                if steps:
                    yield pd.DataFrame({"steps": sorted(steps), "toxic": int(toxic)})

    rows = examples.mapInPandas(labelled, "steps string, toxic int").distinct()
    rows = rows.orderBy(F.xxhash64("steps"), "toxic").limit(window_limit).collect()
    sequences = [[s.split("\t") for s in r.steps.split("\n")] for r in rows]
    tags = [["toxic" if r.toxic and len(s) > 1 else "clean" for s in steps] for r, steps in zip(rows, sequences)]
    chain = crf.fit(sequences, tags, ["clean", "toxic"])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"measures": [e.measures() for e in gather([t or "" for t in batch["text"]], chain)], "toxic": batch["toxic"]})

    seen = examples.mapInPandas(measured, "measures array<double>, toxic int").toPandas()
    return Tagger(chain, _logistic(np.stack(seen["measures"]), seen["toxic"].to_numpy(float)))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, toxic`` of at most ``limit`` labelled documents. Rows without label or text don't count."""
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # The limit bounds what is sent to every task: an id and a label of each chosen document.
    return docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def tag(text: Column, tagger: Tagger) -> Column:
    """``score`` of a text and its toxic ``spans``: start, end (characters) and probability of each word over one half."""
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
    kind = pa.struct([("score", pa.float64()), ("spans", spans)])

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int,probability:double>>>")
    def tagged(column: pa.Array) -> pa.Array:
        texts = [t.as_py() or "" for t in column]
        rows = []
        for text, found in zip(texts, gather(texts, tagger.chain)):
            places = enumerate(places_of(text)) if found.toxic else ()
            score = 1 / (1 + np.exp(-np.dot(tagger.weights, found.measures())))
            rows.append({"score": float(score), "spans": [{"start": start, "end": end, "probability": found.toxic[k]} for k, (start, end) in places if k in found.toxic]})
        return pa.array(rows, kind)

    return tagged(text)


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs``; missing and empty texts score as texts without toxic words."""
    return docs.select("doc_id", tag(F.col("text"), tagger).alias("tagged")).select("doc_id", "tagged.score", "tagged.spans")
