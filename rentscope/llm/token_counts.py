"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections by themselves would count tokens that the whole document
doesn't have. Here the document is encoded once, every token gets the stretch
of text that it stands for, and the stretches are joined to the sections by
their position. A token that lies across sections belongs to the one that
holds its middle; if the middle is the border itself, to the earlier one. So
the counts of all sections add up to the document's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.llm.bpe import encode_batch, encoding

#: A section ends with a line that has text, together with the line ends that follow.
SECTION = r"[^\n]*\n+|[^\n]+"
_SCHEMA = "doc_id long, section int, start long, end long, n_tokens long"


@lru_cache(maxsize=4)
def token_sizes(ranks: bytes) -> np.ndarray:
    """Bytes of each token, by id."""
    encoder = encoding(ranks)
    sizes = np.zeros(encoder.max_token_value + 1, np.int64)
    for token in encoder.token_byte_values():
        sizes[encoder.encode_single_token(token)] = len(token)
    return sizes


def attribute(ids: np.ndarray, sizes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section.

    ``sizes`` has the bytes of every token id; ``borders`` the bytes at which sections start, the first 0.
    """
    lengths = sizes[ids]
    twice_middle = 2 * np.cumsum(lengths) - lengths
    section = np.maximum(np.searchsorted(2 * borders, twice_middle, side="left") - 1, 0)
    return np.bincount(section, minlength=len(borders))


def count_section_tokens(docs: DataFrame, ranks: bytes, section: str = SECTION) -> DataFrame:
    """``doc_id, section, start, end, n_tokens``, one row per section of every document.

    Sections are the matches of ``section``, which must cover the text; they are
    numbered from 0, and start and end count characters. A missing or empty
    text is one empty section without tokens. Repeated rows are counted each.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = token_sizes(ranks)
        pattern = re.compile(section)
        for batch in batches:
            numbers, starts, ends, counts, lengths = [], [], [], [], []
            for text, ids in zip(batch.column("text"), encode_batch(batch.column("text"), ranks)):
                text = text.as_py() or ""
                spans = [m.span() for m in pattern.finditer(text) if m.end() > m.start()] or [(0, 0)]
                size = [0, *(len(text[a:b].encode("utf-8", "surrogatepass")) for a, b in spans[:-1])]
                counts.append(attribute(ids, sizes, np.cumsum(size)))
                starts += [a for a, _ in spans]
                ends += [b for _, b in spans]
                numbers += range(len(spans))
                lengths.append(len(spans))
            owner = batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), lengths)))
            yield pa.RecordBatch.from_arrays(
                [owner, pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(np.concatenate([*counts, np.empty(0, np.int64)]).astype(np.int64))],
                ["doc_id", "section", "start", "end", "n_tokens"],
            )

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(counted, _SCHEMA)
