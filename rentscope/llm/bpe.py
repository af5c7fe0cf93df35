"""Byte-level BPE encoding and decoding of whole documents.

A vocabulary is a rank file, one ``<base64 of the token's bytes> <rank>`` a
line, and a split pattern: each match of the pattern is encoded by itself.

A long document is cut into overlapping chunks that are spread over the
cluster. Each task finds where the pattern's matches start in its chunk. The
first chunk's starts are right; the next chunk's are right from the first start
that it shares with its predecessor in their overlap. The document is cut
there, and the pieces are encoded in parallel. If two chunks share no start,
say in a word longer than the overlap, the document is encoded whole.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files of the GPT-2 family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: Characters at a chunk's end where a match may be cut short.
_MARGIN = 16


def vocabulary(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's content: ``path``, or ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file; a Python worker builds it once."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_batch(texts: pa.Array, ranks: bytes) -> list[np.ndarray]:
    """Token ids of each text; a missing text has none."""
    encoder = encoding(ranks)
    return [np.asarray(encoder.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column, each text encoded in one go."""

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        return id_lists(encode_batch(texts, ranks))

    return tokens(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, one after the other."""

    @F.arrow_udf("binary")
    def content(lists: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([encoder.decode_bytes(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return content(ids)


def safe_starts(chunk: str) -> list[int]:
    """Where a match starts after a character that is no white space: there a text can be cut."""
    last = len(chunk) - _MARGIN
    return [m.start() for m in regex.finditer(PATTERN, chunk) if 0 < m.start() < last and not chunk[m.start() - 1].isspace()]


def _pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, part, piece`` of long documents ``row, text``: pieces that can be encoded by themselves."""
    numbers = F.sequence(F.lit(0), F.expr(f"(length(text) - 1) div {chunk}").cast("int"))
    chunks = docs.select("row", "text", F.explode(numbers).alias("part")).select(
        "row", "part", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + overlap)).alias("content")
    )

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def starts(contents: pa.Array) -> pa.Array:
        found = [safe_starts(c.as_py()) for c in contents]
        kind = pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))])
        return pa.array([{"head": [s for s in x if s < overlap], "tail": [s - chunk for s in x if s >= chunk]} for x in found], kind)

    of_row = Window.partitionBy("row").orderBy("part")
    whole_row = Window.partitionBy("row")
    stitched = (
        chunks.repartition("row", "part")
        .withColumn("starts", starts("content"))
        # Relative to the next chunk's start, in which the cut lies.
        .withColumn("cut", F.array_min(F.array_intersect("starts.tail", F.lead("starts.head").over(of_row))))
        .withColumn("from", F.coalesce(F.lag("cut").over(of_row), F.lit(0)))
        .withColumn("last", F.lead("part").over(of_row).isNull())
        .withColumn("in_step", F.min(F.col("cut").isNotNull() | F.col("last")).over(whole_row))
    )
    length = F.when(F.col("last"), F.length("content")).otherwise(F.col("cut") + chunk) - F.col("from")
    cut = stitched.filter("in_step").select("row", "part", F.substring("content", F.col("from") + 1, length).alias("piece"))
    core = F.struct("part", F.substring("content", F.lit(1), F.lit(chunk)).alias("core"))
    whole = stitched.filter("not in_step").groupBy("row").agg(F.array_sort(F.collect_list(core)).alias("cores"))
    return cut.union(whole.select("row", F.lit(0).alias("part"), F.array_join("cores.core", "").alias("piece")))


def encode_documents(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``, as one encoder would give for the whole text.

    Missing and empty texts have no tokens. Repeated rows stay apart. Strings
    of special tokens are ordinary text.
    """
    texts = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = texts.filter(~long).select("doc_id", encoded(F.col("text"), ranks).alias("token_ids"))
    rows = texts.filter(long).withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("no")))
    parts = _pieces(rows, chunk_chars, overlap_chars).select("row", F.struct("part", encoded(F.col("piece"), ranks).alias("ids")).alias("ids"))
    joined = parts.groupBy("row").agg(F.array_sort(F.collect_list("ids")).alias("parts"))
    return short.union(joined.select("row.doc_id", F.flatten("parts.ids").alias("token_ids")))


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``content``: the bytes of ``token_ids``, in order."""
    return tokens.withColumn("content", decoded(F.col("token_ids"), ranks))
