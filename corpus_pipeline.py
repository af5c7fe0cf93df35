"""From raw documents to a tokenised training mix, in five stages.

Every stage takes ``(spark, docs, folder)``, works on all documents that the one
before has kept, and returns the documents that it keeps; the last returns their
tokens. ``run`` writes each stage's result under the shared checkpoint folder and
reads it for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import bpe, line_dedup, mixing, simhash, toxicity
from rentscope.llm.queries import TOXIC_FROM
from rentscope.session import materialize
from rentscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit of toxicity, by a tagger fitted on the labelled ones among them."""
    tagger = toxicity.fit(toxicity.training_rows(docs, read_table(spark, folder, "labels")))
    return docs.filter(toxicity.tag(F.col("text"), tagger)["score"] < TOXIC_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the blocks of lines that earlier ones have; ``n_chars`` follows the text."""
    removed = "_".join(["removed", *docs.columns])  # No column has this name.
    cleaned = line_dedup.remove_shared_lines(docs, report=removed)
    changed = F.size(removed) > 0
    columns = [F.when(changed, F.length("text")).otherwise(F.col(c)).alias(c) if c == "n_chars" else c for c in docs.columns]
    return cleaned.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes of three-word shingles are at most 3 bits apart."""
    return simhash.one_per_group(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a mix to target weights; one that the mix takes again comes again."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and whether they decode to its text."""
    ranks = bpe.vocabulary()
    tokens = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.length("content").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
