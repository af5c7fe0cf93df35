"""The operators applied to whole tables of a data folder.

Each query is a function ``(spark, folder) -> DataFrame`` over
``<folder>/documents.parquet`` or ``<folder>/embeddings.parquet``, with the
parameters that production runs use. Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import bpe, exact_copies, line_dedup, mixing, neighbour_index, pii, repeats, simhash, token_counts, toxicity
from rentscope.sources.tables import read_table

TOXIC_FROM = 0.7


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of three-word shingles (16 hex digits) and near-duplicate group of every document, at most 3 bits apart."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    ranks = bpe.vocabulary()
    both = bpe.decode_documents(bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"), bpe.vocabulary())


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans with the tagger's."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    by_start = lambda spans: F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    every = F.concat(*[by_start(F.concat(of_kind("found", k), of_kind("added", k))) for k in pii.KINDS])
    return found.select(
        "doc_id",
        *[F.size(of_kind("found", k)).cast("bigint").alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(_written(F.col("found")), 256).alias("base_sha256"),
        _written(F.when(F.size("added") == 0, F.col("found")).otherwise(every)).alias("spans"),
    )


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that earlier documents have, and how many lines went."""
    cleaned = line_dedup.remove_shared_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines")


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that no earlier document has within 50 equal ones: counts and a digest of what stays."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a tagger that never saw the labels of a held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").filter(~held_out)
    tagger = toxicity.fit(toxicity.training_rows(docs, labels))
    scored = toxicity.score_documents(docs, tagger)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector id."""
    return neighbour_index.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of every document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group whose texts are identical but for the case of A-Z, with a digest of the text."""
    digest = F.sha2(exact_copies.lower_ascii("text"), 256)
    return exact_copies.duplicate_groups(read_table(spark, folder, "documents"), carry=digest).withColumnRenamed("carried", "text_sha256")
