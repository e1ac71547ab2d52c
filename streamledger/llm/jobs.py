"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes ``(spark, data_dir)``, reads ``{data_dir}/{table}.parquet`` and returns
a DataFrame with one row per result.  Tokenizer files are looked up in the folder named by
the environment variable TOKENIZER_DIR unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm import (
    bpe,
    divergence,
    imatch,
    lattice,
    licences,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    toxicity,
    vector_codes,
)
from streamledger.llm.common import in_fold, whole_text
from streamledger.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
SHARDS = 40


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id").alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold("doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """I-Match fingerprints of documents, with the lexicon taken from the same documents."""
    return imatch.fingerprints(docs, imatch.band_lexicon(docs))


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document; shards hold nearly the same number of bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(whole_text()) + 16).alias("bytes"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"), F.xxhash64(whole_text()).alias("text_hash"))
    packed = sharding.pack_by_size(docs, SHARDS, F.col("bytes"), same=F.col("text_hash"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, vocabulary_path(WORD_VOCABULARY, vocabulary_dir))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                        .alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it names."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read, how often and in which block, for a flatter mix of sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", mixing.estimated_tokens().alias("tokens"))
    return mixing.mix_sources(sized, tokens=F.col("tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms by which each stands out."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors that have a label in common and nearly one direction."""
    return lattice.near_vectors(read_table(spark, data_dir, "embeddings"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, each label's total error, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", vector_codes.hex_code().alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))
