"""From raw documents to token ids: the corpus operators in a row.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before
it kept, and returns documents; the last one adds their token ids.  ``run`` writes every
stage's result to the shared work folder and reads it again, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm import bpe, mixing, quality, simhash, toxicity
from streamledger.llm.common import stored
from streamledger.llm.jobs import WORD_VOCABULARY, vocabulary_path
from streamledger.sources.tables import read_table


def _as_rows(docs: DataFrame) -> DataFrame:
    """The documents with what an operator reads beside them, so that no result column clashes."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(_as_rows(docs), model).where("predicted = 1").select("row.*")


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_as_rows(docs), model).where("predicted = 0").select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, for a flatter mix; none is dropped."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document's whole text."""
    # A column of the documents that is named like the decoded text must not give way to it.
    coded = bpe.encode_and_decode(docs.withColumnRenamed("decoded", "_decoded"), vocabulary_path(WORD_VOCABULARY))
    return coded.drop("decoded").withColumnRenamed("_decoded", "decoded")


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_first_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
