"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.workspace import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    written rows instead of computing them again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def of_common_length(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose array has the length that most rows have; of equally common ones the shorter."""
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (common.n if common else 0))


def in_fold(key: str, folds: int = 5) -> Column:
    """True for the rows held out from learning: CRC-32 of the key's text divides by ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    rows_per_shard: int = 8_000, folds: int = 5) -> DataFrame:
    """About ``max_rows`` labelled documents outside the held-out fold: label, text, draw, shard.

    The draw is by a hash of the id, so it is the same at every run.  Only ids of the
    drawn labels are broadcast; their number is bounded by ``max_rows``.  Labels that
    are null are left out, and of contradicting labels of one id the smaller counts.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~in_fold("doc_id", folds))
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    rows = known.count()
    share = min(1.0, max_rows / max(1, rows))
    shards = max(1, -(-min(rows, max_rows) // rows_per_shard))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = (known.withColumn("draw", draw).where(F.col("draw") <= int(share * (1 << 30)))
             .withColumn("shard", F.col("draw") % shards))
    return (docs.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(drawn), "doc_id").drop("doc_id"))


def fit_in_shards(sample: DataFrame,
                  train: Callable[[list[str], np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Train on each shard of a labelled sample at once and average the parameters.

    ``train`` gets a shard's texts and labels and returns one float32 vector.  Each
    shard is weighted by its rows.  None when the sample is empty.
    """
    def one(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["draw", "text"])
        fitted = train(part["text"].tolist(), part["label"].to_numpy())
        return pd.DataFrame({"n": [len(part)], "fitted": [fitted.astype(np.float32).tobytes()]})

    parts = sample.groupBy("shard").applyInPandas(one, "n long, fitted binary").collect()
    if not parts:
        return None
    total = sum(p.n for p in parts)
    return sum(np.frombuffer(p.fitted, np.float32) * np.float32(p.n / total) for p in parts)


class Memo(dict):
    """A dictionary that works out missing entries and starts afresh when it is full."""

    def __init__(self, work: Callable, most: int = 1 << 18):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work(key)
        return value
