"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features of a text, each counted once: its words, their first five letters (so that
inflected forms share evidence), neighbouring word pairs, and pairs that skip a word.
FTRL-proximal keeps a learning rate per coordinate, and its L1 term leaves most weights
at exactly zero; the few others are what scoring tasks receive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import Memo, fit_in_shards, labelled_sample, whole_text

BITS = 20
WORD = re.compile(r"\w+")
_codes = Memo(lambda w: crc32(w.encode("utf-8", "replace")) << 32
              | crc32(w[:5].encode("utf-8", "replace"), 7))


def features(text: str) -> np.ndarray:
    """Hashed features of a text, repeats included; none for a text without words."""
    words = WORD.findall(text.lower())
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    word, stem = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    spread, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - BITS)
    pairs = [word * spread, (stem + np.uint64(1 << 33)) * spread]
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        pairs.append((word[:-gap] * np.uint64(salt) + word[gap:]) * spread)
    return (np.concatenate(pairs) >> shift).astype(np.int64)


def train_ftrl(texts: list[str], labels: np.ndarray, epochs: int = 4, rate: float = 3.0,
               smooth: float = 1.0, l1: float = 3.0, l2: float = 0.01) -> np.ndarray:
    """Weights of one shard, the last one being the intercept (which has no penalty)."""
    rows = [np.append(np.unique(features(t)), 1 << BITS).astype(np.int32) for t in texts]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        l1_here = np.full(z[i].shape, l1)
        l1_here[-1] = 0.0
        return np.where(np.abs(z[i]) <= l1_here, 0.0,
                        (np.sign(z[i]) * l1_here - z[i]) / ((smooth + np.sqrt(n[i])) / rate + l2))

    for _ in range(epochs):
        for i, y in zip(rows, labels, strict=True):
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            step = (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / rate
            z[i] += error - step * w
            n[i] += error * error
    return weights(slice(None))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights that are not zero, by feature; scoring sends only these to the tasks."""

    at: np.ndarray
    weight: np.ndarray
    intercept: float

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << BITS, np.float32)
        table[self.at] = self.weight
        for batch in texts:
            out = np.empty(len(batch))
            for row, text in enumerate(batch):
                hit = features(text)
                hit = np.unique(hit[table[hit] != 0])
                out[row] = self.intercept + table[hit].sum(dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))
        # The Python process goes on to other tasks, which need the memory.
        _codes.clear()


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_rows: int = 16_000) -> ToxicityModel:
    """Learn from at most about ``max_rows`` labelled documents outside the held-out fold.

    Without any labelled document the model calls every text clean (score near 0).
    """
    fitted = fit_in_shards(labelled_sample(docs, labels, label, max_rows), train_ftrl)
    if fitted is None:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -30.0)
    at = np.flatnonzero(fitted[:-1])
    return ToxicityModel(at, fitted[at], float(fitted[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Reads nothing but the whole text.  A null, empty or wordless text gets the
    model's base rate.  Every row is kept, repeated ones too.
    """
    score = F.pandas_udf(model.scores, "double")
    return (docs.withColumn("score", score(whole_text()))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
