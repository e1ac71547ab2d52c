"""Text quality from a factorisation machine over words, structure and length.

A text becomes a sparse vector: its hashed words, each scaled so that long texts do not
outweigh short ones, and one feature per structure statistic, naming the statistic and
its size class.  The machine adds a weight per feature and the inner products of all
feature pairs' factors, in linear time by

    sum over pairs <v_i, v_j> x_i x_j = 1/2 * sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import Memo, fit_in_shards, labelled_sample, whole_text

BITS = 16
RANK = 8
CLASSES = 24
WORD = re.compile(r"\w+")
MARKED = re.compile(r"\w[^\w\s]{2,}$")
LONE, MARKS, SHOUTED, NUMBER = (1 << (60 + bit) for bit in range(4))


def describe(chunk: str) -> int:
    """A chunk between blanks as one number: kind flags, its own hash, its word's hash."""
    word = WORD.search(chunk)
    code = crc32(chunk.encode("utf-8", "replace")) << BITS
    if word is None:
        return code | LONE
    code |= crc32(word[0].lower().encode("utf-8", "replace")) >> (32 - BITS)
    return (code | MARKS * bool(MARKED.search(chunk)) | SHOUTED * chunk.isupper()
            | NUMBER * word[0].isdigit())


_codes = Memo(describe)


def structure(text: str, codes: np.ndarray) -> list[float]:
    """Counts, shares and lengths that tell prose from debris, on scales of up to CLASSES."""
    n = max(1, len(codes))
    counts = [int((codes[1:] == codes[:-1]).sum())]
    counts += [np.count_nonzero(codes & np.uint64(kind)) for kind in (LONE, MARKS, SHOUTED, NUMBER)]
    return [*(math.log2(1 + c) for c in counts), *(16 * c / n for c in counts),
            len(text) / n, math.log2(1 + len(text)), math.log2(1 + text.count("\n"))]


STATISTICS = len(structure("", np.zeros(0, np.uint64)))
SIZE = (1 << BITS) + STATISTICS * CLASSES


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; the structure features are always there."""
    chunks = text.split()
    codes = np.fromiter(map(_codes.__getitem__, chunks), np.uint64, len(chunks))
    found = np.unique(codes & np.uint64((1 << BITS) - 1)).astype(np.int64)
    classes = np.minimum(np.array(structure(text, codes)), CLASSES - 1).astype(np.int64)
    at = np.concatenate([found, (1 << BITS) + np.arange(STATISTICS) * CLASSES + classes])
    value = np.ones(len(at), np.float32)
    value[:len(found)] = 1 / math.sqrt(max(1, len(found)))
    return at, value


def raw_score(at: np.ndarray, value: np.ndarray, weight: np.ndarray, factor: np.ndarray,
              intercept: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The machine's sum before the logistic curve, with the terms its gradient needs."""
    part = factor[at] * value[:, None]
    total = part.sum(axis=0)
    pairs = 0.5 * float((total * total).sum() - (part * part).sum())
    return intercept + float(weight[at] @ value) + pairs, part, total


def train_machine(texts: list[str], labels: np.ndarray, epochs: int = 4, rate: float = 0.05,
                  decay: float = 1e-4) -> np.ndarray:
    """One shard's parameters by AdaGrad: weights, factors, intercept, in one vector.

    All shards start from the same factors, so that their average keeps its meaning.
    """
    rng = np.random.default_rng(1)
    weight, factor = np.zeros(SIZE, np.float32), rng.normal(0, 0.02, (SIZE, RANK)).astype(np.float32)
    weight_sq, factor_sq = np.full(SIZE, 1e-2, np.float32), np.full((SIZE, RANK), 1e-2, np.float32)
    rows = [features(t) for t in texts]
    intercept = 0.0
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            at, value = rows[row]
            raw, part, total = raw_score(at, value, weight, factor, intercept)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[row]
            slope = error * value + decay * weight[at]
            weight_sq[at] += slope * slope
            weight[at] -= rate * slope / np.sqrt(weight_sq[at])
            slope = error * value[:, None] * (total - part) + decay * factor[at]
            factor_sq[at] += slope * slope
            factor[at] -= rate * slope / np.sqrt(factor_sq[at])
            intercept -= 0.1 * rate * error
    return np.concatenate([weight, factor.ravel(), [intercept]])


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine; its size depends on BITS and RANK alone."""

    fitted: np.ndarray

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight, factor = self.fitted[:SIZE], self.fitted[SIZE:-1].reshape(SIZE, RANK)
        for batch in texts:
            raw = np.array([raw_score(*features(t), weight, factor, float(self.fitted[-1]))[0]
                            for t in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
        # The Python process goes on to other tasks, which need the memory.
        _codes.clear()


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                max_rows: int = 8_000) -> QualityModel:
    """Learn from at most about ``max_rows`` labelled documents outside the held-out fold.

    Without any labelled document the model calls every text good (score near 1).
    """
    fitted = fit_in_shards(labelled_sample(docs, labels, label, max_rows), train_machine)
    if fitted is None:
        fitted = np.zeros(SIZE * (1 + RANK) + 1, np.float32)
        fitted[-1] = 30.0
    return QualityModel(fitted)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``threshold`` on).

    Reads nothing but the whole text.  A null text counts as an empty one, which is
    scored by its length and structure.  Every row is kept, repeated ones too.
    """
    score = F.pandas_udf(model.scores, "double")
    return (docs.withColumn("score", score(whole_text()))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
