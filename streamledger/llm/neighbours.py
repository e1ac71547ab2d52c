"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a bounded sample turns each vector into one bit per dimension, so
that near vectors differ in few bits.  Codes are cut into substrings of 8 bits, each with
an index from its value to the rows.  If two codes differ in at most R bits, then at least
one of the substrings differs in no more than its part of R: probing the values that near
in every index retrieves each code within the radius.  These are ranked by the inner
product of the original vectors, in double precision.

The radius is measured, not guessed: exact neighbours of a few sample vectors among all
rows show how many bits true neighbours differ in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.common import stored

PIECE = 8
VALUES = np.arange(1 << PIECE, dtype=np.uint8)
ROWS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 12
QUERIES_PER_STEP = 256


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation after which signs lose least (iterative quantisation)."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2] if len(sample) > 1 else np.eye(sample.shape[1])
    if len(axes) < sample.shape[1]:
        axes = np.eye(sample.shape[1])
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(axes), len(axes))))[0]
    projected = centred @ axes.T
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    return mean, axes.T @ turn


def codes_of(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of bytes per vector, eight dimensions to a byte."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


def probe(codes: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Whether each of the codes lies within ``radius`` bits of each wanted code."""
    found = np.zeros((len(wanted), len(codes)), bool)
    pieces = codes.shape[1]
    each, more = divmod(radius, pieces)
    for piece in range(pieces):
        # If no piece differed in at most its part, the whole would differ in over radius bits.
        reach = each if piece <= more else each - 1
        order = np.argsort(codes[:, piece], kind="stable")
        begins = np.searchsorted(codes[order, piece], np.arange(257))
        for value in np.unique(wanted[:, piece]):
            near = np.flatnonzero(np.bitwise_count(VALUES ^ value) <= reach)
            rows = np.concatenate([order[begins[v]:begins[v + 1]] for v in near] or [order[:0]])
            asked = np.flatnonzero(wanted[:, piece] == value)
            if len(rows):
                apart = np.zeros((len(asked), len(rows)), np.uint8)
                for other in range(pieces):
                    apart += np.bitwise_count(wanted[asked, other, None] ^ codes[None, rows, other])
                found[asked[:, None], rows[None, :]] |= apart <= radius
    return found


def nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows by inner product, ties to the smaller id, the query's own row left out."""
    score = (vectors * query).sum(axis=1)
    best = np.lexsort((ids, -score))
    best = best[ids[best] != query_id][:k]
    return pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]})


RESULT = "query_id long, vec_id long, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def usable(table: DataFrame, vector: str) -> DataFrame:
    """vec_id and vector of the rows that take part, with the dimension most rows have."""
    v = F.col(vector)
    sound = (F.col("vec_id").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
             & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = table.where(F.coalesce(sound, F.lit(False))).select("vec_id", v.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def fit_radius(rows: DataFrame, mean: np.ndarray, rotation: np.ndarray, probes: pd.DataFrame, k: int,
               recall: float) -> int:
    """The bits within which the given share of the probes' exact neighbours lies."""
    wanted, asked = _matrix(probes["vector"]), probes["vec_id"].to_numpy()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            own, codes = codes_of(wanted, mean, rotation), codes_of(vectors, mean, rotation)
            for i, query in enumerate(wanted):
                best = nearest(np.arange(len(ids)), vectors, -1, query, k + 1)
                at = best["vec_id"].to_numpy()
                best["bits"] = np.bitwise_count(codes[at] ^ own[i]).sum(axis=1).astype(np.int32)
                best["query_id"], best["vec_id"] = asked[i], ids[at]
                yield best[best["vec_id"] != best["query_id"]]

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = (rows.mapInPandas(exact, f"{RESULT}, bits int").withColumn("place", place)
             .where(F.col("place") <= k).agg(F.percentile("bits", F.lit(recall))).first()[0])
    return int(np.ceil(found)) if found is not None else len(rotation)


def search(table: DataFrame, is_query: str, k: int = 20, vector: str = "embedding", recall: float = 0.97,
           sample_rows: int = 8_000, probe_rows: int = 64) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank (from 1), vec_id, score.

    Rows without an id and vectors that are null, zero, of an unusual length, or that hold a
    null or non-finite number take no part.  The rotation is learned from about
    ``sample_rows`` rows and the radius from about ``probe_rows``; every row is indexed.
    Where a block of rows has fewer than k codes within the radius, its radius is widened.
    Of repeated rows with one id, one takes part.
    """
    rows = stored(usable(table, vector).groupBy("vec_id").agg(F.min("vector").alias("vector")), "neighbours")
    n = rows.count()
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw <= sample_rows / max(1, n)).toPandas()
    if not len(sample):
        sample = rows.limit(1).toPandas()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    mean, rotation = learn_rotation(_matrix(sample["vector"]))
    radius = fit_radius(rows, mean, rotation, sample.sort_values("vec_id").iloc[::max(1, len(sample) // probe_rows)],
                        k, recall)

    asked = rows.where(is_query)
    blocks, query_blocks = -(-n // ROWS_PER_BLOCK), max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    def search_block(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(block):
            ids, vectors = block["vec_id"].to_numpy(), _matrix(block["vector"])
            codes, enough = codes_of(vectors, mean, rotation), min(k + 1, len(block))
            for start in range(0, len(queries), QUERIES_PER_STEP):
                step = queries.iloc[start:start + QUERIES_PER_STEP]
                wanted, own_ids = _matrix(step["vector"]), step["vec_id"].to_numpy()
                own = codes_of(wanted, mean, rotation)
                near, reach = probe(codes, own, radius), radius
                while (few := np.flatnonzero(near.sum(axis=1) < enough)).size:
                    reach += PIECE
                    near[few] = probe(codes, own[few], reach)
                for i, row in enumerate(near):
                    at = np.flatnonzero(row)
                    found.append(nearest(ids[at], vectors[at], own_ids[i], wanted[i], k))
        return pd.concat(found[1:] or found, ignore_index=True)

    cell = ["query_block", "row_block"]
    hits = (dealt(asked, *cell[:1], query_blocks, cell[1], blocks).groupBy(*cell)
            .cogroup(dealt(rows, cell[1], blocks, cell[0], query_blocks).groupBy(*cell))
            .applyInPandas(search_block, RESULT))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
