"""Vector code compression: a vector becomes one small code per part (product quantisation).

Components are scaled to whole numbers, so codes, codebooks and errors are exact and the
same on every run.  Each round assigns every part to the nearest entry of its codebook and
moves the entries to the mean of their parts.

A part is compared with all entries only when it has to be.  It keeps a lower bound of its
distance to every entry but its own, stamped with the round of that comparison.  No entry can
have come nearer than by its net displacement since that round, which the kept history of the
codebooks gives; it is never longer than the path of all rounds between.  While the distance
to the own entry stays below the bound less that displacement, the assignment stands.

Vectors travel in blocks of one Arrow batch each, with codes, bounds and stamps beside them.
Only the codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import of_common_length, stored

SCALE = 4096
# Squared distances of whole vectors stay within 64 bits up to this size of a component.
LARGEST = 1 << 14
# Distances are exact whole numbers before the root; this covers the rounding of roots and sums.
MARGIN = 1e-9

STATE_COLUMNS = ["vectors", "codes", "bounds", "stamps"]
STATE = ", ".join(f"{c} binary" for c in STATE_COLUMNS)


@dataclass
class Parts:
    """A block of vectors cut into parts, each with its code, bound and the bound's round."""

    vectors: np.ndarray  # rows x parts x width
    codes: np.ndarray
    bounds: np.ndarray
    stamps: np.ndarray

    @classmethod
    def fresh(cls, vectors: np.ndarray) -> Parts:
        shape = vectors.shape[:2]
        return cls(vectors, np.zeros(shape, np.uint8), np.full(shape, -np.inf), np.zeros(shape, np.uint8))

    @classmethod
    def unpack(cls, row: dict, parts: int, width: int) -> Parts:
        return cls(np.frombuffer(row["vectors"], np.int32).reshape(-1, parts, width),
                   *(np.frombuffer(row[name], kind).reshape(-1, parts).copy()
                     for name, kind in (("codes", np.uint8), ("bounds", np.float64), ("stamps", np.uint8))))

    def pack(self) -> dict:
        return {"vectors": self.vectors.tobytes(), "codes": self.codes.tobytes(),
                "bounds": self.bounds.tobytes(), "stamps": self.stamps.tobytes()}

    def errors(self, codebooks: np.ndarray) -> np.ndarray:
        """Squared distance of every part to its entry."""
        own = codebooks[np.arange(self.codes.shape[1]), self.codes]
        return ((self.vectors - own) ** 2).sum(axis=2)


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: how far any other entry has moved since, at most."""
    moved = np.stack([np.sqrt(((history[-1] - old) ** 2).sum(axis=2).astype(float)) for old in history])
    return np.where(np.eye(moved.shape[2], dtype=bool), 0, moved[:, :, None, :]).max(axis=3)


def assign(block: Parts, history: list[np.ndarray]) -> int:
    """Give each part the nearest entry of the newest codebooks, ties to the lower index.

    Returns how many parts were compared with all entries.
    """
    newest, now = history[-1], len(history) - 1
    own = np.sqrt(block.errors(newest).astype(float))
    moved, scans = displacements(history), 0
    for part, entries in enumerate(newest):
        code, stamp = block.codes[:, part], block.stamps[:, part]
        least = block.bounds[:, part] - moved[stamp, part, code]
        open_ = np.flatnonzero(own[:, part] * (1 + MARGIN) + MARGIN >= least)
        scans += len(open_)
        apart = np.stack([((block.vectors[open_, part] - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
        nearest = apart.argmin(axis=1)
        code[open_], stamp[open_] = nearest, now
        rest = apart.astype(float)
        rest[np.arange(len(open_)), nearest] = np.inf
        block.bounds[open_, part] = np.sqrt(rest.min(axis=1)) * (1 - MARGIN)
    return scans


def _moved(codebooks: np.ndarray, sums: list) -> np.ndarray:
    """Codebooks with every used entry at the floor of its parts' mean."""
    after = codebooks.copy()
    for row in sums:
        after[row.part, row.entry] = np.array(row.total) // row.n
    return after


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    values = np.asarray(vectors.flatten()).astype(float)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST} and more are too large for exact 64-bit distances")
    return np.floor(SCALE * values).astype(np.int32).reshape(len(vectors), parts, -1)


def sound_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds finite components only."""
    v = F.col(vector)
    return table.where(F.coalesce(v.isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))


def compress(table: DataFrame, vector: str = "embedding", label: str = "label", parts: int = 8,
             entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) behind them.

    The codes come with ``vec_id``, ``label``, ``codes`` (an array, one per part) and ``error``,
    the squared distance to what the codes stand for.  Codebooks start from the vectors with the
    ``entries`` smallest ids; of several vectors with one id the smallest counts there.  Vectors
    that are null or hold a null or non-finite component are left out; repeated rows come back as
    often as they went in.  So are vectors of another length than most have, which ``parts``
    must divide.
    """
    spark = table.sparkSession
    rows = of_common_length(sound_vectors(table, vector).select(
        "vec_id", F.col(label).alias("label"), F.col(vector).alias("vector")))
    first = [r.vec_id for r in rows.where("vec_id is not null").select("vec_id").distinct()
             .orderBy("vec_id").limit(entries).collect()]
    start = rows.where(F.col("vec_id").isin(first)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    seeds = [r.vector for r in start.orderBy("vec_id").collect()]
    out = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    if not seeds:
        return spark.createDataFrame([], f"{out}, codes array<int>, error long"), np.zeros((parts, 0, 0), np.int64)
    if len(seeds[0]) % parts:
        raise ValueError(f"vectors of length {len(seeds[0])} cannot be cut into {parts} equal parts")
    width = len(seeds[0]) // parts
    codebooks = np.floor(SCALE * np.array(seeds, float)).astype(np.int64).reshape(-1, parts, width).swapaxes(0, 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = Parts.fresh(_whole_numbers(batch["vector"], parts)).pack()
                lists = {c: pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch[c])
                         for c in ("vec_id", "label")}
                yield pa.RecordBatch.from_pydict(lists | {c: pa.array([v], pa.binary()) for c, v in state.items()})

    def assigned(history: list[np.ndarray]):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, row in enumerate(batch.select(STATE_COLUMNS).to_pylist()):
                    block = Parts.unpack(row, parts, width)
                    assign(block, history)
                    yield pa.RecordBatch.from_pydict(
                        {c: batch[c].slice(i, 1) for c in ("vec_id", "label")}
                        | {c: pa.array([v], pa.binary()) for c, v in block.pack().items()})
        return step

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Parts.unpack(row, parts, width)
                for part in range(parts):
                    np.add.at(total[part], block.codes[:, part], block.vectors[:, part])
                    n[part] += np.bincount(block.codes[:, part], minlength=entries)
        part, entry = n.nonzero()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "total": pa.array(list(total[part, entry]), pa.list_(pa.int64())), "n": pa.array(n[part, entry])})

    blocks = rows.mapInArrow(packed, (
        f"vec_id array<{rows.schema['vec_id'].dataType.simpleString()}>, "
        f"label array<{rows.schema['label'].dataType.simpleString()}>, {STATE}"))
    history, before = [codebooks], None
    for _ in range(rounds):
        # A lost executor's blocks are worked out again from the table, with the same codebooks.
        blocks = blocks.mapInArrow(assigned(list(history)), blocks.schema).persist(StorageLevel.MEMORY_AND_DISK)
        sums = (blocks.select(*STATE_COLUMNS).mapInArrow(summed, "part int, entry int, total array<long>, n long")
                .groupBy("part", "entry").agg(
                    F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"), F.sum("n").alias("n")))
        history.append(_moved(history[-1], sums.collect()))
        if before is not None:
            before.unpersist()
        before = blocks

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(STATE_COLUMNS).to_pylist()):
                block = Parts.unpack(row, parts, width)
                assign(block, history)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].slice(i, 1).flatten(), "label": batch["label"].slice(i, 1).flatten(),
                    "codes": pa.array(list(block.codes.astype(np.int32)), pa.list_(pa.int32())),
                    "error": pa.array(block.errors(history[-1]).sum(axis=1))})

    codes = stored(blocks.mapInArrow(unpacked, f"{out}, codes array<int>, error long"), "vector-codes")
    if before is not None:
        before.unpersist()
    return codes, history[-1]


def hex_code(codes: str = "codes") -> F.Column:
    """The codes in part order, two hex digits each."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
