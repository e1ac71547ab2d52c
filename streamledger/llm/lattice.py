"""Near duplicates among vectors, found by lattice hashing.

A random rotation cuts unit vectors into tables of eight dimensions each.  In every table a
vector lies in one cell of the E8 lattice, the densest packing there is in eight dimensions.

No pair is missed.  Two vectors with the wanted cosine are at most D apart, so in at least one
of T tables their projections are at most D / sqrt(T) apart.  A vector is therefore also looked
up in each neighbouring cell that comes that near to it; of two neighbouring cells only the
earlier one's vectors ask in the other.

Two steps keep the search small.  First, only projections are compared, to see which vectors
meet any other one at all; this stops at the first one met, however crowded a cell is.  Only
vectors that meet take the second step, where whole vectors are compared in blocks.  Pairs are
never written out: a block returns how many links each vector has, and one link for each vector
to its group.  A pair counts in the table in which it is nearest, so it counts once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import of_common_length, stored
from streamledger.llm.components import connected
from streamledger.llm.simhash import merge

DIMS = 8
# How far apart, in units of the lattice, near duplicates may be in a table.  A larger reach
# means smaller cells and more of them to ask.  Below sqrt(6) - 2 the neighbours at distance
# sqrt(2) and 2 are all that can be in reach.
REACH = 0.28
BLOCK = 2048
PAIRS_AT_ONCE = 1 << 15
SLACK = 1e-5
SPOTS = [f"at{i}" for i in range(DIMS)]


def neighbour_steps() -> np.ndarray:
    """The lattice points at distance sqrt(2) and 2 from the origin, in a fixed order."""
    whole = [s for s in itertools.product((-1, 0, 1), repeat=DIMS) if sum(map(abs, s)) in (2, 4)]
    signs = np.array(list(itertools.product((-0.5, 0.5), repeat=DIMS)))
    longer = [row * np.where(np.arange(DIMS) == i, 3, 1) for row in signs for i in range(DIMS)]
    found = np.concatenate([whole, 2 * np.eye(DIMS), -2 * np.eye(DIMS), signs, longer])
    return found[found.sum(axis=1) % 2 == 0]


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    rounded = np.rint(points)
    off = points - rounded
    worst = np.abs(off).argmax(axis=1)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    rounded[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
    return rounded


def decode(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice points: even sums, either all whole or all halves."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


class Tables:
    """Rotates vectors and finds the cells they lie in or have to ask."""

    def __init__(self, length: int, min_cosine: float, reach: float = REACH) -> None:
        self.count = -(-length // DIMS)
        rng = np.random.default_rng(0)
        self.turn = np.linalg.qr(rng.normal(size=(self.count * DIMS,) * 2))[0][:length]
        # A little more than exact, for rounding.
        self.apart = np.sqrt(2 - 2 * min_cosine) / np.sqrt(self.count) * (1 + SLACK) + SLACK**2
        self.scale = reach / self.apart
        self.reach = reach
        self.steps = neighbour_steps()
        self.factors = rng.integers(1, 1 << 62, (self.count, DIMS), dtype=np.int64) * 2 + 1

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Rows x tables x dimensions of the unit vectors."""
        # Summed row by row, so that a vector's projection is the same whatever rows are around it.
        return np.einsum("nd,dk->nk", unit(vectors), self.turn).reshape(len(vectors), self.count, DIMS)

    def cells(self, projected: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and whether the row lies there, for each cell that a row lies in or asks."""
        points = projected[:, table] * self.scale
        home = decode(points)
        length = np.sqrt((self.steps**2).sum(axis=1))
        # A neighbour's cell begins at the plane halfway to it.
        row, step = np.nonzero((points - home) @ (self.steps / length[:, None]).T >= length / 2 - self.reach)
        # Doubled, lattice points are whole numbers; the sum of products wraps around on purpose.
        own = (np.rint(2 * home).astype(np.int64) * self.factors[table]).sum(axis=1) + table
        there = own[row] + (np.rint(2 * self.steps[step]).astype(np.int64) * self.factors[table]).sum(axis=1)
        later = there > own[row]
        rows = np.concatenate([np.arange(len(points)), row[later]])
        return rows, np.concatenate([own, there[later]]), np.arange(len(rows)) < len(points)


def _apart(a: str, b: str) -> Column:
    return sum((F.col(f"{a}.{s}") - F.col(f"{b}.{s}")) * (F.col(f"{a}.{s}") - F.col(f"{b}.{s}")) for s in SPOTS)


def _meeting(asking: DataFrame, others: DataFrame, apart: float) -> DataFrame:
    """The asking rows that are within reach of any other vector in their cell."""
    same = ((F.col("a.place") == F.col("b.place")) & (F.col("a.table") == F.col("b.table"))
            & (F.col("a.id") != F.col("b.id")) & (_apart("a", "b") <= apart**2))
    return asking.alias("a").join(others.alias("b"), same, "left_semi")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def links_in_block(homes: pd.DataFrame, asking: pd.DataFrame, tables: Tables, min_cosine: float) -> pd.DataFrame:
    """Links between the rows of one cell and those that ask there: id, links, root.

    Where both live in the cell, the one with the larger id asks.  A pair counts only in its
    nearest table.
    """
    if homes.empty or asking.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
    here, there = _matrix(homes["vector"]), _matrix(asking["vector"])
    own, other = homes["id"].to_numpy(), asking["id"].to_numpy()
    cosine = unit(here) @ unit(there).T
    a, b = np.nonzero((cosine >= min_cosine) & (homes["label"].to_numpy()[:, None] == asking["label"].to_numpy())
                      & (~asking["lives"].to_numpy() | (own[:, None] < other)))
    projected, asked, table = tables.project(here), tables.project(there), homes["table"].iloc[0]
    counts = np.zeros(len(a), bool)
    for start in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        counts[part] = ((projected[a[part]] - asked[b[part]]) ** 2).sum(axis=2).argmin(axis=1) == table
    a, b = a[counts], b[counts]
    ids, at = np.unique(np.concatenate([own[a], other[b]]), return_inverse=True)
    at, to = at[:len(a)], at[len(a):]
    links = (np.bincount(at, asking["copies"].to_numpy()[b], len(ids))
             + np.bincount(to, homes["copies"].to_numpy()[a], len(ids)))
    roots = np.arange(len(ids))
    merge(roots, at, to)
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[roots]})


def near_vectors(table: DataFrame, min_cosine: float = 0.98, vector: str = "embedding", label: str = "label",
                 reach: float = REACH) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    Returns one row per vector: vec_id, n_links (how many others it is linked with directly),
    component_id (the smallest vec_id that links reach, its own included) and kept, which is true
    for one vector of each component.  Rows without a label, and vectors that are null, zero or
    hold a null or non-finite component, link with nothing; nor do vectors of another length than
    most have.  Rows without an id are left out.  Of several rows with one id the one with the smallest label and
    vector counts.
    """
    spark = table.sparkSession
    if reach >= np.sqrt(6) - 2:
        raise ValueError("reach must stay below 0.449")
    rows = (table.where("vec_id is not null").groupBy("vec_id")
            .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))
    usable = F.coalesce(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
                        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                        F.lit(False))
    rows = stored(rows.withColumn("usable", usable), "lattice")
    # Exact copies are one node with a weight, so that a crowd of them costs no more than one.
    nodes = stored(of_common_length(rows.where("usable")).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "lattice")
    first = nodes.select(F.size("vector")).first()
    if first is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    tables = Tables(first[0], min_cosine, reach)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                flat = np.asarray(part["vector"].flatten()).astype(float).reshape(part.num_rows, -1)
                projected = tables.project(flat)
                ids, group = (part[c].to_numpy(zero_copy_only=False) for c in ("id", "group"))
                for t in range(tables.count):
                    at, cell, lives = tables.cells(projected, t)
                    yield pa.RecordBatch.from_pydict(
                        {"id": ids[at], "place": cell ^ group[at], "table": np.full(len(at), t, np.int32), "lives": lives}
                        | {s: projected[at, t, i].astype(np.float32) for i, s in enumerate(SPOTS)})

    spots = ", ".join(f"{s} float" for s in SPOTS)
    places = stored(nodes.select("id", F.xxhash64("label").alias("group"), "vector").mapInArrow(
        placed, f"id long, place long, table int, lives boolean, {spots}"), "lattice")
    homes = places.where("lives")
    asking = stored(_meeting(places, homes, tables.apart).select("id", "place", "table", "lives", *SPOTS), "lattice")
    # Vectors that live in a cell in which only passing ones met them take part as well.
    met = asking.where("lives").union(_meeting(homes, asking.where("not lives"), tables.apart).select(asking.columns))
    role = ["id", "place", "table", "lives"]
    members = stored(met.select(*role).distinct(), "lattice")
    sides = stored(asking.select(*role).union(members).distinct().withColumn("asks", F.lit(True))
                   .union(members.withColumn("asks", F.lit(False))), "lattice")
    # Each cell's rows are cut into blocks, and every block meets all blocks of the other side.
    cell = ["place", "table", "home", "asker"]
    blocks = sides.groupBy("place", "table").agg(*[
        F.ceil(F.count_if(F.col("asks") == asks) / BLOCK).cast("int").alias(side)
        for side, asks in (("homes", False), ("askers", True))])
    mine = F.pmod(F.xxhash64("id", "place"), F.when(F.col("asks"), F.col("askers")).otherwise(F.col("homes"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("homes")).otherwise(F.col("askers")) - 1))
    dealt = (sides.join(blocks, ["place", "table"]).select(*role, "asks", mine.alias("mine"), others.alias("other"))
             .select(*role, "asks", F.when(F.col("asks"), F.col("other")).otherwise(F.col("mine")).alias("home"),
                     F.when(F.col("asks"), F.col("mine")).otherwise(F.col("other")).alias("asker")))
    found = stored(dealt.join(nodes, "id").groupBy(*cell).applyInPandas(
        lambda rows: links_in_block(rows[~rows["asks"]], rows[rows["asks"]], tables, min_cosine),
        "id long, links long, root long"), "lattice")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    summary = (nodes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    return (rows.join(summary.withColumn("usable", F.lit(True)), ["usable", "label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
