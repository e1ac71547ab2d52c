"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form a component.  Equal fingerprints are merged first, so copies cost
nothing further.  The distinct fingerprints are then searched in vantage-point trees:

* A tree node holds a fingerprint (the vantage point), a set of bits to compare, and a
  distance.  Nearer fingerprints go left, the others right.
* A fingerprint has one home leaf.  Where the triangle inequality allows a close partner
  on the other side of a node, it also visits that side as a guest.
* Of two fingerprints at most 3 bits apart, either the low or the high 32 bits differ in
  at most one.  There is one tree for each half, and nodes that compare only that half
  send few guests across.  Every pair found is checked on all 64 bits.

A tree grown from a bounded sample deals the fingerprints to tasks; each task grows the
tree further over its own fingerprints.  Tasks return at most one link per fingerprint
and leaf, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import stored, whole_text
from streamledger.llm.components import connected

LOW, HIGH, ALL = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000), np.uint64(2**64 - 1)
LEAF_PAIRS = 1 << 18
SAMPLES_PER_LEAF = 32
MAX_LEAVES = 1 << 14


def fingerprint(text: bytes, width: int = 3) -> int:
    """Majority vote, bit by bit, of the hashes of all runs of ``width`` words.

    Letters A-Z are lower-cased and words end at blanks.  A text with fewer words is one
    run; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - ends[0] if len(words) == 1 else np.append(0, ends[:-1])).tolist()
    ends = (ends[min(width, len(words)) - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts, ends, strict=False)], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, width: int = 3) -> Column:
    """Fingerprints as BIGINT holding the 64 bits; null counts as an empty text."""
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.array([fingerprint(t, width) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    return F.pandas_udf(prints, "long")(text.cast("binary"))


@dataclass(frozen=True)
class Node:
    """Left: at most ``split`` of the ``bits`` differ from ``point``.  Children: nodes or leaf numbers."""

    point: np.uint64
    bits: np.uint64
    reach: int
    split: int
    left: Node | int
    right: Node | int


def choose(prints: np.ndarray, views: list[tuple[np.uint64, int]],
           rng: np.random.Generator) -> tuple[np.uint64, np.uint64, int, int] | None:
    """The vantage point, bits, reach and split that leave the fewest pairs to compare.

    ``views`` holds the sets of bits to compare with the most of them that may differ
    between linked fingerprints.  None when no split would save a tenth of the pairs.
    """
    seen = rng.choice(prints, min(len(prints), 2_000), replace=False)
    best, cost = None, 0.9
    for bits, reach in views:
        for point in rng.choice(seen, 4):
            away = np.bitwise_count((seen ^ point) & bits).astype(np.int64)
            split = int(np.median(away))
            if (away <= split).all():
                split -= 1
            left = away <= split
            pairs = (left.mean() * (away <= split + reach).mean()
                     + (~left).mean() * (away > split - reach).mean())
            if left.any() and pairs < cost:
                best, cost = (point, bits, reach, split), pairs
    return best


def views_of(half: np.uint64, max_bits: int) -> list[tuple[np.uint64, int]]:
    """What a tree may compare: its half (the one with fewer changes), or all bits."""
    return [(half, max_bits // 2), (ALL, max_bits)]


def grow(sample: np.ndarray, leaves: int, views: list[tuple[np.uint64, int]],
         rng: np.random.Generator, first: int = 0) -> tuple[Node | int, int]:
    """A tree with about ``leaves`` leaves, numbered from ``first``, and the next free number."""
    found = choose(sample, views, rng) if leaves > 1 and len(sample) > 1 else None
    if found is None:
        return first, first + 1
    point, bits, reach, split = found
    near = np.bitwise_count((sample ^ point) & bits) <= split
    share = min(leaves - 1, max(1, round(leaves * float(near.mean()))))
    left, free = grow(sample[near], share, views, rng, first)
    right, free = grow(sample[~near], leaves - share, views, rng, free)
    return Node(point, bits, reach, split, left, right), free


def sides(node: Node, prints: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which fingerprints go left, which go right, and which are at home on the left.

    A linked pair across the split is found once: its left member visits the right side.
    Guests go wherever a fingerprint at home could be linked to them.
    """
    away = np.bitwise_count((prints ^ node.point) & node.bits).astype(np.int64)
    left = away <= node.split
    goes_left = np.where(home, left, away <= node.split + node.reach)
    goes_right = np.where(home & ~left, True, away > node.split - node.reach)
    return goes_left, goes_right, left


def deal(node: Node | int, prints: np.ndarray,
         home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaf number, fingerprints and home flags for every leaf that the fingerprints reach."""
    if not len(prints):
        return
    if isinstance(node, int):
        yield node, prints, home
        return
    goes_left, goes_right, left = sides(node, prints, home)
    yield from deal(node.left, prints[goes_left], home[goes_left])
    yield from deal(node.right, prints[goes_right], (home & ~left)[goes_right])


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions ``a`` and ``b``, and all that hang on them, their smallest root."""
    while True:
        before = roots.copy()
        low = np.minimum(before[a], before[b])
        np.minimum.at(roots, before[a], low)
        np.minimum.at(roots, before[b], low)
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
        if (roots == before).all():
            return


def link(prints: np.ndarray, home: np.ndarray, at: np.ndarray, roots: np.ndarray,
         views: list[tuple[np.uint64, int]], max_bits: int, rng: np.random.Generator) -> None:
    """Merge all linked pairs with a member at home; ``at``: the fingerprints' places in ``roots``."""
    own = np.flatnonzero(home)
    if not len(own) or len(prints) < 2:
        return
    found = choose(prints[own], views, rng) if len(own) * len(prints) > LEAF_PAIRS else None
    if found is not None:
        goes_left, goes_right, left = sides(Node(*found, 0, 1), prints, home)
        link(prints[goes_left], home[goes_left], at[goes_left], roots, views, max_bits, rng)
        link(prints[goes_right], (home & ~left)[goes_right], at[goes_right], roots, views, max_bits, rng)
        return
    rows = max(1, LEAF_PAIRS // len(prints))
    for start in range(0, len(own), rows):
        block = own[start:start + rows]
        a, b = (np.bitwise_count(prints[block, None] ^ prints[None, :]) <= max_bits).nonzero()
        if len(a) > len(block):
            merge(roots, at[block[a]], at[b])


def search_leaf(rows: pd.DataFrame, half: np.uint64, max_bits: int) -> pd.DataFrame:
    """Links from each fingerprint of one leaf to the smallest one it hangs together with."""
    rows = rows.sort_values(["print", "home"])
    prints, roots = rows["print"].to_numpy().view(np.uint64), np.arange(len(rows))
    link(prints, rows["home"].to_numpy(bool), np.arange(len(rows)), roots, views_of(half, max_bits),
         max_bits, np.random.default_rng(0))
    linked = np.flatnonzero(roots != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[roots[linked]].view(np.int64)})


def near_links(prints: DataFrame, max_bits: int = 3, per_leaf: int = 1 << 15) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``print``) at most ``max_bits`` apart.

    The links connect what is near, directly or through others, without listing all pairs.
    """
    rows = prints.count()
    leaves = min(MAX_LEAVES, max(1, -(-rows // per_leaf)))
    share = min(1.0, leaves * SAMPLES_PER_LEAF / max(1, rows))
    drawn = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = np.array(sorted(r[0] for r in drawn.collect()), np.int64).view(np.uint64)
    trees = {half: grow(sample, leaves, views_of(half, max_bits), np.random.default_rng(0))[0]
             for half in (LOW, HIGH)}
    return (search_tree(prints, trees[LOW], LOW, max_bits)
            .union(search_tree(prints, trees[HIGH], HIGH, max_bits)))


def search_tree(prints: DataFrame, tree: Node | int, half: np.uint64, max_bits: int) -> DataFrame:
    """Deal the fingerprints to the tree's leaves and search each leaf in a task of its own."""
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            for leaf, found, home in deal(tree, own, np.ones(len(own), bool)):
                yield pd.DataFrame({"leaf": leaf, "print": found.view(np.int64), "home": home})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_leaf(rows, half, max_bits)

    return (prints.select("print").mapInPandas(route, "leaf int, print long, home boolean")
            .groupBy("leaf").applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id among all documents reachable over links,
    the document itself included.  Documents without words share fingerprint 0 and are
    linked like any others.  Repeated rows come back as often as they went in; a null
    doc_id never names a component that has another one.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(whole_text(), width).alias("print")),
                    "simhash-prints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected(near_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(named, "root").select("print", "component_id")
    return marked.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with one left of each component: the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays; unlike texts with one doc_id are documents of
    their own.  Documents without a doc_id stay only
    where no document with one is near: then one for each fingerprint.
    """
    stand_in = F.coalesce(F.col("doc_id"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62)))
    own = [stand_in.alias("own_id"), F.xxhash64("text").alias("own_text")]
    numbered = docs.select(F.struct("*").alias("row"), *own)
    found = near_duplicates(docs.select(F.struct(*own).alias("doc_id"), "text"), width, max_bits)
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    # Joined and thinned out by the same columns, the documents are shuffled once.
    return numbered.join(first, ["own_id", "own_text"]).dropDuplicates(["own_id", "own_text"]).select("row.*")
