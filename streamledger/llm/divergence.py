"""How far the sources of a language differ in their words, and by which words.

Words are counted once per source, with their documents.  Both audits read these counts:

* ``pair``: the distance of a source from each other source of its language, summed over all
  kept terms.  Counts are dealt into blocks of terms, and each block adds up its share.
* ``term``: the terms by which a source stands out most from its language.

A term's rank among a source's terms needs totals over the whole language.  Its order does not:
of two terms, the one that is more frequent in the source, no more frequent in the language and
earlier in the alphabet always comes first.  So each block keeps only its skyband, the terms that
fewer than k others beat in all three ways.  The first k terms of a source lie in the union of
its blocks' skybands, and only those are ranked by value.

All results are whole numbers: shares are billionths, rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.common import stored, whole_text

ONE = 1_000_000_000
COUNTS_PER_BLOCK = 400_000
# Distinct words that a task counts before it hands them on.
WORDS_HELD = 1 << 20
CELLS_AT_ONCE = 1 << 20
SKYBAND_STEP = 512

# ASCII letters in lower case and all bytes of other characters stay; the rest separates words.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lang, source and text (as bytes) to lang, source, term, count and docs, in part sums."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            own = docs[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()), "source": pa.array([source] * len(found), pa.string()),
                "term": pa.array(list(found), pa.binary()).cast(pa.string()),
                "count": pa.array(list(found.values()), pa.int64()),
                "docs": pa.array([own[term] for term in found], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            words, found = text.translate(LETTERS).split(), counts[lang, source]
            held -= len(found)
            found.update(words)
            docs[lang, source].update(set(words))
            held += len(found)
            if held > WORDS_HELD:
                yield from handed_on()
                counts.clear(), docs.clear()
                held = 0
    yield from handed_on()


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(ONE * part / whole) by long division, exact for wholes up to 9 * 10^15."""
    quotient, rest = np.zeros_like(part), part
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // whole, rest % whole
    return quotient + 1


def _billionths(part: Column, whole: Column) -> Column:
    """The same for columns."""
    return F.call_function("div", F.lit(ONE).cast("decimal(10,0)") * part.cast("decimal(20,0)"),
                           whole.cast("decimal(20,0)")) + 1


def in_skyband(count: np.ndarray, common: np.ndarray, k: int) -> np.ndarray:
    """Which terms, given in alphabetical order, fewer than k others beat.

    An earlier term beats a later one if its count is no smaller and its common count no larger.
    It is enough to look at earlier terms that are in the skyband themselves.
    """
    inside = np.zeros(len(count), bool)
    for start in range(0, len(count), SKYBAND_STEP):
        step = slice(start, start + SKYBAND_STEP)
        n, c, before = count[step], common[step], np.flatnonzero(inside[:start])
        beaten = ((count[before, None] >= n) & (common[before, None] <= c)).sum(axis=0)
        beaten += np.triu((n[:, None] >= n) & (c[:, None] <= c), 1).sum(axis=0)
        inside[step] = beaten < k
    return inside


def block_skybands(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The skyband of every source within a block of terms."""
    block = block.sort_values("term", ignore_index=True)
    at = [rows[in_skyband(block["count"].to_numpy()[rows], block["common"].to_numpy()[rows], k)]
          for rows in block.groupby("source").indices.values()]
    return block.loc[np.concatenate(at), ["lang", "source", "term", "count", "common"]]


def block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """What a block of terms adds to the distance of each source from each other one.

    Every source has a row without a term, so that sources without any of the terms take part.
    """
    sources = block[block["term"].isna()].sort_values("source", ignore_index=True)
    found = block[block["term"].notna()]
    term, terms = pd.factorize(found["term"])
    source = sources["source"].searchsorted(found["source"])
    whole = (sources["total"] + sources["terms"]).to_numpy()[:, None]
    value = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, CELLS_AT_ONCE // len(sources))
    order = np.argsort(term, kind="stable")
    for start in range(0, len(terms), step):
        here = order[slice(*np.searchsorted(term[order], [start, start + step]))]
        counts = np.zeros((len(sources), min(step, len(terms) - start)), np.int64)
        counts[source[here], term[here] - start] = found["count"].to_numpy()[here]
        share = billionths(counts + 1, whole)
        for i, own in enumerate(share):
            value[i] += ((own - share) ** 2 // share).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[a], "item": names[b], "value": value[a, b]})


def audit_sources(docs: DataFrame, min_docs: int = 3, k: int = 200) -> DataFrame:
    """Distances between sources (part ``pair``) and each source's ``k`` most telling terms (``term``).

    Terms are runs of letters, A to Z in lower case; characters beyond ASCII count as letters.
    A language keeps the terms of at least ``min_docs`` of its documents.  With p and q the
    shares of a term, smoothed by one, a term's value is floor((p - q)^2 / q): q belongs to the
    other source, or to the whole language.  Returns lang, source, part, item, value and rank,
    from 1 by falling value, then by item.  Null texts, languages and sources count as empty
    ones.  Repeated rows are documents of their own.
    """
    columns = [whole_text(c).alias(c) for c in ("lang", "source")]
    texts = docs.select(*columns, whole_text().cast("binary").alias("text"))
    parts = texts.mapInArrow(count_terms, "lang string, source string, term string, count long, docs long")
    # Dealt by term, one shuffle serves both sums.
    of_term = Window.partitionBy("lang", "term")
    counts = (parts.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
              .select("lang", "source", "term", "count", F.sum("docs").over(of_term).alias("docs"),
                      F.sum("count").over(of_term).alias("common"), F.min("source").over(of_term).alias("first")))
    kept = stored(counts.where(F.col("docs") >= min_docs).drop("docs"), "divergence")
    languages = kept.groupBy("lang").agg(F.sum("count").alias("common_total"),
                                         F.count_if(F.col("first") == F.col("source")).alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = stored(docs.select(*columns).distinct().join(totals, ["lang", "source"], "left")
                     .join(languages, "lang", "left").na.fill(0), "divergence")

    blocks = -(-kept.count() // COUNTS_PER_BLOCK)
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(max(1, blocks))).cast("int"))
    beyond = (dealt.groupBy("lang", "block")
              .applyInPandas(lambda b: block_skybands(b, k), "lang string, source string, term string, count long, common long")
              .join(sources, ["lang", "source"]))
    p, q = (_billionths(F.col(n) + 1, F.col(total) + F.col("terms"))
            for n, total in (("count", "total"), ("common", "common_total")))
    telling = (beyond.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                             p.alias("p"), q.alias("q")).where("p > q")
               .select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value")))

    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))))
    distances = (dealt.select("lang", "block", "source", "term", "count").unionByName(
        everywhere.select("lang", "block", "source", "total", "terms"), allowMissingColumns=True)
        .na.fill(0).groupBy("lang", "block").applyInPandas(block_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .unionByName(distances.withColumn("rank", F.row_number().over(best))))
