"""Temperature mixing of sources, realised as permuted passes in budgeted blocks.

A source's weight is its share of all tokens to the power of an exponent, normalised.  An
exponent of 1 keeps the natural mix; towards 0 small sources gain weight, and their
documents repeat more often.  The exponent is found by bisection.

The token budget is the smallest with which every document is used at least once.  Each
source is read in passes, every pass in another random order, until its part of the
budget is used up.  The output is cut into blocks of equal size, each of which holds the
sources at their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import stored, whole_text
from streamledger.operators.ordered import running_total

EXPONENTS_PER_ROUND = 16
ROUNDS = 4
MIN_BUCKETS, MAX_BUCKETS, ROWS_PER_BUCKET = 64, 1 << 14, 500_000


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes a token, and one for an empty text."""
    return F.floor(F.octet_length(whole_text(text)) / 4) + 1


def mix_at(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the mix's entropy in bits and the most passes over one source."""
    columns = []
    for i, e in enumerate(exponents):
        power = F.pow("share", F.lit(e))
        # With w = p / sum(p), entropy is log2(sum p) - sum(p log2 p) / sum(p).
        columns += [(F.log2(F.sum(power)) - F.sum(power * F.log2(power)) / F.sum(power)).alias(f"h{i}"),
                    F.pow(F.max("share") / F.min("share"), F.lit(1 - e)).alias(f"r{i}")]
    row = shares.agg(*columns).first()
    return [(row[f"h{i}"] or 0.0, row[f"r{i}"] or 1.0) for i in range(len(exponents))]


def fit_exponent(shares: DataFrame, entropy: float | None, max_passes: float | None) -> float:
    """The exponent in 0 to 1 nearest to the natural mix that has the wanted entropy, or the
    smallest one that keeps within ``max_passes``; each round tests several at once.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / (EXPONENTS_PER_ROUND + 1)
        tried = [low + step * (i + 1) for i in range(EXPONENTS_PER_ROUND)]
        for e, (bits, passes) in zip(tried, mix_at(shares, tried), strict=True):
            flat_enough = bits >= entropy if entropy is not None else passes > max_passes
            if flat_enough:
                low = max(low, e)
            else:
                high = min(high, e)
    return low if entropy is not None else high


def turn_splits(buckets: int, most_passes: float) -> list[float]:
    """Where the passes are cut into tasks: ``buckets`` cuts in the first one, then ever wider.

    A source that is read t times has at most 1/t of the largest source's tokens, so wider
    parts of its later passes hold no more rows.
    """
    splits = [i / buckets for i in range(1, buckets + 1)]
    while splits[-1] < most_passes:
        splits.append(splits[-1] * (1 + 1 / buckets))
    return splits


def mix_sources(docs: DataFrame, entropy: float | None = None, max_passes: float = 2.0,
                block_tokens: int = 1 << 20, tokens: Column | None = None, seed: int = 42) -> DataFrame:
    """Repeat documents so that their sources reach the fitted weights.

    Adds ``source_weight``, ``pass`` (from 0) and ``block`` to each copy of a row.  Every
    document comes at least once; the last document of a source may exceed its budget.
    Blocks hold about ``block_tokens`` each.  Rows without a source form a source of their
    own.  With one source, or none, the natural mix stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.to_json(F.struct("source")).alias("from"),
                       (estimated_tokens() if tokens is None else tokens).cast("long").alias("tokens"))
    totals = rows.groupBy("from").agg(F.sum("tokens").alias("held"), F.count("*").alias("rows"))
    totals = stored(totals, "mixing")
    found = totals.agg(F.sum("held"), F.max("held"), F.sum("rows")).first()
    everything, largest, n_rows = (x or 1 for x in found)
    shares = totals.withColumn("share", F.col("held") / everything)
    exponent = fit_exponent(shares, entropy, max_passes)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    # The largest source is used once; its weight sets the budget of all.
    budget = largest / ((largest / everything) ** exponent / norm)
    planned = shares.select("from", (F.pow("share", F.lit(exponent)) / norm).alias("weight"),
                            F.greatest("held", F.round(F.pow("share", F.lit(exponent)) / norm * budget))
                            .alias("wanted"), "held")
    copies = (rows.join(planned, "from")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("wanted") / F.col("held"))
                                                       .cast("int") - 1)))
              .withColumn("luck", F.xxhash64("row", "pass", F.lit(seed)))
              .withColumn("turn", F.col("pass") + F.col("luck") / 2.0**64 + 0.5))
    most = shares.agg(F.max(F.pow(largest / F.col("held"), F.lit(1 - exponent)))).first()[0] or 1.0
    buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, n_rows // ROWS_PER_BUCKET))
    ordered = running_total(copies, ["from"], ["turn", "luck"], "used", "tokens",
                            basis=F.col("turn"), splits=turn_splits(buckets, most))
    before = F.col("used") - F.col("tokens")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("source_weight", "pass", "block")]
    return ordered.where(before < F.col("wanted")).select(
        *kept, F.col("weight").alias("source_weight"), "pass",
        F.floor(before / (F.col("weight") * block_tokens)).alias("block"))
