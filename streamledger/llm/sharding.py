"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie together.  A sample in which
a row's chance grows with its size gives the splitters of many small key ranges.  Exact
sizes of the ranges, summed up in order, then tell where in the total a row lies, and the
total is cut into equal shards.  A range that holds more than its share, such as one text
with very many copies, is subdivided between its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.common import stored, whole_text
from streamledger.operators.ordered import BUCKET, order_buckets

RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 500_000
MAX_RANGES = 1 << 15
DRAWS_PER_RANGE = 16
ROW_BITS = 24


def size_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into about ``ranges`` parts of equal size, from a weighted sample.

    A row is drawn size / step times, the remainder decided by a hash of its key; about
    DRAWS_PER_RANGE draws fall into each range, however many rows there are.
    """
    step = max(1.0, total / (ranges * DRAWS_PER_RANGE))
    luck = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") / step + luck)
    drawn = sorted((r.key, r.draws) for r in rows.select("key", draws.alias("draws"))
                   .where("draws > 0").collect())
    splitters, seen, due = [], 0, DRAWS_PER_RANGE
    for key, times in drawn:
        seen += times
        if seen >= due:
            # Cut in front of a group of equal texts unless the last cut was there already.
            front = key >> ROW_BITS << ROW_BITS
            splitters.append(front if not splitters or front > splitters[-1] else key)
            due = seen + DRAWS_PER_RANGE
    return splitters


def pack_by_size(docs: DataFrame, shards: int, size: Column, whole_groups: float = 0.02,
                 same: Column | None = None) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    All columns of a row travel with it.  To place rows without moving their texts, leave the
    text out and give ``same``, a 64-bit hash of it.

    Shards differ in size by little more than a row.  Equal texts stay in one shard if
    together they are at most ``whole_groups`` of a shard; larger groups are spread over
    neighbouring shards.  Null texts are equal to empty ones.  Repeated rows are placed
    one by one.  Shards may stay empty when there are fewer rows than shards.
    """
    row_mask = (1 << ROW_BITS) - 1
    group = (F.xxhash64(whole_text()) if same is None else same).bitwiseAND(F.lit(~row_mask))
    keyed = stored(docs.select(
        F.struct("*").alias("row"), size.cast("long").alias("size"),
        group.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(row_mask))).alias("key")), "sharding")
    summary = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total"), F.count("*").alias("n")).first()
    total = max(1, summary.total)
    ranges = min(MAX_RANGES, max(RANGES_PER_SHARD * shards, summary.n // ROWS_PER_RANGE))
    ranged = order_buckets(keyed, ["key"], splits=size_splitters(keyed, total, ranges))

    ahead = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(BUCKET).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select(BUCKET, F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
                       F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead")))

    ranged = ranged.withColumn("group", F.shiftright("key", ROW_BITS))
    inside = Window.partitionBy(BUCKET).orderBy("group", "key", "size", F.xxhash64("row"))
    group_rows = Window.partitionBy(BUCKET, "group")
    placed = (ranged
              .withColumn("ends", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("nth", F.row_number().over(inside))
              .withColumn("group_size", F.sum("size").over(group_rows))
              .withColumn("group_ends", F.max("ends").over(group_rows))
              .join(F.broadcast(offsets), BUCKET))
    middle = F.when(F.col("group_size") <= whole_groups * total / shards,
                    F.col("group_ends") - F.col("group_size") / 2).otherwise(F.col("ends") - F.col("size") / 2)
    cut = F.floor((F.col("bytes_ahead") + middle) * shards / total)
    numbered = placed.select(
        "row", "size", F.greatest(F.lit(0), F.least(cut, F.lit(shards - 1))).cast("int").alias("shard"),
        (F.col("rows_ahead") + F.col("nth")).alias("place"))
    firsts = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return numbered.join(F.broadcast(firsts), "shard").select(
        *kept, "size", "shard", (F.col("place") - F.col("first")).alias("slot"))
