"""Key skew: most frequent keys, heavy hitters and distinct-key estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.timecols import utc_day
from streamledger.operators.records import dedup_identities


def hot_keys(log: DataFrame, k: int = 5) -> DataFrame:
    """Each topic's k most frequent raw keys with their share of the topic's records.

    Counting is a partial aggregation, so a hot key is pre-aggregated on every
    task; the rank filter is pushed below the shuffle (window group limit), so only
    k candidates per topic and task travel.
    """
    counts = (dedup_identities(log.select("topic", "part_id", "log_offset", "raw_key"))
              .groupBy("topic", "raw_key").agg(F.count(F.lit(1)).alias("records")))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(
        F.col("records").desc(), F.col("raw_key").asc_nulls_first()))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (top.join(totals, "topic")
            .select("topic", "rank", "raw_key", "records",
                    (F.col("records") / F.col("topic_records")).cast("double").alias("share")))


def heavy_keys(log: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Keys (raw bytes, null as one key) holding more than ``fraction`` of all records.

    Exact counts per key come from one partial aggregation; the total is a scalar
    subquery over the same aggregate, which Spark computes once and reuses.
    """
    counts = (dedup_identities(log.select("topic", "part_id", "log_offset", "raw_key"))
              .groupBy("raw_key").agg(F.count(F.lit(1)).alias("records")))
    total = counts.agg(F.sum("records")).scalar()
    return counts.filter(F.col("records") > F.lit(fraction) * total)


def distinct_keys_per_day(log: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct non-null raw keys per (topic, UTC day), from one sketch each.

    The sketch stores few values exactly, so small counts are exact.  A leading byte
    lets it see empty keys, which it would skip otherwise.
    """
    marked = F.concat(F.lit(b"\x01"), F.col("raw_key"))
    keys = F.hll_sketch_estimate(F.hll_sketch_agg(marked, log2_size))
    return (log.groupBy("topic", utc_day("ts").alias("day"))
            .agg(F.coalesce(keys, F.lit(0)).cast("bigint").alias("keys")))


def partition_skew(log: DataFrame) -> DataFrame:
    """Per topic: partitions with records, the largest partition's records and share,
    and the ratio of the largest to the mean (1.0 means perfectly even)."""
    per_partition = (dedup_identities(log.select("topic", "part_id", "log_offset"))
                     .groupBy("topic", "part_id").agg(F.count(F.lit(1)).alias("records")))
    return (per_partition.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"),
                 F.sum("records").alias("records"),
                 F.max("records").alias("largest"))
            .select("topic", "partitions", "records", "largest",
                    (F.col("largest") / F.col("records")).alias("largest_share"),
                    (F.col("largest") * F.col("partitions") / F.col("records"))
                    .alias("max_to_mean")))
