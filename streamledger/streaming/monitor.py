"""Throughput monitor: records, bytes and distinct keys per topic and UTC hour.

Each micro-batch keeps only identities not seen before (copies carry the same
append time, so only the batch's hours are searched), appends them to a
``seen`` table partitioned by hour, and recomputes the hours it touched from
that table.  The latest row of each (topic, hour) is the answer, and it equals a
batch run over the whole log whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.timecols import utc_hour
from streamledger.operators.records import dedup_identities
from streamledger.sources.wire import IDENTITY
from streamledger.streaming.tables import read_batches, read_if_exists, write_batch


def _nbytes() -> F.Column:
    return F.coalesce(F.length("raw_key"), F.lit(0)) + F.coalesce(F.length("raw_value"), F.lit(0))


def hourly_rates(seen: DataFrame) -> DataFrame:
    """Records, bytes and distinct non-null keys per (topic, hour) of de-duplicated rows."""
    return seen.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("raw_key").alias("keys"))


class RateSink:
    """``foreachBatch`` handler owning the ``seen`` and ``rates`` tables."""

    def __init__(self, run_dir: str) -> None:
        self.seen_dir = f"{run_dir}/seen"
        self.rates_dir = f"{run_dir}/rates"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = (dedup_identities(batch_df)
                 .select(*IDENTITY, utc_hour("ts").alias("hour"), "raw_key",
                         _nbytes().alias("bytes"))
                 .persist())
        try:
            lo, hi = batch.agg(F.min("hour"), F.max("hour")).first()
            if lo is None:
                return
            # Only the batch's hour range is read back; files are sorted by hour so
            # Parquet min/max statistics skip the rest.
            in_range = F.col("hour").between(lo, hi)
            earlier = read_batches(spark, self.seen_dir, before=batch_id)
            fresh = batch
            if earlier is not None:
                fresh = batch.join(earlier.filter(in_range).select(*IDENTITY),
                                   IDENTITY, "left_anti")
            write_batch(fresh.sortWithinPartitions("hour"), self.seen_dir, batch_id)
            everything = read_if_exists(spark, self.seen_dir)
            touched = (everything.filter((F.col("batch_id") <= batch_id) & in_range)
                       .join(batch.select("topic", "hour").distinct(), ["topic", "hour"],
                             "left_semi"))
            write_batch(hourly_rates(touched), self.rates_dir, batch_id)
        finally:
            batch.unpersist()


def latest_rates(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current rate table: for each (topic, hour) the row of its latest batch."""
    rates = read_if_exists(spark, f"{run_dir}/rates")
    if rates is None:
        # No batch has brought a record yet.
        return spark.createDataFrame([], "topic string, hour timestamp, records bigint, bytes bigint, keys bigint")
    best = F.max_by(F.struct("records", "bytes", "keys"), F.col("batch_id")).alias("r")
    return rates.groupBy("topic", "hour").agg(best).select(
        "topic", "hour", "r.records", "r.bytes", "r.keys")


def run_rate_monitor(source: DataFrame, run_dir: str) -> DataFrame:
    """Drain a wire-log stream through the monitor and return the current rate table."""
    query = (source.writeStream.foreachBatch(RateSink(run_dir))
             .option("checkpointLocation", f"{run_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_rates(source.sparkSession, run_dir)
