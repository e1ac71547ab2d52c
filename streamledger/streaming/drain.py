"""Draining a backlog in bounded micro-batches, with the offset ranges of each batch on record.

How much a batch takes is Spark's to decide: ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` on
a log table, ``maxOffsetsPerTrigger`` on a broker's topics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.sources.wire import IDENTITY
from streamledger.streaming.tables import write_batch

RANGES = ("topic string, part_id int, start_offset bigint, end_offset bigint, records bigint, "
          "first_ts timestamp, last_ts timestamp")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition: first offset, the one after the last, identities and time range."""
    return records.select(*IDENTITY, "ts").distinct().groupBy("topic", "part_id").agg(
        F.min("log_offset").alias("start_offset"), (F.max("log_offset") + 1).alias("end_offset"),
        F.count("*").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def drain(source: DataFrame, run_dir: str, handle: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Take all that is available from a stream of wire records, batch by batch, then stop.

    ``handle(batch, batch_id)`` gets each batch before its ranges are written to
    ``ranges/batch_id=N``; it must cope with a batch that comes again after a crash.  The same ``run_dir``
    resumes after the last finished batch.  Returns the ranges of all batches so far.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        if handle is not None:
            handle(batch, batch_id)
        write_batch(offset_ranges(batch), f"{run_dir}/ranges", batch_id)

    (source.writeStream.foreachBatch(take).option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return source.sparkSession.read.schema(f"{RANGES}, batch_id bigint").parquet(f"{run_dir}/ranges")
