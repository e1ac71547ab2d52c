"""A global running count that stays exact however late records land.

Accepted records are stored by the day of their append time, with their place within the
day.  A record that lands late rewrites only its own day; the days after it get their new
counts from the small table of day totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.functions.timecols import utc_day
from streamledger.operators.counting import ARRIVAL_ORDER
from streamledger.operators.ordered import running_total
from streamledger.operators.records import decode_records, is_poison
from streamledger.sources.wire import IDENTITY
from streamledger.streaming.tables import batch_path, read_batches, write_batch

STORED = ["day", *IDENTITY, "ts", "landing_no", "msg_key", "msg_value"]


class LateTolerantCounter:
    """``foreachBatch`` handler for wire records with the ``landing_no`` that brought them.

    Of several rows with one identity the one with the smallest landing holds, so landings
    must come in order.  A replayed batch overwrites what its first attempt left.
    """

    def __init__(self, run_dir: str) -> None:
        self.days_dir, self.totals_dir, self.reject_dir = (
            f"{run_dir}/{name}" for name in ("days", "totals", "rejects"))

    def _unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose identity no earlier batch brought; only the batch's offset range is read back."""
        lowest, highest = rows.agg(F.min("log_offset"), F.max("log_offset")).first()
        for table in (self.days_dir, self.reject_dir):
            earlier = read_batches(rows.sparkSession, table, before=batch_id)
            if earlier is not None and lowest is not None:
                seen = earlier.filter(F.col("log_offset").between(lowest, highest)).select(*IDENTITY)
                rows = rows.join(seen, IDENTITY, "left_anti")
        return rows

    def _days(self, spark: SparkSession, before: int | None = None) -> tuple[DataFrame, DataFrame] | None:
        """The newest version of every day's rows, and the days with their totals."""
        totals, rows = (read_batches(spark, d, before) for d in (self.totals_dir, self.days_dir))
        if totals is None or rows is None:
            return None
        newest = totals.groupBy("day").agg(F.max_by("records", "batch_id").alias("records"),
                                           F.max("batch_id").alias("batch_id"))
        return rows.join(newest.select("day", "batch_id"), ["day", "batch_id"]), newest

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        rest = [c for c in batch_df.columns if c not in IDENTITY]
        first = (batch_df.groupBy(*IDENTITY).agg(F.min_by(F.struct(*rest), "landing_no").alias("row"))
                 .select(*IDENTITY, "row.*"))
        fresh = decode_records(self._unseen(first, batch_id)).withColumn("day", utc_day("ts")).persist()
        try:
            write_batch(fresh.filter("reason is not null").select(
                *IDENTITY, "ts", "landing_no", "raw_key", "raw_value", "reason"), self.reject_dir, batch_id)
            rows = fresh.filter("reason is null").select(*STORED)
            earlier = self._days(spark, before=batch_id)
            if earlier is not None:
                rows = rows.unionByName(earlier[0].join(rows.select("day").distinct(), "day", "left_semi")
                                        .select(*STORED))
            write_batch(running_total(rows, ["day"], ARRIVAL_ORDER, "place"), self.days_dir, batch_id)
        finally:
            fresh.unpersist()
        written = spark.read.parquet(batch_path(self.days_dir, batch_id))
        write_batch(written.groupBy("day").agg(F.count("*").alias("records")), self.totals_dir, batch_id)

    def counted(self, spark: SparkSession) -> DataFrame:
        """All accepted records with their running count, poison included."""
        found = self._days(spark)
        if found is None:
            return spark.createDataFrame([], (
                "topic string, part_id int, log_offset long, landing_no long, msg_key int, msg_value int, "
                "running_count long"))
        rows, days = found
        ahead = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        bases = days.select("day", F.coalesce(F.sum("records").over(ahead), F.lit(0)).alias("before"))
        return rows.join(bases, "day").select(*IDENTITY, "landing_no", "msg_key", "msg_value",
                                              (F.col("before") + F.col("place")).alias("running_count"))

    def output(self, spark: SparkSession) -> DataFrame:
        return self.counted(spark).filter(~is_poison())

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.counted(spark).filter(is_poison())


def count_landings(source: DataFrame, run_dir: str) -> LateTolerantCounter:
    """Drain a stream of landed records into the counter; the same ``run_dir`` resumes."""
    counter = LateTolerantCounter(run_dir)
    (source.writeStream.foreachBatch(counter).option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return counter
