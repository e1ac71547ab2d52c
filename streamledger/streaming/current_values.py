"""The current value of every key of a changelog, kept by a stream.

The last record of a key decides, wherever and whenever it lands; a null value deletes the
key.  The stored table keeps a deleted key's last record too, so that an older record which
lands later does not revive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators.records import decode_records
from streamledger.sources.wire import IDENTITY
from streamledger.streaming.tables import batch_path, read_batches, read_if_exists, write_batch

ORDER = ["ts", "part_id", "log_offset"]


class CurrentValues:
    """``foreachBatch`` handler: each batch writes the next version of the table, then its rejects.

    A replayed batch starts from the version before it and writes the same rows again.  The
    table has one row per key, and a batch is reduced to that before it meets the table.
    """

    def __init__(self, run_dir: str) -> None:
        self.table_dir, self.reject_dir = f"{run_dir}/values", f"{run_dir}/rejects"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch_df)
        usable = F.col("msg_key").isNotNull() & (F.col("raw_value").isNull() | F.col("msg_value").isNotNull())
        rows = decoded.filter(usable).select("msg_key", F.struct(*ORDER, "msg_value").alias("last"))
        if batch_id > 0:
            held = read_if_exists(batch_df.sparkSession, batch_path(self.table_dir, batch_id - 1))
            if held is None:
                raise RuntimeError(f"the table after batch {batch_id - 1} is missing in {self.table_dir}")
            rows = rows.unionByName(held)
        write_batch(rows.groupBy("msg_key").agg(F.max("last").alias("last")), self.table_dir, batch_id)
        write_batch(decoded.filter(~usable).select(*IDENTITY, "ts", "raw_key", "raw_value").distinct(),
                    self.reject_dir, batch_id)

    def values(self, spark: SparkSession) -> DataFrame:
        """One row per key that is not deleted, with the record that decided."""
        versions = read_batches(spark, self.table_dir)
        if versions is None:
            return spark.createDataFrame([], "msg_key int, msg_value int, ts timestamp, part_id int, log_offset long")
        newest = versions.agg(F.max("batch_id")).first()[0]
        return (versions.filter(F.col("batch_id") == F.lit(newest)).filter(F.col("last.msg_value").isNotNull())
                .select("msg_key", "last.msg_value", *[f"last.{c}" for c in ORDER]))


def keep_current_values(source: DataFrame, run_dir: str) -> CurrentValues:
    """Drain a stream of one changelog topic into its table; the same ``run_dir`` resumes."""
    table = CurrentValues(run_dir)
    (source.writeStream.foreachBatch(table).option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return table
