"""Replaying past time ranges of the log to consumers that ask for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators.positions import PARTITION, offsets_at
from streamledger.sources.tables import read_table
from streamledger.sources.wire import WIRE_COLUMNS, read_wire_log
from streamledger.streaming.drain import drain
from streamledger.streaming.tables import read_if_exists, write_batch
from streamledger.workspace import new_run_dir

ROWS_PER_FILE = 1_000_000


def replay_ranges(requests: DataFrame, log: DataFrame, heads: DataFrame) -> DataFrame:
    """The offsets that each request (request_id, topic, from_ts, to_ts) means in every partition."""
    times = requests.select("request_id", "topic", F.explode(F.array(
        F.struct(F.lit("start").alias("bound"), F.col("from_ts").alias("at")),
        F.struct(F.lit("stop").alias("bound"), F.col("to_ts").alias("at")))).alias("t")).select("request_id", "topic", "t.*")
    bounds = offsets_at(log, heads, times, ["request_id", "bound"])
    return bounds.groupBy("request_id", *PARTITION).agg(*[
        F.max(F.when(F.col("bound") == b, F.col("log_offset"))).alias(f"{b}_offset") for b in ("start", "stop")])


def replay(requests: DataFrame, log: DataFrame, heads: DataFrame, run_dir: str, files_per_batch: int = 4,
           rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deliver the records of the requested ranges again, byte for byte, each once per request.

    The ranges (``asked``) and their records (``backlog``) are settled once.  A stream then delivers
    the backlog to ``replayed/batch_id=N``, at most ``files_per_batch * rows_per_file`` records at a
    time, and notes each batch's offset ranges in ``ranges``.  Calling this again with the same
    ``run_dir`` goes on where an interrupted replay stopped.  No group's commits are touched.
    Returns one row per request and partition with its range and the records delivered.
    """
    spark = requests.sparkSession
    if read_if_exists(spark, f"{run_dir}/ready") is None:
        replay_ranges(requests, log, heads).write.mode("overwrite").parquet(f"{run_dir}/asked")
        asked = spark.read.parquet(f"{run_dir}/asked").filter("start_offset < stop_offset")
        inside = (F.col("log_offset") >= F.col("start_offset")) & (F.col("log_offset") < F.col("stop_offset"))
        (log.join(asked, PARTITION).filter(inside).select("request_id", *WIRE_COLUMNS).distinct()
         .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(f"{run_dir}/backlog"))
        spark.range(1).write.mode("overwrite").parquet(f"{run_dir}/ready")
    source = (spark.readStream.schema(spark.read.parquet(f"{run_dir}/backlog").schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(f"{run_dir}/backlog"))
    drain(source, run_dir, lambda batch, batch_id: write_batch(batch, f"{run_dir}/replayed", batch_id))
    found = spark.read.schema("request_id bigint, topic string, part_id int, batch_id bigint").parquet(f"{run_dir}/replayed")
    counts = found.groupBy("request_id", *PARTITION).agg(F.count("*").alias("records"))
    return (spark.read.parquet(f"{run_dir}/asked").join(counts, ["request_id", *PARTITION], "left")
            .select("request_id", *PARTITION, "start_offset", "stop_offset", F.coalesce("records", F.lit(0)).alias("records")))


def time_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay what the replay requests ask for."""
    return replay(read_table(spark, data_dir, "replay_requests"), read_wire_log(spark, data_dir),
                  read_table(spark, data_dir, "log_heads"), new_run_dir(spark, "time_range_replay"))


TIME_RANGE_REPLAY_SQL = """
WITH w AS (SELECT DISTINCT topic, part_id, log_offset, ts FROM wire_log),
h AS (SELECT DISTINCT topic, part_id, end_offset FROM log_heads),
b AS (SELECT r.request_id, h.topic, h.part_id,
             coalesce((SELECT min(log_offset) FROM w WHERE w.topic = h.topic AND w.part_id = h.part_id
                       AND w.ts >= r.from_ts), h.end_offset) AS start_offset,
             coalesce((SELECT min(log_offset) FROM w WHERE w.topic = h.topic AND w.part_id = h.part_id
                       AND w.ts >= r.to_ts), h.end_offset) AS stop_offset
      FROM replay_requests r JOIN h ON h.topic = r.topic)
SELECT b.*, (SELECT count(*) FROM w WHERE w.topic = b.topic AND w.part_id = b.part_id
             AND w.log_offset >= b.start_offset AND w.log_offset < b.stop_offset) AS records
FROM b
"""
