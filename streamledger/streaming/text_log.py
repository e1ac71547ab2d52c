"""Text output that the counting stream stores itself: one numbered log file per partition.

A log file is a folder of text files, as Spark writes them, under the batch that wrote it.
Each line carries its number before a tab, so it has its place whatever file it is in.  A
record that lands late moves the lines behind it; the batch writes those again, and of
several versions of a line the newest holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators.counting import OFFSET_ORDER
from streamledger.operators.render import numbered_lines
from streamledger.streaming.counting import CountingConfig, CountingRun, CountingSink
from streamledger.streaming.tables import batch_path, read_if_exists


class TextLogSink:
    """``foreachBatch`` handler: counts per partition, then writes the batch's lines.

    A replayed batch overwrites both the counts and the lines of its first attempt.
    """

    def __init__(self, run_dir: str, group_id: str) -> None:
        self.counter = CountingSink(run_dir, CountingConfig(
            scope="partition", poison_mode="ordinary", order=tuple(OFFSET_ORDER)))
        self.lines_dir, self.group_id = f"{run_dir}/lines", group_id

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counter(batch_df, batch_id)
        written = CountingRun(self.counter.run_dir, scope="partition").counted(batch_df.sparkSession, changed_by=batch_id)
        lines = numbered_lines(written.filter(F.col("kind") == "out"), self.group_id)
        (lines.sortWithinPartitions("sink_id", "line_no")
         .select("sink_id", F.concat_ws("\t", "line_no", "line").alias("value"))
         .write.mode("overwrite").partitionBy("sink_id").text(batch_path(self.lines_dir, batch_id)))


def read_text_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """All lines stored so far: sink_id, line_no (from 1 without gaps) and line."""
    records = read_if_exists(spark, f"{run_dir}/records")
    if records is None or not records.filter("kind = 'out'").limit(1).count():
        # No batch has brought a record yet, so there is no log either.
        return spark.createDataFrame([], "sink_id string, line_no bigint, line string")
    stored = (spark.read.schema("value string, batch_id bigint, sink_id string")
              .text(f"{run_dir}/lines"))
    number = F.substring_index("value", "\t", 1)
    return (stored.select("sink_id", number.cast("bigint").alias("line_no"), "batch_id",
                          F.expr("substring(value, instr(value, '\t') + 1)").alias("line"))
            .groupBy("sink_id", "line_no").agg(F.max_by("line", "batch_id").alias("line")))


def write_text_log(source: DataFrame, run_dir: str, group_id: str) -> DataFrame:
    """Drain a stream of wire records into text logs; the same ``run_dir`` resumes."""
    (source.writeStream.foreachBatch(TextLogSink(run_dir, group_id))
     .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    return read_text_log(source.sparkSession, run_dir)
