"""The wire schema of a keyed message log and its batch and streaming readers.

A log record is identified by ``(topic, part_id, log_offset)``.  Key and value
travel as bytes.  The columns mirror Spark's Kafka source, renamed so that none
is an SQL keyword; :func:`kafka_wire_stream` maps a Kafka topic onto them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamledger.sources.tables import read_table

IDENTITY = ["topic", "part_id", "log_offset"]

WIRE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("part_id", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("ts", TimestampType()),
    StructField("create_ts", TimestampType()),
    StructField("raw_key", BinaryType()),
    StructField("raw_value", BinaryType()),
])

WIRE_COLUMNS = [f.name for f in WIRE_SCHEMA.fields]


def read_wire_log(spark: SparkSession, data_dir: str, name: str = "wire_log",
                  topics: Sequence[str] | None = None) -> DataFrame:
    """Batch read of a log table, optionally restricted to some topics (pushed down)."""
    df = read_table(spark, data_dir, name).select(*WIRE_COLUMNS)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def wire_stream(spark: SparkSession, log_dir: str, file_glob: str | None = None,
                topics: Sequence[str] | None = None,
                max_files_per_trigger: int | None = None,
                table: str | None = None) -> DataFrame:
    """A streaming read of a Parquet log folder with the fixed wire schema.

    New files are picked up as they land.  ``table`` names one table of several in the
    folder, be it a single file or a folder of part files; ``file_glob`` selects files
    by name; ``max_files_per_trigger`` bounds each micro-batch during catch-up.
    """
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern, because a stream cannot start from the plain path of a single file.
    path = f"{log_dir.rstrip('/')}/{table}.parque[t]" if table else log_dir
    df = reader.parquet(path).select(*WIRE_COLUMNS)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def from_offsets(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep records at or after each partition's start offset (batch or stream).

    ``starts`` has one row per (topic, part_id) with ``start_offset``, for example
    from resolved start positions saved beside a checkpoint.  A partition without a
    start row, such as one added since, is read from its beginning.
    """
    bounds = starts.select("topic", "part_id", "start_offset")
    return (log.join(bounds, ["topic", "part_id"], "left")
            .filter(F.col("start_offset").isNull() | (F.col("log_offset") >= F.col("start_offset")))
            .drop("start_offset")
            .select(*WIRE_COLUMNS))


def kafka_wire_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      fail_on_data_loss: bool = True) -> DataFrame:
    """Read Kafka topics as a stream projected onto the wire schema.

    Needs the Spark Kafka connector on the classpath.  Kafka has no separate
    producer time column, so ``create_ts`` carries the record timestamp.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_to_wire(reader.load())


def kafka_to_wire(kafka_df: DataFrame) -> DataFrame:
    """Project rows shaped like Spark's Kafka source onto the wire schema."""
    return kafka_df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("part_id"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").alias("ts"),
        F.col("timestamp").alias("create_ts"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
    )
