"""Per-batch tables: written by batch id, read back whole or for one batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one batch's rows of a table."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """All batches of a table (with a ``batch_id`` column), optionally only earlier ones."""
    df = read_if_exists(spark, table_dir)
    if df is not None and before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def write_by_topic(rows: DataFrame, table_dir: str, mode: str) -> None:
    """Write a log table in one folder per topic, the topic itself staying a text column.

    Spark reads folder names back as numbers where they look like numbers, and an empty
    name as null, so the folders are named by a column of their own.
    """
    (rows.withColumn("topic_folder", F.concat(F.lit("topic_"), "topic"))
     .write.mode(mode).partitionBy("topic_folder").parquet(table_dir))
