"""Data-quality checks on landed log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.timecols import epoch_micros
from streamledger.operators.ordered import basis_splits, max_before, previous_row
from streamledger.operators.records import brief, dedup_identities
from streamledger.sources.wire import IDENTITY

PARTITION = ["topic", "part_id"]


def late_producers(log: DataFrame, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Records whose producer time lags append time by more than the threshold, or leads it."""
    delay = epoch_micros("ts") - epoch_micros("create_ts")
    kind = (F.when(F.col("delay_us") > threshold_us, F.lit("late"))
            .when(F.col("delay_us") < 0, F.lit("ahead")))
    return (dedup_identities(log.select(*IDENTITY, "ts", "create_ts")).withColumn("delay_us", delay)
            .withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select(*IDENTITY, "ts", "create_ts", "delay_us", "kind"))


def producer_retries(log: DataFrame) -> DataFrame:
    """Records repeating the previous record of their partition: same key, value, producer time."""
    records = dedup_identities(log.select(*IDENTITY, "create_ts", brief("raw_key"), brief("raw_value")))
    with_prev = previous_row(records, PARTITION, ["log_offset"],
                             ["raw_key", "raw_value", "create_ts"],
                             splits=basis_splits(log, ["log_offset"]))
    same = (F.col("prev_log_offset").isNotNull()
            & F.col("raw_key").eqNullSafe(F.col("prev_raw_key"))
            & F.col("raw_value").eqNullSafe(F.col("prev_raw_value"))
            & (F.col("create_ts") == F.col("prev_create_ts")))
    return with_prev.filter(same).select(
        *IDENTITY, F.col("prev_log_offset").alias("original_offset"))


def landing_duplicates(log: DataFrame) -> DataFrame:
    """Identities that landed more than once, and whether all their copies agree.

    Two hash aggregations, both partial: rows per distinct row version (nulls
    compare equal), then copies and versions per identity; copies agree exactly
    when there is one version.  Long payloads are compared by their digests.
    """
    fields = ["ts", "create_ts", brief("raw_key"), brief("raw_value")]
    versions = log.groupBy(*IDENTITY, *fields).agg(F.count(F.lit(1)).alias("rows"))
    return (versions.groupBy(*IDENTITY)
            .agg(F.sum("rows").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") > 1)
            .select(*IDENTITY, "copies", (F.col("versions") == 1).alias("identical")))


def wire_violations(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Rows breaking the topic catalogue or log rules, first failing check as reason."""
    rows = log.select(*IDENTITY, "ts", "create_ts", brief("raw_key"), brief("raw_value")).distinct()
    catalogue = topics.select("topic", "partitions", F.lit(True).alias("known"))
    same_identity = Window.partitionBy(*IDENTITY)
    checked = (rows.join(catalogue, "topic", "left")
               .withColumn("versions", F.count(F.lit(1)).over(same_identity)))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_topic"))
              .when((F.col("part_id") < 0) | (F.col("part_id") >= F.col("partitions")),
                    F.lit("bad_partition"))
              .when(F.col("log_offset") < 0, F.lit("bad_offset"))
              .when(F.col("versions") > 1, F.lit("conflict")))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*IDENTITY, "ts", "reason").distinct())


# Rows per file are numbered below this; file numbers go in the bits above it.
_ROWS_PER_FILE = 1 << 40


def landing_positions(landed: DataFrame) -> DataFrame:
    """Identity plus a landing position: file order (modification time, path), then row.

    Expects the identity, ``ts``, and the ``_metadata`` columns
    ``file_modification_time``, ``file_path`` and ``row_index`` selected as
    ``landed_ts``, ``landed_file`` and ``landed_row``.
    Each identity keeps its first landing; later copies are re-deliveries.
    """
    # One row per landed file: numbering them in one task is bounded by the listing.
    files = (landed.select("landed_ts", "landed_file").distinct()
             .withColumn("file_no", F.row_number().over(
                 Window.orderBy("landed_ts", "landed_file")) - 1))
    positioned = (landed.join(files, ["landed_ts", "landed_file"])
                  .withColumn("landing_pos", F.col("file_no") * _ROWS_PER_FILE
                              + F.col("landed_row")))
    return positioned.groupBy(*IDENTITY, "ts").agg(F.min("landing_pos").alias("landing_pos"))


def late_arrivals(positions: DataFrame) -> DataFrame:
    """Records that landed after a higher offset of their partition had already landed.

    ``offsets_behind`` is how far below the highest earlier-landed offset the record
    sits: the reorder distance a consumer counting in offset order must absorb.
    """
    with_max = max_before(positions, PARTITION, ["landing_pos"], "log_offset",
                          "max_offset_before", basis=F.col("landing_pos"))
    return (with_max.filter(F.col("max_offset_before") > F.col("log_offset"))
            .select(*IDENTITY, "landing_pos", "max_offset_before",
                    (F.col("max_offset_before") - F.col("log_offset")).alias("offsets_behind")))


def reorder_needs(positions: DataFrame) -> DataFrame:
    """Per topic: records, late arrivals, and the window that would reorder them all.

    ``max_offsets_behind`` is the largest distance below the highest offset of the
    partition landed before; ``max_seconds_behind`` the largest append-time lag
    behind the newest record of the partition landed before.  A consumer that
    holds records back by that many offsets (or seconds) counts every record in
    offset (or time) order.
    """
    timed = positions.withColumn("ts_us", F.unix_micros("ts"))
    with_offset = max_before(timed, PARTITION, ["landing_pos"], "log_offset", "max_offset_before",
                             basis=F.col("landing_pos"))
    both = max_before(with_offset, PARTITION, ["landing_pos"], "ts_us", "max_ts_before",
                      basis=F.col("landing_pos"))
    behind = F.greatest(F.col("max_offset_before") - F.col("log_offset"), F.lit(0))
    lag_s = F.greatest((F.col("max_ts_before") - F.col("ts_us")) / 1e6, F.lit(0.0))
    return (both.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("max_offset_before") > F.col("log_offset"))
                 .alias("late_records"),
                 F.coalesce(F.max(behind), F.lit(0)).cast("bigint").alias("max_offsets_behind"),
                 F.coalesce(F.max(lag_s), F.lit(0.0)).alias("max_seconds_behind")))
