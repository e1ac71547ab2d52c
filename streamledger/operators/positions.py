"""Positions in a log: bounds, holes, consumer commits, lag and start offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.operators.ordered import basis_splits, previous_row
from streamledger.operators.records import dedup_identities, known_size

PARTITION = ["topic", "part_id"]
GROUP_PARTITION = ["group_id", "topic", "part_id"]


def offset_bounds(log: DataFrame) -> DataFrame:
    """Earliest and latest (exclusive) offset and record count of each partition."""
    return (dedup_identities(log.select("topic", "part_id", "log_offset"))
            .groupBy(*PARTITION)
            .agg(F.min("log_offset").alias("earliest"),
                 (F.max("log_offset") + 1).alias("latest"),
                 F.count(F.lit(1)).alias("records")))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Every maximal run of missing offsets between two present offsets."""
    offsets = dedup_identities(log.select("topic", "part_id", "log_offset"))
    with_prev = previous_row(offsets, PARTITION, ["log_offset"], [],
                             splits=basis_splits(log, ["log_offset"]))
    return (with_prev.filter(F.col("log_offset") - F.col("prev_log_offset") > 1)
            .select(*PARTITION,
                    (F.col("prev_log_offset") + 1).alias("gap_start"),
                    (F.col("log_offset") - 1).alias("gap_end"),
                    (F.col("log_offset") - F.col("prev_log_offset") - 1).alias("size")))


def log_heads(heads: DataFrame) -> DataFrame:
    """One head row per partition (repeated copies collapse)."""
    return heads.dropDuplicates(PARTITION).select(*PARTITION, "end_offset")


def offsets_at(log: DataFrame, heads: DataFrame, times: DataFrame, keys: list[str]) -> DataFrame:
    """The first offset at or after given times, in every partition of their topics.

    ``times`` has ``topic``, ``at`` and columns ``keys`` that tell its rows apart.  Where no record
    is that late, or ``at`` is null, the offset is the partition's end.  Each task finds its own first
    offsets, so a partition that holds most records is no burden.
    """
    later = log.select(*PARTITION, "log_offset", "ts").join(times, "topic").filter(F.col("ts") >= F.col("at"))
    firsts = later.groupBy(*keys, *PARTITION).agg(F.min("log_offset").alias("log_offset"))
    return (times.join(log_heads(heads), "topic").join(firsts, [*keys, *PARTITION], "left")
            .select(*keys, *PARTITION, F.coalesce("log_offset", "end_offset").alias("log_offset")))


def current_commits(progress: DataFrame) -> DataFrame:
    """Each group's current commit per partition: highest batch_id, then next_offset.

    Also counts the distinct batch ids committed for the partition.  Both steps are
    partial aggregations, so merging commits in any order, or twice, gives the
    same table.
    """
    per_batch = (progress.groupBy(*GROUP_PARTITION, "batch_id")
                 .agg(F.max(F.struct("next_offset", "committed_ts")).alias("best")))
    return (per_batch.groupBy(*GROUP_PARTITION)
            .agg(F.max(F.struct("batch_id", "best")).alias("cur"),
                 F.count(F.lit(1)).alias("commits"))
            .select(*GROUP_PARTITION,
                    F.col("cur.batch_id").alias("batch_id"),
                    F.col("cur.best.next_offset").alias("next_offset"),
                    F.col("cur.best.committed_ts").alias("committed_ts"),
                    "commits"))


def consumer_lag(progress: DataFrame, heads: DataFrame, log: DataFrame) -> DataFrame:
    """Offsets and records between each group's current commit and the log's end."""
    commits = current_commits(progress).select(*GROUP_PARTITION, "next_offset")
    ends = log_heads(heads)
    offsets = dedup_identities(log.select("topic", "part_id", "log_offset"))
    # Each offset is counted once, between the commits around it; a group then adds up
    # the intervals from its own commit on.
    marks = known_size(commits.groupBy(*PARTITION).agg(
        F.array_sort(F.collect_set("next_offset")).alias("marks")))
    passed = F.size(F.filter("marks", lambda mark: mark <= F.col("log_offset")))
    intervals = (offsets.join(marks, PARTITION).groupBy(*PARTITION, passed.alias("passed"))
                 .agg(F.count(F.lit(1)).alias("records")))
    pending = (commits.join(marks, PARTITION)
               .withColumn("own", F.array_position("marks", F.col("next_offset")))
               .join(intervals, PARTITION).filter(F.col("passed") >= F.col("own"))
               .groupBy(*GROUP_PARTITION).agg(F.sum("records").alias("pending")))
    return (commits.join(ends, PARTITION)
            .join(pending, GROUP_PARTITION, "left")
            .select(*GROUP_PARTITION, "next_offset", "end_offset",
                    (F.col("end_offset") - F.col("next_offset")).alias("offset_lag"),
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))


def restart_check(progress: DataFrame, heads: DataFrame, retained_log: DataFrame) -> DataFrame:
    """Status of each group's checkpoint against the retained log: expired, ok or ahead."""
    commits = current_commits(progress).select(*GROUP_PARTITION, "next_offset")
    ends = log_heads(heads)
    firsts = retained_log.groupBy(*PARTITION).agg(F.min("log_offset").alias("first_retained"))
    joined = (commits.join(ends, PARTITION).join(firsts, PARTITION, "left")
              .withColumn("earliest", F.coalesce("first_retained", "end_offset"))
              .withColumn("latest", F.col("end_offset")))
    status = (F.when(F.col("next_offset") < F.col("earliest"), F.lit("expired"))
              .when(F.col("next_offset") > F.col("latest"), F.lit("ahead"))
              .otherwise(F.lit("ok")))
    return joined.select(
        *GROUP_PARTITION, "next_offset", "earliest", "latest", status.alias("status"),
        F.when(F.col("next_offset") < F.col("earliest"),
               F.col("earliest") - F.col("next_offset")).otherwise(F.lit(0))
        .cast("bigint").alias("lost"))


def start_offsets(consumers: DataFrame, progress: DataFrame, heads: DataFrame,
                  log: DataFrame) -> DataFrame:
    """Where each group starts each partition: checkpoint if usable, else its policy."""
    subs = consumers.dropDuplicates(["group_id", "topic"]).select(
        "group_id", "topic", "start_policy")
    ends = log_heads(heads)
    firsts = log.groupBy(*PARTITION).agg(F.min("log_offset").alias("first_offset"))
    commits = current_commits(progress).select(*GROUP_PARTITION, "next_offset")
    rows = (subs.join(ends, "topic").join(firsts, PARTITION, "left")
            .join(commits, GROUP_PARTITION, "left")
            .withColumn("earliest", F.coalesce("first_offset", "end_offset")))
    usable = F.col("next_offset").between(F.col("earliest"), F.col("end_offset"))
    by_policy = F.when(F.col("start_policy") == "latest", F.col("end_offset")).otherwise(
        F.col("earliest"))
    return rows.select(
        *GROUP_PARTITION,
        F.when(F.col("next_offset").isNull(), by_policy)
        .when(usable, F.col("next_offset")).otherwise(F.col("earliest"))
        .cast("bigint").alias("start_offset"),
        F.when(F.col("next_offset").isNull(), F.lit("policy"))
        .when(usable, F.lit("checkpoint")).otherwise(F.lit("reset")).alias("source"))


def backlog(progress: DataFrame, log: DataFrame) -> DataFrame:
    """Records each group still has to read: committed offset up to the log's end."""
    commits = current_commits(progress).select(*GROUP_PARTITION, "next_offset")
    # Rows that every group has read are dropped before payloads are shuffled.
    firsts = known_size(commits.groupBy(*PARTITION).agg(F.min("next_offset").alias("first_needed")))
    needed = log.join(firsts, PARTITION).filter(F.col("log_offset") >= F.col("first_needed"))
    records = dedup_identities(needed.select(*PARTITION, "log_offset", "ts", "raw_key", "raw_value"))
    return (records.join(commits, PARTITION)
            .filter(F.col("log_offset") >= F.col("next_offset"))
            .select("group_id", "topic", "part_id", "log_offset", "ts", "raw_key", "raw_value"))


def commit_regressions(progress: DataFrame) -> DataFrame:
    """Commits whose next_offset is below the previous commit of the same group and partition.

    A backwards move means the group was reset or the log was recreated; records
    between the two offsets are read twice.  Commits are ordered by batch id.
    """
    per_batch = (progress.groupBy(*GROUP_PARTITION, "batch_id")
                 .agg(F.max("next_offset").alias("next_offset")))
    with_prev = previous_row(per_batch, GROUP_PARTITION, ["batch_id"], ["next_offset"],
                             splits=basis_splits(progress, ["batch_id"]))
    return (with_prev.filter(F.col("next_offset") < F.col("prev_next_offset"))
            .select(*GROUP_PARTITION, "batch_id", "next_offset",
                    F.col("prev_batch_id").alias("previous_batch_id"),
                    F.col("prev_next_offset").alias("previous_offset"),
                    (F.col("prev_next_offset") - F.col("next_offset")).alias("rewound")))


def head_consistency(heads: DataFrame, log: DataFrame) -> DataFrame:
    """Each partition's head against its records: ok, behind (head at or below a held
    offset), or missing (records but no head row)."""
    ends = log_heads(heads)
    held = offset_bounds(log)
    joined = ends.join(held, PARTITION, "full_outer")
    status = (F.when(F.col("end_offset").isNull(), F.lit("missing"))
              .when(F.col("latest").isNotNull() & (F.col("end_offset") < F.col("latest")),
                    F.lit("behind"))
              .otherwise(F.lit("ok")))
    return joined.select(*PARTITION, "end_offset", "earliest", "latest",
                         F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                         status.alias("status"))


class ExpiredOffsetsError(RuntimeError):
    """A group's checkpoint points at offsets that retention already removed."""


def guard_restart(status: DataFrame, group_id: str, allow_skip: bool = False) -> DataFrame:
    """Start offsets for one group from :func:`restart_check`, or fail on expired ones.

    Without ``allow_skip`` an expired partition stops the start with an error
    naming the partitions and the records lost.  With it, expired partitions
    restart at their earliest retained offset and the others at their commit.
    Only the group's per-partition status rows reach the driver.
    """
    rows = status.filter(F.col("group_id") == group_id)
    expired = rows.filter(F.col("status") == "expired").select(
        "topic", "part_id", "lost").collect()
    if expired and not allow_skip:
        lost = ", ".join(f"{r.topic}/{r.part_id} ({r.lost} lost)" for r in expired)
        raise ExpiredOffsetsError(f"group {group_id}: checkpoint offsets expired in {lost}")
    return rows.select(
        "group_id", "topic", "part_id",
        F.when(F.col("status") == "expired", F.col("earliest"))
        .otherwise(F.col("next_offset")).alias("start_offset"))
