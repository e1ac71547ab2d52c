"""Getting consumers going again: restart deadlines, guarded restarts, repaired output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.timecols import epoch_micros
from streamledger.operators.ordered import basis_splits, running_total
from streamledger.operators.positions import GROUP_PARTITION, PARTITION, current_commits, log_heads
from streamledger.operators.records import accepted_records, decodable, decode_records, is_poison
from streamledger.operators.retention import segment_ends
from streamledger.sources.wire import IDENTITY

RECORD = ["group_id", *IDENTITY]
COUNTED = ["msg_key", "msg_value", "running_count"]


def restart_deadlines(progress: DataFrame, log: DataFrame, topics: DataFrame) -> DataFrame:
    """The last moment at which each group can restart each partition without a loss.

    That is when retention may first delete a segment that holds an unread record.  Null
    where nothing is unread or the topic's records never expire.
    """
    commits = current_commits(progress).select(*GROUP_PARTITION, "next_offset")
    deletes = (F.col("retention_ms") != -1) & F.col("cleanup_policy").contains("delete")
    keeps = topics.select("topic", F.when(deletes, F.col("retention_ms") * 1000).alias("keep_us"))
    unread = (commits.join(segment_ends(log, topics), PARTITION)
              .filter(F.col("last_offset") >= F.col("next_offset"))
              .groupBy(*GROUP_PARTITION).agg(F.min("max_ts").alias("oldest")))
    return (commits.join(keeps, "topic").join(unread, GROUP_PARTITION, "left")
            .select(*GROUP_PARTITION, "next_offset",
                    F.timestamp_micros(epoch_micros("oldest") + F.col("keep_us")).alias("restart_by")))


def restart_positions(consumers: DataFrame, progress: DataFrame, heads: DataFrame,
                      retained: DataFrame, skip_lost: bool = False) -> DataFrame:
    """Where each group would restart each partition, and whether its start is refused.

    A group is refused as a whole when retention removed offsets that it has not read on any
    partition; ``lost`` says how many.  With ``skip_lost`` it goes on at the first retained one.
    """
    firsts = retained.groupBy(*PARTITION).agg(F.min("log_offset").alias("first"))
    subscribed = consumers.select("group_id", "topic", "start_policy").distinct()
    rows = (subscribed.join(log_heads(heads), "topic").join(firsts, PARTITION, "left")
            .join(current_commits(progress).select(*GROUP_PARTITION, "batch_id", "next_offset"),
                  GROUP_PARTITION, "left")
            .withColumn("earliest", F.coalesce("first", "end_offset"))
            .withColumn("lost", F.greatest(F.lit(0), F.coalesce(F.col("earliest") - F.col("next_offset"),
                                                                F.lit(0)))))
    refused = rows.groupBy("group_id").agg((F.max("lost") > 0).alias("refused"))
    start = (F.when(F.col("next_offset").between(F.col("earliest"), F.col("end_offset")), F.col("next_offset"))
             .when(F.col("next_offset").isNull() & (F.col("start_policy") == "latest"), F.col("end_offset"))
             .otherwise(F.col("earliest")))
    return rows.join(refused, "group_id").select(
        *GROUP_PARTITION, "batch_id", "next_offset", "end_offset", "lost", start.alias("start_offset"),
        (F.lit(False) if skip_lost else F.col("refused")).alias("refused"))


def caught_up(positions: DataFrame, read: DataFrame, commits: DataFrame) -> DataFrame:
    """How each group's restart went: what its batches read and where it stands now.

    ``read`` has the ``records`` per group and partition, ``commits`` what the batches committed.
    """
    newest = commits.groupBy(*GROUP_PARTITION).agg(F.max("batch_id").alias("newest"))
    return (positions.join(read, GROUP_PARTITION, "left").join(newest, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION, F.when(F.col("refused"), "refused").otherwise("ran").alias("outcome"),
        F.when(~F.col("refused"), F.col("start_offset")).alias("start_offset"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.when(F.col("refused"), F.col("next_offset")).otherwise(F.col("end_offset")).alias("next_offset"),
        (F.coalesce("newest", "batch_id", F.lit(-1)) + 1).alias("batch_id"), "lost"))


def repaired_sink(delivered: DataFrame, log: DataFrame) -> DataFrame:
    """Every message a group should have delivered, once, with its right running count.

    Covers each partition from the group's first to its last delivered offset that the log
    holds.  ``change`` says whether the sink had the row (kept), had it with other values
    (corrected) or lacked it (added).
    """
    window = (delivered.select(*RECORD).join(log.select(*IDENTITY), IDENTITY, "left_semi")
              .groupBy(*GROUP_PARTITION).agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")))
    due = (decode_records(decodable(log)).filter(F.col("reason").isNull() & ~is_poison())
           .join(window, PARTITION).filter(F.col("log_offset").between(F.col("lo"), F.col("hi")))
           .select(*RECORD, "msg_key", "msg_value"))
    counted = running_total(due, GROUP_PARTITION, ["log_offset"], "running_count",
                            splits=basis_splits(log, ["log_offset"]))
    held = delivered.select(*RECORD, F.struct(*COUNTED).alias("held")).distinct()
    agrees = F.coalesce(F.col("held").eqNullSafe(F.struct(*COUNTED)), F.lit(False))
    return (counted.join(held, RECORD, "left").groupBy(*RECORD, *COUNTED)
            .agg(F.max(agrees).alias("kept"), F.count("held").alias("versions"))
            .select(*RECORD, *COUNTED, F.when(F.col("kept"), "kept").when(F.col("versions") > 0, "corrected")
                    .otherwise("added").alias("change")))


def removed_rows(delivered: DataFrame, repaired: DataFrame) -> DataFrame:
    """The delivered rows that a repair takes out: wrong, unexpected, and all but one copy."""
    right = repaired.select(*RECORD, F.struct(*COUNTED).alias("right"))
    agrees = F.coalesce(F.col("right").eqNullSafe(F.struct(*COUNTED)), F.lit(False))
    copy = Window.partitionBy(*RECORD).orderBy(F.desc("agrees"), "written_ts", "batch_id")
    return (delivered.join(right, RECORD, "left").withColumn("agrees", agrees)
            .withColumn("copy", F.row_number().over(copy))
            .filter(~F.col("agrees") | (F.col("copy") > 1)).select(*delivered.columns))


def checked_state(saved: DataFrame, progress: DataFrame, log: DataFrame) -> DataFrame:
    """What a keyed counter saved against what the log holds up to its committed offsets.

    ``saved`` has group_id, topic, part_id, msg_key and record_count.  One row per key that either
    side knows, with both counts and the ``change`` that the saved state needs.
    """
    key = [*GROUP_PARTITION, "msg_key"]
    reached = current_commits(progress).select(*GROUP_PARTITION, "next_offset").join(
        saved.select("group_id").distinct(), "group_id")
    counted = (accepted_records(decode_records(decodable(log))).join(reached, PARTITION)
               .filter("log_offset < next_offset").groupBy(*key).agg(F.count("*").alias("counted")))
    # A null key is a key like any other, so both sides are laid together instead of joined.
    sides = (saved.select(*key, F.col("record_count").alias("saved_count")).distinct()
             .unionByName(counted, allowMissingColumns=True)
             .groupBy(*key).agg(F.max("saved_count").alias("saved_count"), F.max("counted").alias("counted")))
    return sides.select(*key, "saved_count", F.coalesce("counted", F.lit(0)).alias("record_count"),
                        F.when(F.col("saved_count").isNull(), "added").when(F.col("counted").isNull(), "removed")
                        .when(F.col("saved_count") == F.col("counted"), "kept").otherwise("corrected").alias("change"))
