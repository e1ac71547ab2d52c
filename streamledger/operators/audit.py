"""Reconciling what a consumer wrote with the log it read.

The sink of a counting group is at-least-once when a batch is replayed after a
failed commit.  These operators find what was lost, replayed or invented, check
claimed counts against the log, and repair the sink into one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.functions.timecols import epoch_micros
from streamledger.operators.ordered import basis_splits, running_total
from streamledger.operators.records import decodable, decode_records, dedup_identities, is_poison
from streamledger.sources.wire import IDENTITY

PARTITION = ["topic", "part_id"]
SINK_COLUMNS = ["group_id", "batch_id", "topic", "part_id", "log_offset", "msg_key",
                "msg_value", "running_count", "written_ts"]


def _countable(log: DataFrame) -> DataFrame:
    """Decoded log identities with a flag: accepted and not poison."""
    decoded = decode_records(decodable(log))
    return decoded.select(*IDENTITY, (F.col("reason").isNull() & ~is_poison()).alias("countable"))


def _delivered_start(delivered_ids: DataFrame, log_ids: DataFrame) -> DataFrame:
    """Per partition: smallest and largest delivered offset that exists in the log."""
    return (delivered_ids.join(log_ids, IDENTITY, "left_semi")
            .groupBy(*PARTITION)
            .agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")))


def delivery_audit(delivered: DataFrame, log: DataFrame) -> DataFrame:
    """Label every record delivered once, duplicated, missing or unexpected."""
    times = delivered.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("times"))
    records = _countable(log)
    window = _delivered_start(times.select(*IDENTITY), records.select(*IDENTITY))
    source = (records.filter("countable").join(window, PARTITION)
              .filter(F.col("log_offset").between(F.col("lo"), F.col("hi")))
              .select(*IDENTITY, F.lit(True).alias("in_source")))
    joined = source.join(times, IDENTITY, "full_outer")
    status = (F.when(F.col("in_source").isNull(), F.lit("unexpected"))
              .when(F.col("times").isNull(), F.lit("missing"))
              .when(F.col("times") == 1, F.lit("once"))
              .otherwise(F.lit("duplicated")))
    return joined.select(*IDENTITY, F.coalesce("times", F.lit(0)).cast("bigint").alias("times"),
                         status.alias("status"))


def count_drift(delivered: DataFrame, log: DataFrame) -> DataFrame:
    """Claimed running counts against the count each partition's log implies."""
    claims = delivered.select(*IDENTITY, F.col("running_count").alias("claimed")).distinct()
    records = _countable(log)
    starts = _delivered_start(claims.select(*IDENTITY), records.select(*IDENTITY))
    scoped = (records.join(starts, PARTITION)
              .filter(F.col("log_offset") >= F.col("lo"))
              .select(*IDENTITY, F.col("countable").cast("int").alias("add")))
    expected = running_total(scoped, PARTITION, ["log_offset"], "expected", value="add",
                             splits=basis_splits(log, ["log_offset"]))
    return (claims.join(expected.select(*IDENTITY, "expected"), IDENTITY)
            .select(*IDENTITY, "claimed", "expected",
                    (F.col("claimed") - F.col("expected")).alias("drift")))


def replayed_batches(delivered: DataFrame) -> DataFrame:
    """Sink batches in which some record identity was written more than once."""
    per_identity = delivered.groupBy("group_id", "batch_id", *IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_identity.groupBy("group_id", "batch_id")
            .agg(F.sum("copies").alias("rows"),
                 F.count_if(F.col("copies") > 1).alias("replayed"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("extra"))
            .filter(F.col("replayed") > 0))


def upsert_by_identity(sink: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """One row per (group_id, identity): the latest written, then highest batch and count.

    Merging the same or older rows again leaves the table unchanged.
    """
    rows = sink if incoming is None else sink.unionByName(incoming)
    latest = F.max(F.struct("written_ts", "batch_id", "running_count", "msg_key",
                            "msg_value")).alias("w")
    return (rows.groupBy("group_id", *IDENTITY).agg(latest)
            .select("group_id", "w.batch_id", *IDENTITY, "w.msg_key", "w.msg_value",
                    "w.running_count", "w.written_ts"))


def latency_quantiles(delivered: DataFrame, log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Append-to-write latency quantiles (seconds) per sink partition.

    ``percentile_approx`` keeps a bounded digest per group, so the rank error is
    at most 1 / accuracy of the rows whatever the group size.
    """
    appended = dedup_identities(log.select(*IDENTITY, "ts"))
    lat = (delivered.select(*IDENTITY, "written_ts").join(appended, IDENTITY)
           .select(*PARTITION, ((epoch_micros("written_ts") - epoch_micros("ts")) / 1e6)
                   .alias("latency")))
    return (lat.groupBy(*PARTITION)
            .agg(F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("q"),
                 F.max("latency").alias("max_s"))
            .select(*PARTITION, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_s"))


# Output-file lines: '[yyyy-MM-dd HH:mm:ss,SSS]: ' then the message.
_STAMP = r"\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]: "
COUNT_LINE = r"\A" + _STAMP + r"Count = (-?[0-9]+)\z"
RECORD_LINE = r"\A" + _STAMP + r"(.+): +(null|-?[0-9]+) -> +(-?[0-9]+)\z"


def _canonical_int(text):
    """Decimal text without leading zeros, so equal numbers compare equal as text."""
    return F.regexp_replace(text, r"\A(-?)0+(?=[0-9])", "$1")


def output_log_check(lines: DataFrame) -> DataFrame:
    """Parse a counter's text output and check each count against its record's value."""
    parsed = lines.select(
        "sink_id", "line_no",
        F.when(F.col("line").rlike(COUNT_LINE), F.lit("count"))
        .when(F.col("line").rlike(RECORD_LINE), F.lit("record"))
        .otherwise(F.lit("bad")).alias("kind"),
        F.regexp_extract("line", COUNT_LINE, 1).alias("n"),
        F.regexp_extract("line", RECORD_LINE, 3).alias("value"))
    counts = (parsed.filter(F.col("kind") == "count")
              .select("sink_id", (F.col("line_no") + 1).alias("line_no"),
                      _canonical_int(F.col("n")).alias("n")))
    records = parsed.filter(F.col("kind") == "record").select(
        "sink_id", "line_no", _canonical_int(F.col("value")).alias("value"))
    paired = (records.join(counts, ["sink_id", "line_no"])
              .groupBy("sink_id")
              .agg(F.count(F.lit(1)).alias("paired"),
                   F.count_if(F.col("n") == F.col("value")).alias("matched"),
                   F.min(F.when(F.col("n") != F.col("value"), F.col("line_no")))
                   .alias("first_mismatch")))
    tallies = parsed.groupBy("sink_id").agg(
        F.count_if(F.col("kind") == "count").alias("count_lines"),
        F.count_if(F.col("kind") == "record").alias("record_lines"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"))
    return (tallies.join(paired, "sink_id", "left")
            .select("sink_id", "count_lines", "record_lines", "bad_lines",
                    F.coalesce("paired", F.lit(0)).cast("bigint").alias("paired"),
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    "first_mismatch"))
