"""Reports over the log table itself: positions, segments, retention, quality, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators import positions, quality, records, retention, skew
from streamledger.plans.common import RETENTION_AS_OF, SQL_ACCEPTED, SQL_DECODED_LOG
from streamledger.sources.tables import read_table
from streamledger.sources.wire import read_wire_log
from streamledger.workspace import new_run_dir


def offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and exclusive latest offset of every partition, with its record count."""
    return positions.offset_bounds(read_wire_log(spark, data_dir))


OFFSET_BOUNDS_SQL = """
SELECT topic, part_id, min(log_offset) AS earliest, max(log_offset) + 1 AS latest,
       count(DISTINCT log_offset) AS records
FROM wire_log GROUP BY topic, part_id
"""


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence between its first and last record."""
    return positions.offset_gaps(read_wire_log(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, part_id, log_offset FROM wire_log),
p AS (SELECT *, lag(log_offset) OVER (PARTITION BY topic, part_id ORDER BY log_offset) AS prev
      FROM o)
SELECT topic, part_id, prev + 1 AS gap_start, log_offset - 1 AS gap_end,
       log_offset - prev - 1 AS size
FROM p WHERE log_offset - prev > 1
"""


def segment_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's time segments: offsets, records, time range and bytes."""
    return retention.segment_inventory(read_wire_log(spark, data_dir),
                                       read_table(spark, data_dir, "topics"))


SEGMENT_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log)
SELECT r.topic, r.part_id, CAST(floor(epoch_ms(r.ts) / t.segment_ms) AS BIGINT) AS segment,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS records,
       min(ts) AS min_ts, max(ts) AS max_ts,
       CAST(sum(coalesce(octet_length(raw_key), 0) + coalesce(octet_length(raw_value), 0))
            AS BIGINT) AS bytes
FROM r JOIN topics t USING (topic)
GROUP BY ALL
"""

_SQL_SEGMENT_FLAGS = """
r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log),
s AS (
  SELECT r.topic, r.part_id, floor(epoch_ms(r.ts) / t.segment_ms) AS segment,
         count(*) AS records, max(r.ts) AS max_ts,
         sum(coalesce(octet_length(raw_key), 0) + coalesce(octet_length(raw_value), 0)) AS bytes,
         any_value(t.retention_ms) AS retention_ms, any_value(t.cleanup_policy) AS policy
  FROM r JOIN topics t USING (topic) GROUP BY ALL),
f AS (
  SELECT *, retention_ms <> -1 AND contains(policy, 'delete')
            AND epoch_us(max_ts) < epoch_us(TIMESTAMPTZ '2026-03-31 12:00:00+00')
                                   - retention_ms * 1000 AS expired
  FROM s)
"""


def retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: what retention at the fixed as-of time would remove, removing nothing."""
    return retention.retention_preview(read_wire_log(spark, data_dir),
                                       read_table(spark, data_dir, "topics"), RETENTION_AS_OF)


RETENTION_DRY_RUN_SQL = "WITH " + _SQL_SEGMENT_FLAGS + """
SELECT t.topic,
       CAST(coalesce(sum(CASE WHEN expired THEN 1 ELSE 0 END), 0) AS BIGINT) AS segments_expired,
       CAST(coalesce(sum(CASE WHEN expired THEN records ELSE 0 END), 0) AS BIGINT)
         AS records_expired,
       CAST(coalesce(sum(CASE WHEN NOT expired THEN records ELSE 0 END), 0) AS BIGINT)
         AS records_kept,
       CAST(coalesce(sum(CASE WHEN expired THEN bytes ELSE 0 END), 0) AS BIGINT) AS bytes_expired
FROM topics t LEFT JOIN f USING (topic) GROUP BY t.topic
"""

RETAINED_LOG_SQL = "WITH " + _SQL_SEGMENT_FLAGS + """
SELECT r.topic, r.part_id, r.log_offset, r.ts, r.create_ts, r.raw_key, r.raw_value
FROM r LEFT JOIN topics t USING (topic)
WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE f.expired AND f.topic = r.topic AND f.part_id = r.part_id
    AND f.segment = floor(epoch_ms(r.ts) / t.segment_ms))
"""


def late_producer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose producer time lags append time by over an hour, or runs ahead of it."""
    return quality.late_producers(read_wire_log(spark, data_dir))


LATE_PRODUCERS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log),
d AS (SELECT *, epoch_us(ts) - epoch_us(create_ts) AS delay_us FROM r)
SELECT topic, part_id, log_offset, ts, create_ts, delay_us,
       CASE WHEN delay_us > 3600000000 THEN 'late' ELSE 'ahead' END AS kind
FROM d WHERE delay_us > 3600000000 OR delay_us < 0
"""


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating the previous record of their partition, as producer retries do."""
    return quality.producer_retries(read_wire_log(spark, data_dir))


PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log),
p AS (SELECT *, lag(log_offset) OVER w AS prev_offset, lag(raw_key) OVER w AS pk,
             lag(raw_value) OVER w AS pv, lag(create_ts) OVER w AS pc
      FROM r WINDOW w AS (PARTITION BY topic, part_id ORDER BY log_offset))
SELECT topic, part_id, log_offset, prev_offset AS original_offset FROM p
WHERE prev_offset IS NOT NULL AND raw_key IS NOT DISTINCT FROM pk
  AND raw_value IS NOT DISTINCT FROM pv AND create_ts = pc
"""


def landing_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities that landed more than once and whether their copies are identical."""
    return quality.landing_duplicates(read_wire_log(spark, data_dir))


LANDING_DUPLICATES_SQL = """
SELECT topic, part_id, log_offset, count(*) AS copies,
       count(DISTINCT (ts, create_ts, raw_key, raw_value)) = 1 AS identical
FROM wire_log GROUP BY topic, part_id, log_offset HAVING count(*) > 1
"""


def quarantine_violations(log: DataFrame, topics: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write rows that fail validation, whole and with their reason, to a quarantine table.

    Returns the violation report (identity, ts, reason) read back from it.
    """
    report = quality.wire_violations(log, topics)
    bad = (log.distinct().join(report, ["topic", "part_id", "log_offset", "ts"], "inner"))
    bad.write.mode("append").parquet(quarantine_dir)
    return (log.sparkSession.read.parquet(quarantine_dir)
            .select("topic", "part_id", "log_offset", "ts", "reason").distinct())


def wire_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that break the topic catalogue or the log rules, quarantined with the reason."""
    return quarantine_violations(read_wire_log(spark, data_dir),
                                 read_table(spark, data_dir, "topics"),
                                 f"{new_run_dir(spark, 'wire_validation')}/quarantine")


WIRE_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT topic, part_id, log_offset, ts, create_ts, raw_key, raw_value
           FROM wire_log),
c AS (SELECT d.*, t.partitions, t.topic IS NOT NULL AS known,
             count(*) OVER (PARTITION BY d.topic, d.part_id, d.log_offset) AS versions
      FROM d LEFT JOIN topics t ON d.topic = t.topic),
x AS (SELECT topic, part_id, log_offset, ts,
        CASE WHEN NOT known THEN 'unknown_topic'
             WHEN part_id < 0 OR part_id >= partitions THEN 'bad_partition'
             WHEN log_offset < 0 THEN 'bad_offset'
             WHEN versions > 1 THEN 'conflict' END AS reason FROM c)
SELECT DISTINCT * FROM x WHERE reason IS NOT NULL
"""


def hot_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's five most frequent keys and their share of the topic's records."""
    return skew.hot_keys(read_wire_log(spark, data_dir), k=5)


HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log),
c AS (SELECT topic, raw_key, count(*) AS records FROM r GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic
                      ORDER BY records DESC, raw_key ASC NULLS FIRST) AS INTEGER) AS rank,
             sum(records) OVER (PARTITION BY topic) AS total FROM c)
SELECT topic, rank, raw_key, records, CAST(records AS DOUBLE) / total AS share
FROM k WHERE rank <= 5
"""


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding more than 1% of the whole log's records."""
    return skew.heavy_keys(read_wire_log(spark, data_dir), fraction=0.01)


HEAVY_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log),
c AS (SELECT raw_key, count(*) AS records FROM r GROUP BY ALL)
SELECT raw_key, records FROM c WHERE records > 0.01 * (SELECT sum(records) FROM c)
"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct message keys per topic and UTC day, estimated, exact when few."""
    return skew.distinct_keys_per_day(read_wire_log(spark, data_dir))


def decode_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: accepted, null-key, poison and rejected records by reason."""
    return records.decode_summary(read_wire_log(spark, data_dir))


DECODE_SUMMARY_SQL = f"""
WITH d AS ({SQL_DECODED_LOG}),
x AS (SELECT *, CASE WHEN raw_value IS NULL THEN 'null_value'
                     WHEN msg_value IS NULL THEN 'bad_value'
                     WHEN raw_key IS NOT NULL AND msg_key IS NULL THEN 'bad_key' END AS reason
      FROM d)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NULL AND msg_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE reason IS NULL AND msg_key < 0) AS poison,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE reason = 'bad_key') AS bad_key
FROM x GROUP BY topic
"""


def route_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject table: undecodable records with their raw bytes and reason."""
    return records.route_malformed(read_wire_log(spark, data_dir))


ROUTE_MALFORMED_SQL = f"""
WITH d AS ({SQL_DECODED_LOG}),
x AS (SELECT *, CASE WHEN raw_value IS NULL THEN 'null_value'
                     WHEN msg_value IS NULL THEN 'bad_value'
                     WHEN raw_key IS NOT NULL AND msg_key IS NULL THEN 'bad_key' END AS reason
      FROM d)
SELECT topic, part_id, log_offset, raw_key, raw_value, reason FROM x WHERE reason IS NOT NULL
"""


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages per topic and message key: the final counting state."""
    decoded = records.accepted_records(
        records.decode_records(records.decodable(read_wire_log(spark, data_dir))))
    return decoded.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("n"))


TOTAL_COUNT_SQL = f"""
WITH d AS ({SQL_DECODED_LOG})
SELECT topic, msg_key, count(*) AS n FROM d WHERE {SQL_ACCEPTED} GROUP BY topic, msg_key
"""


APPROX_DISTINCT_KEYS_SQL = """
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT raw_key) AS keys
FROM wire_log GROUP BY ALL
"""


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each topic's records spread over its partitions."""
    return skew.partition_skew(read_wire_log(spark, data_dir))


PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, part_id, count(DISTINCT log_offset) AS records FROM wire_log
           GROUP BY ALL)
SELECT topic, count(*) AS partitions, sum(records) AS records, max(records) AS largest,
       max(records) / sum(records) AS largest_share,
       max(records) * count(*) / sum(records) AS max_to_mean
FROM p GROUP BY topic
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that landed after later offsets of their partition, and how far behind."""
    return quality.late_arrivals(quality.landing_positions(_landed(spark, data_dir)))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with their landing file and row, from Parquet's hidden metadata columns."""
    return read_table(spark, data_dir, "wire_log").select(
        "topic", "part_id", "log_offset", "ts",
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.row_index").alias("landed_row"))


def reorder_buffer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the hold-back in offsets and seconds that would put every record in order."""
    return quality.reorder_needs(quality.landing_positions(_landed(spark, data_dir)))
