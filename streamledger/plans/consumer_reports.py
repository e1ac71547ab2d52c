"""Jobs over consumer groups: commits, lag, restart safety, start offsets, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators import positions, records, retention
from streamledger.plans.common import RETENTION_AS_OF, SQL_ACCEPTED, SQL_DECODED_LOG
from streamledger.sources.tables import read_table
from streamledger.sources.wire import IDENTITY, read_wire_log
from streamledger.streaming.tables import read_if_exists
from streamledger.workspace import new_run_dir

_SQL_COMMITS = """
c AS (SELECT group_id, topic, part_id,
             arg_max(next_offset, (batch_id, next_offset)) AS next_offset
      FROM consumer_progress GROUP BY ALL),
h AS (SELECT DISTINCT ON (topic, part_id) topic, part_id, end_offset FROM log_heads)
"""


def merge_progress(commits: DataFrame, log_dir: str, table_dir: str) -> DataFrame:
    """Add commits to the commit log and bring the progress table up to it.

    The table follows from the log, so merging commits in any order, or twice, gives the
    same table.
    """
    spark = commits.sparkSession
    held = read_if_exists(spark, log_dir)
    (commits.distinct() if held is None else commits.subtract(held)).write.mode("append").parquet(log_dir)
    positions.current_commits(spark.read.parquet(log_dir)).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def progress_commit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current commit per group and partition, with the number of batches committed."""
    run = new_run_dir(spark, "progress_commit_merge")
    return merge_progress(read_table(spark, data_dir, "consumer_progress"), f"{run}/commits", f"{run}/progress")


PROGRESS_MERGE_SQL = """
SELECT group_id, topic, part_id,
       arg_max(batch_id, (batch_id, next_offset)) AS batch_id,
       arg_max(next_offset, (batch_id, next_offset)) AS next_offset,
       arg_max(committed_ts, (batch_id, next_offset, committed_ts)) AS committed_ts,
       count(DISTINCT batch_id) AS commits
FROM consumer_progress GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets and records between each group's current commit and the log's end."""
    return positions.consumer_lag(read_table(spark, data_dir, "consumer_progress"),
                                  read_table(spark, data_dir, "log_heads"),
                                  read_wire_log(spark, data_dir))


CONSUMER_LAG_SQL = "WITH " + _SQL_COMMITS + """,
o AS (SELECT DISTINCT topic, part_id, log_offset FROM wire_log)
SELECT c.group_id, c.topic, c.part_id, c.next_offset, h.end_offset,
       h.end_offset - c.next_offset AS offset_lag,
       (SELECT count(*) FROM o WHERE o.topic = c.topic AND o.part_id = c.part_id
          AND o.log_offset >= c.next_offset) AS pending
FROM c JOIN h USING (topic, part_id)
"""


def expired_restart_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's checkpoint against the retained log: expired, ok or ahead, and loss."""
    topics = read_table(spark, data_dir, "topics")
    kept = retention.retained_log(read_wire_log(spark, data_dir).select(*IDENTITY, "ts"), topics,
                                  RETENTION_AS_OF)
    return positions.restart_check(read_table(spark, data_dir, "consumer_progress"),
                                   read_table(spark, data_dir, "log_heads"), kept)


def resolve_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group starts each partition: usable checkpoint, reset, or start policy."""
    return positions.start_offsets(read_table(spark, data_dir, "consumers"),
                                   read_table(spark, data_dir, "consumer_progress"),
                                   read_table(spark, data_dir, "log_heads"),
                                   read_wire_log(spark, data_dir))


START_OFFSETS_SQL = "WITH " + _SQL_COMMITS + """,
s AS (SELECT DISTINCT ON (group_id, topic) group_id, topic, start_policy FROM consumers),
f AS (SELECT topic, part_id, min(log_offset) AS first_offset FROM wire_log GROUP BY ALL),
x AS (SELECT s.group_id, s.topic, h.part_id, s.start_policy, h.end_offset,
             coalesce(f.first_offset, h.end_offset) AS earliest, c.next_offset
      FROM s JOIN h ON s.topic = h.topic
      LEFT JOIN f ON f.topic = h.topic AND f.part_id = h.part_id
      LEFT JOIN c ON c.group_id = s.group_id AND c.topic = h.topic AND c.part_id = h.part_id)
SELECT group_id, topic, part_id,
       CAST(CASE WHEN next_offset IS NULL THEN
                   CASE WHEN start_policy = 'latest' THEN end_offset ELSE earliest END
                 WHEN next_offset BETWEEN earliest AND end_offset THEN next_offset
                 ELSE earliest END AS BIGINT) AS start_offset,
       CASE WHEN next_offset IS NULL THEN 'policy'
            WHEN next_offset BETWEEN earliest AND end_offset THEN 'checkpoint'
            ELSE 'reset' END AS source
FROM x
"""


def offset_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog of each group: records from its committed offset to the log's end."""
    return positions.backlog(read_table(spark, data_dir, "consumer_progress"),
                             read_wire_log(spark, data_dir))


OFFSET_RANGE_READ_SQL = "WITH " + _SQL_COMMITS + """,
r AS (SELECT DISTINCT ON (topic, part_id, log_offset) * FROM wire_log)
SELECT c.group_id, r.topic, r.part_id, r.log_offset, r.ts, r.raw_key, r.raw_value
FROM r JOIN c ON r.topic = c.topic AND r.part_id = c.part_id AND r.log_offset >= c.next_offset
"""


def sentinel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose value equals a group's configured sentinel."""
    return records.sentinel_matches(read_wire_log(spark, data_dir),
                                    read_table(spark, data_dir, "consumers"))


SENTINEL_MATCH_SQL = f"""
WITH d AS ({SQL_DECODED_LOG}),
s AS (SELECT DISTINCT group_id, topic, sentinel FROM consumers WHERE sentinel IS NOT NULL)
SELECT s.group_id, d.topic, d.part_id, d.log_offset, d.msg_value
FROM d JOIN s ON d.topic = s.topic AND d.msg_value = s.sentinel WHERE {SQL_ACCEPTED}
"""


def _retained_cte() -> str:
    from streamledger.plans.log_reports import RETAINED_LOG_SQL
    return RETAINED_LOG_SQL


EXPIRED_RESTART_SQL = "WITH kept AS (" + _retained_cte() + "), " + _SQL_COMMITS + """,
f AS (SELECT topic, part_id, min(log_offset) AS first_retained FROM kept GROUP BY ALL),
x AS (SELECT c.group_id, c.topic, c.part_id, c.next_offset,
             coalesce(f.first_retained, h.end_offset) AS earliest, h.end_offset AS latest
      FROM c JOIN h USING (topic, part_id) LEFT JOIN f USING (topic, part_id))
SELECT group_id, topic, part_id, next_offset, earliest, latest,
       CASE WHEN next_offset < earliest THEN 'expired'
            WHEN next_offset > latest THEN 'ahead' ELSE 'ok' END AS status,
       CAST(CASE WHEN next_offset < earliest THEN earliest - next_offset ELSE 0 END AS BIGINT)
         AS lost
FROM x
"""


def commit_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that move a group's position backwards (resets, recreated logs)."""
    return positions.commit_regressions(read_table(spark, data_dir, "consumer_progress"))


COMMIT_REGRESSION_SQL = """
WITH b AS (SELECT group_id, topic, part_id, batch_id, max(next_offset) AS next_offset
           FROM consumer_progress GROUP BY ALL),
p AS (SELECT *, lag(batch_id) OVER w AS previous_batch_id,
             lag(next_offset) OVER w AS previous_offset
      FROM b WINDOW w AS (PARTITION BY group_id, topic, part_id ORDER BY batch_id))
SELECT group_id, topic, part_id, batch_id, next_offset, previous_batch_id, previous_offset,
       previous_offset - next_offset AS rewound
FROM p WHERE next_offset < previous_offset
"""


def head_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's head row against the offsets its log holds."""
    return positions.head_consistency(read_table(spark, data_dir, "log_heads"),
                                      read_wire_log(spark, data_dir))


HEAD_CONSISTENCY_SQL = """
WITH h AS (SELECT DISTINCT ON (topic, part_id) topic, part_id, end_offset FROM log_heads),
b AS (SELECT topic, part_id, min(log_offset) AS earliest, max(log_offset) + 1 AS latest,
             count(DISTINCT log_offset) AS records FROM wire_log GROUP BY ALL)
SELECT coalesce(h.topic, b.topic) AS topic, coalesce(h.part_id, b.part_id) AS part_id,
       h.end_offset, b.earliest, b.latest, coalesce(b.records, 0) AS records,
       CASE WHEN h.end_offset IS NULL THEN 'missing'
            WHEN b.latest IS NOT NULL AND h.end_offset < b.latest THEN 'behind'
            ELSE 'ok' END AS status
FROM h FULL OUTER JOIN b ON h.topic = b.topic AND h.part_id = b.part_id
"""
