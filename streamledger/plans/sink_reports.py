"""Jobs over what a counting group wrote: audit, drift, replays, repair, text check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators import audit
from streamledger.plans.common import SQL_ACCEPTED, SQL_DECODED_LOG
from streamledger.sources.tables import read_table
from streamledger.sources.wire import read_wire_log
from streamledger.streaming.tables import read_if_exists
from streamledger.workspace import new_run_dir

_SQL_COUNTABLE = f"""
d AS ({SQL_DECODED_LOG}),
l AS (SELECT topic, part_id, log_offset,
             ({SQL_ACCEPTED}) AND coalesce(msg_key >= 0, TRUE) AS countable FROM d)
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record delivered once, duplicated, missing or unexpected."""
    return audit.delivery_audit(read_table(spark, data_dir, "delivered"),
                                read_wire_log(spark, data_dir))


DELIVERY_AUDIT_SQL = "WITH " + _SQL_COUNTABLE + """,
t AS (SELECT topic, part_id, log_offset, count(*) AS times FROM delivered GROUP BY ALL),
w AS (SELECT t.topic, t.part_id, min(t.log_offset) AS lo, max(t.log_offset) AS hi
      FROM t JOIN l USING (topic, part_id, log_offset) GROUP BY ALL),
s AS (SELECT l.topic, l.part_id, l.log_offset FROM l JOIN w USING (topic, part_id)
      WHERE l.countable AND l.log_offset BETWEEN w.lo AND w.hi)
SELECT coalesce(s.topic, t.topic) AS topic, coalesce(s.part_id, t.part_id) AS part_id,
       coalesce(s.log_offset, t.log_offset) AS log_offset, coalesce(t.times, 0) AS times,
       CASE WHEN s.topic IS NULL THEN 'unexpected' WHEN t.times IS NULL THEN 'missing'
            WHEN t.times = 1 THEN 'once' ELSE 'duplicated' END AS status
FROM s FULL OUTER JOIN t USING (topic, part_id, log_offset)
"""


def count_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sink row's claimed running count against what its partition's log implies."""
    return audit.count_drift(read_table(spark, data_dir, "delivered"),
                             read_wire_log(spark, data_dir))


COUNT_DRIFT_SQL = "WITH " + _SQL_COUNTABLE + """,
c AS (SELECT DISTINCT topic, part_id, log_offset, running_count FROM delivered),
st AS (SELECT c.topic, c.part_id, min(c.log_offset) AS lo
       FROM c JOIN l USING (topic, part_id, log_offset) GROUP BY ALL),
e AS (SELECT l.topic, l.part_id, l.log_offset,
             sum(CAST(l.countable AS INTEGER)) OVER (PARTITION BY l.topic, l.part_id
                 ORDER BY l.log_offset) AS expected
      FROM l JOIN st USING (topic, part_id) WHERE l.log_offset >= st.lo)
SELECT c.topic, c.part_id, c.log_offset, c.running_count AS claimed,
       CAST(e.expected AS BIGINT) AS expected, c.running_count - e.expected AS drift
FROM c JOIN e USING (topic, part_id, log_offset)
"""


def sink_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink batches with records written more than once, as replays leave them."""
    return audit.replayed_batches(read_table(spark, data_dir, "delivered"))


SINK_REPLAY_SQL = """
WITH c AS (SELECT group_id, batch_id, topic, part_id, log_offset, count(*) AS copies
           FROM delivered GROUP BY ALL)
SELECT group_id, batch_id, sum(copies) AS rows, count(*) FILTER (WHERE copies > 1) AS replayed,
       sum(copies) - count(*) AS extra
FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE copies > 1) > 0
"""


def merge_into_sink(rows: DataFrame, table_dir: str) -> DataFrame:
    """Merge delivered rows into the sink table by record identity; the latest written row stays.

    Each merge writes a new version beside the one it read, so a failed merge can be repeated.
    """
    spark = rows.sparkSession
    versions = read_if_exists(spark, table_dir)
    newest = 0
    if versions is not None:
        newest = versions.agg(F.max("version")).first()[0] or 0
        rows = rows.unionByName(versions.filter(F.col("version") == newest).drop("version"))
    path = f"{table_dir}/version={newest + 1}"
    audit.upsert_by_identity(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sink_upsert_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink repaired to one row per record identity, the latest written."""
    return merge_into_sink(read_table(spark, data_dir, "delivered"),
                           new_run_dir(spark, "sink_upsert_by_identity"))


SINK_UPSERT_SQL = """
SELECT DISTINCT ON (group_id, topic, part_id, log_offset)
       group_id, batch_id, topic, part_id, log_offset, msg_key, msg_value, running_count,
       written_ts
FROM delivered
ORDER BY group_id, topic, part_id, log_offset, written_ts DESC, batch_id DESC,
         running_count DESC, msg_key DESC NULLS LAST, msg_value DESC
"""


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate append-to-write latency quantiles per sink partition."""
    return audit.latency_quantiles(read_table(spark, data_dir, "delivered"),
                                   read_wire_log(spark, data_dir))


def output_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the counter's text output and check each count against its record's value."""
    return audit.output_log_check(read_table(spark, data_dir, "sink_lines"))


OUTPUT_LOG_CHECK_SQL = r"""
WITH p AS (
  SELECT sink_id, line_no,
    CASE WHEN regexp_full_match(line,
              '\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]: Count = -?[0-9]+')
           THEN 'count'
         WHEN regexp_full_match(line,
              '\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]: .+: +(null|-?[0-9]+) -> +-?[0-9]+')
           THEN 'record' ELSE 'bad' END AS kind,
    TRY_CAST(regexp_extract(line, 'Count = (-?[0-9]+)$', 1) AS HUGEINT) AS n,
    TRY_CAST(regexp_extract(line, '-> +(-?[0-9]+)$', 1) AS HUGEINT) AS v
  FROM sink_lines),
pr AS (SELECT r.sink_id, r.line_no, c.n = r.v AS ok
       FROM p r JOIN p c ON c.sink_id = r.sink_id AND c.line_no = r.line_no - 1
       WHERE r.kind = 'record' AND c.kind = 'count')
SELECT t.sink_id, t.count_lines, t.record_lines, t.bad_lines,
       coalesce(x.paired, 0) AS paired, coalesce(x.matched, 0) AS matched, x.first_mismatch
FROM (SELECT sink_id, count(*) FILTER (WHERE kind = 'count') AS count_lines,
             count(*) FILTER (WHERE kind = 'record') AS record_lines,
             count(*) FILTER (WHERE kind = 'bad') AS bad_lines FROM p GROUP BY sink_id) t
LEFT JOIN (SELECT sink_id, count(*) AS paired, count(*) FILTER (WHERE ok) AS matched,
                  min(line_no) FILTER (WHERE NOT ok) AS first_mismatch
           FROM pr GROUP BY sink_id) x USING (sink_id)
"""
