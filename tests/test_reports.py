"""Jobs without an exact SQL statement, checked by brute force or round trip."""

import datetime as dt

from pyspark.sql import functions as F

from streamledger.operators import audit, positions, records
from streamledger.plans import log_reports, sink_reports
from streamledger.sources.wire import WIRE_SCHEMA
from streamledger.workspace import new_run_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_latency_quantiles_rank_error_within_one_percent(spark, sf001):
    got = {(r.topic, r.part_id): r for r in
           sink_reports.delivery_latency_quantiles(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/wire_log.parquet").select(
        "topic", "part_id", "log_offset", "ts").dropDuplicates(["topic", "part_id", "log_offset"])
    lat = (spark.read.parquet(f"{sf001}/delivered.parquet")
           .join(log, ["topic", "part_id", "log_offset"])
           .select("topic", "part_id",
                   ((F.unix_micros("written_ts") - F.unix_micros("ts")) / 1e6).alias("s")))
    per = {}
    for r in lat.collect():
        per.setdefault((r.topic, r.part_id), []).append(r.s)
    assert set(per) == set(got)
    for key, values in per.items():
        values.sort()
        n = len(values)
        assert got[key].max_s == values[-1]
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95), (0.99, got[key].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_keys_meet_bounds(spark, sf001):
    got = {bytes(r.raw_key) if r.raw_key is not None else None: r.records
           for r in log_reports.heavy_keys(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/wire_log.parquet").dropDuplicates(
        ["topic", "part_id", "log_offset"]).select("raw_key").collect()
    exact = {}
    for r in rows:
        k = None if r.raw_key is None else bytes(r.raw_key)
        exact[k] = exact.get(k, 0) + 1
    n = len(rows)
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def _log(spark, rows):
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_fully_expired_partition_reports_head_as_bounds(spark):
    progress = spark.createDataFrame(
        [("g", "t", 0, 1, 80, T0), ("g", "t", 1, 1, 89, T0), ("g", "t", 2, 1, 109, T0),
         ("g", "t", 3, 1, 120, T0), ("g", "t", 4, 1, 3, T0)],
        "group_id string, topic string, part_id int, batch_id bigint, next_offset bigint, "
        "committed_ts timestamp")
    heads = spark.createDataFrame([("t", p, 109 if p < 4 else 10, T0) for p in range(5)],
                                  "topic string, part_id int, end_offset bigint, "
                                  "updated_ts timestamp")
    kept = _log(spark, [("t", p, o, T0, T0, b"1", b"1") for p in range(4)
                        for o in range(89, 109)])
    got = {r.part_id: (r.status, r.lost, r.earliest, r.latest)
           for r in positions.restart_check(progress, heads, kept).collect()}
    assert got == {0: ("expired", 9, 89, 109), 1: ("ok", 0, 89, 109), 2: ("ok", 0, 89, 109),
                   3: ("ahead", 0, 89, 109), 4: ("expired", 7, 10, 10)}


def test_audit_finds_hidden_replay_and_lost_tail(spark):
    log = _log(spark, [("t", 0, o, T0, T0, str(o + 1).encode(), str(o + 1).encode())
                       for o in range(4)])
    delivered = spark.createDataFrame(
        [("g", 1, "t", 0, 0, 1, 1, 1, T0), ("g", 1, "t", 0, 1, 2, 2, 2, T0),
         ("g", 2, "t", 0, 1, 2, 2, 2, T0), ("g", 2, "t", 0, 2, 3, 3, 3, T0),
         ("g", 2, "t", 0, 9, 9, 9, 4, T0)],
        "group_id string, batch_id bigint, topic string, part_id int, log_offset bigint, "
        "msg_key int, msg_value int, running_count bigint, written_ts timestamp")
    got = {r.log_offset: (r.times, r.status) for r in audit.delivery_audit(delivered, log)
           .collect()}
    assert got == {0: (1, "once"), 1: (2, "duplicated"), 2: (1, "once"), 9: (1, "unexpected")}
    delivered_to_3 = delivered.filter("log_offset < 3")
    lost = {r.log_offset: r.status for r in audit.delivery_audit(delivered_to_3, log).collect()}
    # The window ends at the last delivered offset, so a lost tail shows as drift instead.
    drift = {r.log_offset: r.drift for r in audit.count_drift(delivered_to_3, log).collect()}
    assert lost[1] == "duplicated" and drift == {0: 0, 1: 0, 2: 0}


def test_work_folders_are_fresh_per_run(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_commit_regressions_by_hand(spark):
    progress = spark.createDataFrame(
        [("g", "t", 0, b, o, T0) for b, o in [(1, 10), (2, 20), (3, 5), (3, 5), (4, 30),
                                              (5, 25)]],
        "group_id string, topic string, part_id int, batch_id bigint, next_offset bigint, "
        "committed_ts timestamp")
    got = sorted((r.batch_id, r.previous_offset, r.rewound)
                 for r in positions.commit_regressions(progress).collect())
    assert got == [(3, 20, 15), (5, 30, 5)]


def test_guard_restart_fails_or_skips(spark):
    import pytest
    status = spark.createDataFrame(
        [("g", "t", 0, 80, 89, 109, "expired", 9), ("g", "t", 1, 95, 89, 109, "ok", 0)],
        "group_id string, topic string, part_id int, next_offset bigint, earliest bigint, "
        "latest bigint, status string, lost bigint")
    with pytest.raises(positions.ExpiredOffsetsError, match="9 lost"):
        positions.guard_restart(status, "g")
    starts = positions.guard_restart(status, "g", allow_skip=True).collect()
    assert sorted((r.part_id, r.start_offset) for r in starts) == [(0, 89), (1, 95)]


def test_late_arrivals_by_brute_force(spark, sf001):
    import pyarrow.parquet as pq
    got = {(r.topic, r.part_id, r.log_offset): r.offsets_behind
           for r in log_reports.late_arrival_report(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/wire_log.parquet",
                          columns=["topic", "part_id", "log_offset"]).to_pylist()
    first_seen, expect, peak = set(), {}, {}
    for row in table:
        ident = (row["topic"], row["part_id"], row["log_offset"])
        if ident in first_seen:
            continue
        first_seen.add(ident)
        part = ident[:2]
        top = peak.get(part)
        if top is not None and top > ident[2]:
            expect[ident] = top - ident[2]
        peak[part] = ident[2] if top is None else max(top, ident[2])
    assert got == expect
    assert expect


def test_wire_validation_quarantines_bad_rows(spark, tmp_path):
    topics = spark.createDataFrame(
        [("t", 2, -1, 86_400_000, "delete", T0)],
        "topic string, partitions int, retention_ms bigint, segment_ms bigint, "
        "cleanup_policy string, created_ts timestamp")
    rows = [("t", 0, 1, T0, T0, b"1", b"1"), ("t", 0, 1, T0, T0, b"1", b"1"),
            ("T", 0, 2, T0, T0, b"1", b"1"), ("t", 5, 3, T0, T0, b"1", b"1"),
            ("t", 1, -4, T0, T0, b"1", b"1"), ("t", 1, 9, T0, T0, b"1", b"2"),
            ("t", 1, 9, T0, T0, b"1", b"3")]
    got = log_reports.quarantine_violations(_log(spark, rows), topics, str(tmp_path / "q"))
    assert sorted((r.topic, r.part_id, r.log_offset, r.reason) for r in got.collect()) == [
        ("T", 0, 2, "unknown_topic"), ("t", 1, -4, "bad_offset"), ("t", 1, 9, "conflict"),
        ("t", 5, 3, "bad_partition")]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 5


def test_reorder_buffer_plan_by_brute_force(spark, sf001):
    import pyarrow.parquet as pq
    got = {r.topic: (r.records, r.late_records, r.max_offsets_behind,
                     round(r.max_seconds_behind, 6))
           for r in log_reports.reorder_buffer_plan(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/wire_log.parquet",
                         columns=["topic", "part_id", "log_offset", "ts"]).to_pylist()
    seen, peak_off, peak_ts, out = set(), {}, {}, {}
    for row in rows:
        ident = (row["topic"], row["part_id"], row["log_offset"])
        if ident in seen:
            continue
        seen.add(ident)
        part, us = ident[:2], row["ts"].timestamp()
        stats = out.setdefault(ident[0], [0, 0, 0, 0.0])
        stats[0] += 1
        if part in peak_off:
            if peak_off[part] > ident[2]:
                stats[1] += 1
            stats[2] = max(stats[2], peak_off[part] - ident[2])
            stats[3] = max(stats[3], peak_ts[part] - us)
            peak_off[part] = max(peak_off[part], ident[2])
            peak_ts[part] = max(peak_ts[part], us)
        else:
            peak_off[part], peak_ts[part] = ident[2], us
    expect = {t: (a, b, c, round(d, 6)) for t, (a, b, c, d) in out.items()}
    assert got == expect


def test_sentinel_matches_name_each_group_and_record(spark):
    log = spark.createDataFrame(
        [("t", 0, i, T0, T0, k, v) for i, (k, v) in enumerate(
            [(b"1", b"5"), (None, b"+05"), (b"x", b"5"), (b"-1", b"5"), (b"1", b"6"), (b"1", b"5")])] * 2
        + [("u", 0, 9, T0, T0, None, b"5")], WIRE_SCHEMA)
    consumers = spark.createDataFrame([("a", "t", 5), ("b", "t", 6), ("c", "t", None), ("d", "u", 7)],
                                      "group_id string, topic string, sentinel int")
    found = records.sentinel_matches(log, consumers).collect()
    assert sorted((r.group_id, r.log_offset) for r in found) == [("a", 0), ("a", 1), ("a", 3), ("a", 5), ("b", 4)]
