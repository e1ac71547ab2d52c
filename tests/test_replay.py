"""Draining and replaying the log in bounded batches, on small made-up logs."""

import datetime as dt

import pytest

from streamledger.plans import replay as replays
from streamledger.sources.wire import WIRE_SCHEMA, wire_stream
from streamledger.streaming.drain import drain

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def hours(n):
    return T0 + dt.timedelta(hours=n)


@pytest.fixture
def log(spark):
    """Offsets 0 to 59 of a hot partition, one per hour, 0 to 5 of another; some come twice."""
    rows = [("t", 0, i, hours(i), None, b"1", b"%d" % i) for i in range(60)]
    rows += [("t", 1, 2 * i, hours(i), None, None, None) for i in range(6)]
    return spark.createDataFrame(rows + rows[::7], WIRE_SCHEMA)


def test_batches_are_bounded_and_cover_the_log_once(spark, log, tmp_path):
    for start in range(0, 60, 20):
        part = log.filter((log.ts >= hours(start)) & (log.ts < hours(start + 20)))
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "wire_log.parquet"))
    source = wire_stream(spark, str(tmp_path), table="wire_log", max_files_per_trigger=1)
    ranges = drain(source, str(tmp_path / "run")).collect()
    assert {r.batch_id for r in ranges} == {0, 1, 2} and sum(r.records for r in ranges) == 66
    hot = sorted((r.start_offset, r.end_offset) for r in ranges if r.part_id == 0)
    assert hot[0][0] == 0 and hot[-1][1] == 60 and all(a[1] == b[0] for a, b in zip(hot, hot[1:]))
    assert len(drain(source, str(tmp_path / "run")).collect()) == len(ranges)


def test_an_interrupted_replay_goes_on_where_it_stopped(spark, log, tmp_path, monkeypatch):
    requests = spark.createDataFrame(
        [(1, "t", hours(3.5), hours(30)), (2, "t", hours(20), None), (3, "t", hours(9), hours(8)),
         (4, "t", hours(100), None), (5, "none", hours(0), None)],
        "request_id long, topic string, from_ts timestamp, to_ts timestamp")
    heads = spark.createDataFrame([("t", 0, 60), ("t", 1, 11), ("t", 2, 0)], "topic string, part_id int, end_offset long")
    run_dir, write, asked = str(tmp_path / "run"), replays.write_batch, []

    def replay():
        return replays.replay(requests, log, heads, run_dir, files_per_batch=1, rows_per_file=10)

    def dies(batch, folder, batch_id):
        asked.append(batch_id)
        write(batch, folder, batch_id)
        if batch_id == 2:
            raise RuntimeError("made-up crash after a write")

    with monkeypatch.context() as broken:
        broken.setattr(replays, "write_batch", dies)
        with pytest.raises(Exception, match="made-up"):
            replay()
    monkeypatch.setattr(replays, "write_batch", lambda b, f, i: (asked.append(i), write(b, f, i)))
    found = {(r.request_id, r.part_id): (r.start_offset, r.stop_offset, r.records) for r in replay().collect()}
    assert found == {
        (1, 0): (4, 30, 26), (1, 1): (8, 11, 2), (1, 2): (0, 0, 0), (2, 0): (20, 60, 40), (2, 1): (11, 11, 0),
        (2, 2): (0, 0, 0), (3, 0): (9, 8, 0), (3, 1): (11, 11, 0), (3, 2): (0, 0, 0),
        (4, 0): (60, 60, 0), (4, 1): (11, 11, 0), (4, 2): (0, 0, 0)}
    assert asked[:4] == [0, 1, 2, 2] and len(asked) > 6
    delivered = spark.read.parquet(f"{run_dir}/replayed")
    assert delivered.groupBy("batch_id").count().agg({"count": "max"}).first()[0] <= 10
    assert delivered.filter("request_id = 2 and part_id = 0 and raw_value = cast(log_offset as string)").count() == 40
