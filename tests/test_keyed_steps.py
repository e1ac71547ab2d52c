"""A caller's function along each key's records, on a small made-up log."""

import datetime as dt
import random

import pytest

from streamledger.sources.wire import WIRE_SCHEMA, wire_stream
from streamledger.streaming.keyed_steps import KeyedSteps, run_steps, seed_states

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG = [("t", i % 2, i, T0 + dt.timedelta(seconds=i), None, b"%d" % random.Random(i).choice([-1, 7, 7, 7, 8]), b"%d" % (i * i % 23))
       for i in range(40)]


def streak(record, state):
    """How often in a row values grew; only growth gives a row."""
    value, run = record["msg_value"], 0 if state is None else state["run"]
    run = run + 1 if state is not None and value > state["value"] else 0
    return {"value": value, "run": run}, {"run": run, "since": f"{run} up"} if run else None


def expected(log):
    states, rows = {}, {}
    for _, _, offset, _, _, key, value in sorted(log, key=lambda r: r[3]):
        states[key], row = streak({"msg_value": int(value)}, states.get(key))
        if row:
            rows[offset] = (row["run"], row["since"])
    return rows


def run(spark, landing, run_dir):
    steps = KeyedSteps(run_dir, streak, "value int, run int", "run int, since string")
    found = run_steps(wire_stream(spark, landing, max_files_per_trigger=1), steps, run_dir)
    return {r.log_offset: (r.run, r.since) for r in found.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_rows_do_not_depend_on_landing_order_or_restarts(spark, tmp_path, seed):
    landing, shuffled = str(tmp_path / "in"), LOG[:]
    random.Random(seed).shuffle(shuffled)
    for start in range(0, 40, 10):
        # A few records come again with the next ones.
        rows = shuffled[max(0, start - 3):start + 10]
        spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = run(spark, landing, str(tmp_path / "run"))
        assert found == expected(shuffled[:start + 10])


def test_a_run_seeded_with_states_goes_on_like_the_old_one(spark, tmp_path):
    for name, part in (("old", LOG[:25]), ("new", LOG[25:])):
        spark.createDataFrame(part, WIRE_SCHEMA).write.parquet(str(tmp_path / name))
    rows = run(spark, str(tmp_path / "old"), str(tmp_path / "a"))
    seed_states(spark.read.parquet(str(tmp_path / "a" / "states")), str(tmp_path / "b"))
    assert rows | run(spark, str(tmp_path / "new"), str(tmp_path / "b")) == expected(LOG)
