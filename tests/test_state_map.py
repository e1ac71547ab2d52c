"""The per-key state function on a stream, checked against brute force."""

import datetime as dt

from pyspark.sql import functions as F

from streamledger.operators.records import accepted_records, decode_records
from streamledger.sources.wire import WIRE_SCHEMA, wire_stream
from streamledger.streaming.state_map import map_with_state, running_sum_step

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
OUT = "topic string, part_id int, log_offset bigint, msg_key int, msg_value int, running_sum long"


def _land(spark, landing, rows):
    data = [("t", 0, off, T0 + dt.timedelta(seconds=off), T0, str(k).encode(), str(v).encode())
            for off, k, v in rows]
    spark.createDataFrame(data, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, run_dir):
    stream = wire_stream(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    records = accepted_records(decode_records(stream)).select(
        "topic", "part_id", "log_offset", "ts", "msg_key", "msg_value")
    mapped = map_with_state(records, ["msg_key"], ["ts", "part_id", "log_offset"],
                            running_sum_step("msg_value", "running_sum"), OUT,
                            "total long")
    query = (mapped.writeStream.format("parquet").option("path", f"{run_dir}/out")
             .option("checkpointLocation", f"{run_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def test_running_sum_state_survives_restart(spark, tmp_path):
    landing, run_dir = str(tmp_path / "in"), str(tmp_path / "run")
    first = [(0, 1, 5), (1, 2, 7), (2, 1, -2)]
    second = [(3, 1, 10), (4, 2, 1), (5, 3, 4)]
    _land(spark, landing, first)
    _run(spark, landing, run_dir)
    _land(spark, landing, second)
    _run(spark, landing, run_dir)
    got = {r.log_offset: r.running_sum for r in
           spark.read.parquet(f"{run_dir}/out").select("log_offset", F.col("running_sum"))
           .collect()}
    totals, expect = {}, {}
    for off, k, v in first + second:
        totals[k] = totals.get(k, 0) + v
        expect[off] = totals[k]
    assert got == expect
