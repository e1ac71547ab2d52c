"""Helpers for comparing Spark results with DuckDB or with plain Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LOG_TABLES = ["topics", "consumers", "wire_log", "log_heads", "consumer_progress", "delivered",
              "sink_lines", "outbox", "landed_ticks", "append_journal", "replay_requests", "handovers", "saved_state"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    rows = [tuple(_value(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(rows, key=_sort_key)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    rows = [tuple(_value(r[i]) for i in idx) for r in rel.fetchall()]
    return sorted(rows, key=_sort_key)
