"""Skew-safe ordered operators against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from streamledger.operators.ordered import previous_row, running_total, sequence_numbers


def _rows(spark, data):
    return spark.createDataFrame(data, "k int, o bigint, v bigint")


def _brute_running(data, carried=None):
    carried = carried or {}
    out, totals = {}, dict(carried)
    for k, o, v in sorted(data, key=lambda r: (r[0], r[1])):
        totals[k] = totals.get(k, 0) + v
        out[(k, o)] = totals[k]
    return out


def test_running_total_hot_key_and_carried(spark):
    rng = random.Random(7)
    # One key holds most rows; offsets have gaps and arrive shuffled.
    data = [(0 if rng.random() < 0.7 else rng.randint(1, 5), o, rng.randint(-3, 9))
            for o in rng.sample(range(20_000), 3_000)]
    carried = {0: 100, 3: 7}
    df = _rows(spark, data)
    carry_df = spark.createDataFrame(list(carried.items()), "k int, n bigint")
    got = running_total(df, ["k"], ["o"], "total", value="v", carried=carry_df, buckets=6)
    expect = _brute_running(data, carried)
    assert {(r.k, r.o): r.total for r in got.collect()} == expect


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=0, max_size=40,
                unique_by=lambda r: r[1]))
def test_running_count_matches_brute_force(spark, pairs):
    data = [(k, o, 1) for k, o in pairs]
    df = _rows(spark, data) if data else spark.createDataFrame([], "k int, o bigint, v bigint")
    got = running_total(df, ["k"], ["o"], "c", buckets=3)
    assert {(r.k, r.o): r.c for r in got.collect()} == _brute_running(data)


def test_previous_row_crosses_buckets(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 2), o, rng.randint(0, 4)) for o in rng.sample(range(5_000), 800)]
    got = previous_row(_rows(spark, data), ["k"], ["o"], ["v"], buckets=5).collect()
    expect = {}
    for k in {r[0] for r in data}:
        seq = sorted((o, v) for kk, o, v in data if kk == k)
        prev = None
        for o, v in seq:
            expect[(k, o)] = (None, None) if prev is None else prev
            prev = (o, v)
    assert {(r.k, r.o): (r.prev_o, r.prev_v) for r in got} == expect


def test_sequence_numbers_continue_from_base(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "id int, o int")
    got = sequence_numbers(df, ["o", "id"], base=1000).collect()
    assert sorted((r.o, r.seq) for r in got) == [(o, 1000 + o) for o in range(1, 11)]


def test_buckets_stay_balanced_under_a_burst(spark):
    from pyspark.sql import functions as F

    from streamledger.operators.ordered import BUCKET, order_buckets
    rng = random.Random(11)
    # A third of the rows arrive within one narrow window of the range.
    spread = [rng.randint(0, 10_000_000) for _ in range(6_000)]
    burst = [5_000_000 + rng.randint(0, 50) for _ in range(3_000)]
    df = spark.createDataFrame([(v,) for v in spread + burst], "o bigint")
    tagged = order_buckets(df, ["o"], buckets=8)
    sizes = [r["count"] for r in tagged.groupBy(BUCKET).count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) <= 2 * len(spread + burst) / 16
    # Buckets never decrease along the order.
    rows = sorted((r.o, r[BUCKET]) for r in tagged.collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    assert tagged.filter(F.col(BUCKET).isNull()).count() == 0
