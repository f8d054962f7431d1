"""Two-level ordered computations agree with a plain sequential pass."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplane.operators.ordering import in_force, numbered, previous_in_order, running_sum


def _rows(seed=5, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c"])
        rows.append((key, rnd.randint(0, 9), i, rnd.randint(0, 3)))
    return rows


def test_previous_in_order_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, bucket int, seq int, v int")
    got = {r["seq"]: r["prev"] for r in previous_in_order(df, "k", ["bucket", "seq"], "v", "bucket", "prev").collect()}
    want, last = {}, {}
    for k, b, seq, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[seq] = last.get(k)
        last[k] = v
    assert got == want


def test_running_sum_matches_sequential(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "k string, bucket int, seq int, v int").withColumn("v", F.col("v").cast("bigint"))
    got = {r["seq"]: r["v_running"] for r in running_sum(df, "v", ["bucket", "seq"], "bucket").collect()}
    want, total = {}, 0
    for _, b, seq, v in sorted(rows, key=lambda r: (r[1], r[2])):
        total += v
        want[seq] = total
    assert got == want


def test_numbered_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, bucket int, seq int, v int")
    got = {r["seq"]: r["n"] for r in numbered(df, "k", ["bucket", "seq"], "bucket", "n").collect()}
    want, seen = {}, {}
    for k, _, seq, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        want[seq] = seen[k] = seen.get(k, 0) + 1
    assert got == want


def test_in_force_matches_a_search_of_all_starts(spark):
    rnd = random.Random(3)
    day0 = dt.datetime(2026, 3, 1)

    def moment():
        return day0 + dt.timedelta(hours=rnd.randint(0, 120))

    starts = [(rnd.choice("aab"), moment(), i) for i in range(40)] + [(None, day0, 98), ("a", None, 99)]
    events = [(rnd.choice("aabc"), moment(), i) for i in range(300)] + [(None, day0, 300), ("a", None, 301)]
    got = in_force(spark.createDataFrame(events, "k string, at timestamp, event int"),
                   spark.createDataFrame(starts, "k string, at timestamp, start int"), "k").collect()
    want = {e: max(((a, s) for k2, a, s in starts if k2 == k and k and a and at and a <= at), default=None) for k, at, e in events}
    assert {r["event"]: r["since"] and tuple(r["since"]) for r in got} == want
    assert len(got) == len(events)
