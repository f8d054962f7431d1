"""Counter rates across resets, dashboard panels, gauges and exporter naming."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplane.operators import metrics

T0 = dt.datetime(2026, 3, 16, 0, 0, 0)
MSG = metrics.MESSAGES_IN


def _samples(spark, rows):
    return spark.createDataFrame(
        [(m, i, t, T0 + dt.timedelta(seconds=s), v) for m, i, t, s, v in rows],
        "metric string, instance string, topic string, ts timestamp, value double")


@pytest.fixture()
def samples(spark):
    return _samples(spark, [
        (MSG, "b1", "orders", 0, 100.0), (MSG, "b1", "orders", 15, 130.0), (MSG, "b1", "orders", 30, 10.0),
        (MSG, "b1", "orders", 45, 40.0), (MSG, "b1", "orders", 45, 40.0),
        (MSG, "b2", "orders", 0, 0.0), (MSG, "b2", "orders", 45, 90.0), (MSG, "b2", "orders", 30, None),
        (MSG, "b1", "audit", 15, 5.0),
    ])


def test_rate_across_a_reset(samples):
    rates = metrics.counter_rate(samples).where(f"window_start = '{T0}'")
    got = {(r["instance"], r["topic"]): r["rate"] for r in rates.collect()}
    assert got[("b1", "orders")] == pytest.approx(70 / 45)
    assert got[("b2", "orders")] == pytest.approx(2.0)
    assert ("b1", "audit") not in got


def test_message_rate_sums_brokers(samples):
    r = metrics.message_rate_by_topic(metrics.counter_rate(samples)).where(f"window_start = '{T0}'").collect()
    assert [(x["topic"], round(x["rate"], 6)) for x in r] == [("orders", 3.555556)]


def test_sliding_windows_cover_each_sample(samples):
    starts = {r["window_start"] for r in metrics.counter_rate(samples).collect()}
    assert T0 in starts and T0 - dt.timedelta(seconds=15) in starts
    assert all(s.second % 15 == 0 for s in starts)


def test_rates_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows, value = [], {}
    for s in range(0, 600, 15):
        for inst in ("b1", "b2"):
            v = value.get(inst, 0) + rnd.randint(0, 50)
            if rnd.random() < 0.1:
                v = rnd.randint(0, 5)
            value[inst] = v
            rows.append((MSG, inst, "t", s + rnd.random(), float(v)))
    rnd.shuffle(rows)
    got = {(r["window_start"], r["instance"]): r["rate"]
           for r in metrics.counter_rate(_samples(spark, rows)).collect()}
    want = {}
    for inst in ("b1", "b2"):
        pts = sorted((s, v) for m, i, t, s, v in rows if i == inst)
        for start in range(-45, 600, 15):
            w = [(s, v) for s, v in pts if start <= s < start + 60]
            if len({s for s, _ in w}) < 2:
                continue
            total = sum(c - p if c >= p else c for (_, p), (_, c) in zip(w, w[1:]))
            want[(T0 + dt.timedelta(seconds=start), inst)] = total / (w[-1][0] - w[0][0])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_latest_gauge_and_total(spark):
    g = metrics.ACTIVE_CONTROLLERS
    df = _samples(spark, [(g, "b1", None, 0, 1.0), (g, "b1", None, 60, 0.0), (g, "b2", None, 60, 1.0),
                          (g, "b2", None, 120, None), (g, "b3", None, 500, 1.0)])
    rows = {r["instance"]: (r["value"], r["total"])
            for r in metrics.latest_gauge(df, T0 + dt.timedelta(seconds=100)).collect()}
    assert rows == {"b1": (0.0, 1.0), "b2": (1.0, 1.0)}


def test_exporter_naming(spark):
    df = spark.createDataFrame([
        ("kafka.server<type=ReplicaManager, name=LeaderCount><>Value", "h:1", T0, 3.0),
        ("kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=x><>Value", "h:1", T0, 1.0),
        ("kafka.network<type=RequestChannel, name=RequestQueueSize><>Value", "h:1", T0, 2.0),
        ("kafka.network<type=RequestMetrics, name=TotalTimeMs><>Mean", "h:1", T0, 2.0),
        ("KAFKA.SERVER<type=A, name=B><>Value", "h:1", T0, 2.0),
        ("kafka.server<type=ReplicaManager, name=LeaderCount><>Value", "h:1", T0, None),
    ], "bean string, instance string, ts timestamp, value double")
    got = sorted(r["metric"] for r in metrics.normalize_readings(df).collect())
    assert got == ["kafka_network_requestchannel_requestqueuesize",
                   "kafka_server_brokertopicmetrics_bytesinpersec__topic_x",
                   "kafka_server_replicamanager_leadercount"]


def test_windows_across_blocks_and_gaps(spark):
    # One sample every 15 seconds around a full hour, then a pause longer than a window.
    rows = [(MSG, "b1", "t", s, float(s)) for s in [*range(3540, 3661, 15), 3900, 3945]]
    got = {int((r["window_start"] - T0).total_seconds()): r["rate"] for r in metrics.counter_rate(_samples(spark, rows)).collect()}
    assert got == {**{s: 1.0 for s in range(3510, 3646, 15)}, 3900: 1.0}


def test_byte_rates(spark):
    got = metrics.byte_rates(metrics.counter_rate(_samples(spark, [
        (metrics.BYTES_IN, "b1", "t", 0, 0.0), (metrics.BYTES_IN, "b1", "t", 30, 600.0),
        (metrics.BYTES_IN, "b2", "t", 0, 100.0), (metrics.BYTES_IN, "b2", "t", 30, 130.0),
        (metrics.BYTES_OUT, "b1", "t", 15, 50.0), (metrics.BYTES_OUT, "b1", "t", 45, 20.0), (MSG, "b1", "t", 0, 1.0)])))
    rows = {int((r["window_start"] - T0).total_seconds()): (r["bytes_in"], r["bytes_out"]) for r in got.collect()}
    # The counter of bytes out restarts: it grew by the 20 it reached again.
    assert rows[0] == (21.0, pytest.approx(20 / 30)) and rows[15] == (None, pytest.approx(20 / 30))
    assert rows[-15] == (21.0, None) and set(rows) == {-15, 0, 15}
