"""Streaming jobs: results independent of batch boundaries, restarts add nothing, bans apply per batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplane.operators import activity, catalog, metrics, moderation
from shoplane.schemas import DENYLIST, METRIC, TOPIC_RECORD
from shoplane.sources.denylist_store import read_denylist, save_denylist
from shoplane.sources.topics import read_topic, write_topic
from shoplane.streaming.archive import start_product_archive, start_view_history
from shoplane.streaming.counters import current_rates, start_counter_rate
from shoplane.streaming.moderation import start_moderation
from shoplane.streaming.upsert import read_current, start_catalog_upsert

T0 = dt.datetime(2026, 3, 2)
ONCE = {"availableNow": True}


def _write_records(spark, folder, name, rows):
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _product(pid, name, offset, second, amount=1.0):
    value = json.dumps({"product_id": pid, "name": name, "price": {"amount": amount, "currency": "RUB"}})
    return (None if pid is None else str(pid).encode(), value.encode(), "products", 0, offset,
            T0 + dt.timedelta(seconds=second), 0)


def _stream(spark, folder):
    return read_topic(spark, f"{folder}/*", streaming=True, max_files_per_trigger=1)


def test_moderation_rereads_the_list_each_batch(spark, scratch):
    src, store, out = f"{scratch}/src", f"{scratch}/store", f"{scratch}/out"
    _write_records(spark, src, "b1", [_product("a", "A", 1, 1), _product("b", "B", 2, 2), _product("c", "C", 3, 3)])
    save_denylist(spark.createDataFrame([("a",)], DENYLIST), store)
    q = start_moderation(_stream(spark, src), lambda: read_denylist(spark, store), out, f"{scratch}/ck", ONCE)
    q.awaitTermination()
    save_denylist(spark.createDataFrame([("a",), ("b",)], DENYLIST), store)
    _write_records(spark, src, "b2", [_product("a", "A", 4, 4), _product("b", "B", 5, 5), _product("c", "C", 6, 6)])
    q = start_moderation(_stream(spark, src), lambda: read_denylist(spark, store), out, f"{scratch}/ck", ONCE,
                         forward=lambda accepted: write_topic(accepted, f"{scratch}/filtered_products"))
    q.awaitTermination()
    assert [bytes(r["key"]) for r in read_topic(spark, f"{scratch}/filtered_products").collect()] == [b"c"]
    res = spark.read.parquet(f"{out}/results")
    accepted = sorted((r["offset"], r["product_id"]) for r in res.where("accepted").collect())
    assert accepted == [(2, "b"), (3, "c"), (6, "c")]
    assert res.count() == 6
    assert spark.read.parquet(f"{out}/audit").count() == 3
    assert spark.read.parquet(f"{out}/filtered").count() == 3


def test_archive_restart_adds_no_duplicates(spark, scratch):
    # Made-up records for the test; the last value is deliberately broken JSON.
    src = f"{scratch}/src"
    _write_records(spark, src, "b1", [_product(str(i), f"P{i}", i, i) for i in range(3)])
    _write_records(spark, src, "b2", [_product(str(i), f"P{i}", i, i) for i in range(3, 6)] + [
        (None, b"{bad", "products", 0, 9, T0, 0)])
    for _ in range(2):
        start_product_archive(_stream(spark, src), f"{scratch}/archive", f"{scratch}/ck", ONCE).awaitTermination()
    archived = spark.read.parquet(f"{scratch}/archive")
    assert archived.count() == 7
    assert archived.where("product_id IS NULL").count() == 1


def test_view_history_equals_batch(spark, scratch):
    # Made-up requests for the test, with one deliberately broken value.
    src = f"{scratch}/src"
    vals = [json.dumps({"type": "view", "user_id": str(u), "product_id": str(p), "timestamp": "2026-03-01 10:00:00"})
            for u, p in [(1, 2), (1, 2), (3, 4), (5, 6)]] + ["{bad", json.dumps({"type": "search", "query": "x"})]
    rows = [(None, v.encode(), "client_requests", i % 2, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(vals)]
    _write_records(spark, src, "b1", rows[:3])
    _write_records(spark, src, "b2", rows[3:])
    start_view_history(_stream(spark, src), f"{scratch}/h", f"{scratch}/ck", ONCE).awaitTermination()
    start_view_history(_stream(spark, src), f"{scratch}/h", f"{scratch}/ck", ONCE).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/h").select("offset", "user_id", "product_id").collect())
    batch = activity.interactions(activity.decode_requests(spark.read.parquet(f"{src}/*")), keep=("offset",))
    assert got == sorted(tuple(r) for r in batch.select("offset", "user_id", "product_id").collect())
    assert len(got) == 4


def test_upsert_equals_latest_minus_banned(spark, scratch):
    src = f"{scratch}/src"
    _write_records(spark, src, "b1", [_product("1", "v1", 1, 10), _product("2", "x", 2, 10), _product("3", "y", 3, 10)])
    _write_records(spark, src, "b2", [_product("1", "v2", 4, 20), _product("1", "late-old", 5, 5),
                                      _product("2", "x2", 6, 30)])
    def deny():
        return spark.createDataFrame([("3",)], DENYLIST)

    for _ in range(2):
        start_catalog_upsert(_stream(spark, src), f"{scratch}/t", f"{scratch}/ck", ONCE).awaitTermination()
    got = {r["product_id"]: r["name"] for r in read_current(spark, f"{scratch}/t", deny()).collect()}
    decoded = catalog.decode_products(spark.read.parquet(f"{src}/*"))
    want = {r["product_id"]: r["name"] for r in moderation.moderate(
        catalog.latest_versions(decoded, ["name"]), deny()).collect()}
    assert got == want == {"1": "v2", "2": "x2"}


def test_streaming_counter_rate_counts_late_samples(spark, scratch):
    m = metrics.MESSAGES_IN
    first = [(m, "b1", "t", T0 + dt.timedelta(seconds=s), float(v)) for s, v in [(0, 0), (15, 10), (60, 40)]]
    late = [(m, "b1", "t", T0 + dt.timedelta(seconds=30), 30.0), (m, "b1", "t", T0 + dt.timedelta(seconds=45), 5.0)]
    spark.createDataFrame(first, METRIC).coalesce(1).write.parquet(f"{scratch}/src/b1")
    spark.createDataFrame(late, METRIC).coalesce(1).write.parquet(f"{scratch}/src/b2")
    stream = spark.readStream.schema(METRIC).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
    start_counter_rate(stream, f"{scratch}/rates", f"{scratch}/ck", ONCE).awaitTermination()
    got = current_rates(spark, f"{scratch}/rates")
    want = metrics.counter_rate(spark.read.parquet(f"{scratch}/src/*"))
    cols = ["window_start", "metric", "instance", "topic", "rate"]
    got_rows = {tuple(r[:4]): r[4] for r in got.select(cols).collect()}
    want_rows = {tuple(r[:4]): r[4] for r in want.select(cols).collect()}
    assert set(got_rows) == set(want_rows)
    assert all(got_rows[k] == pytest.approx(want_rows[k]) for k in want_rows)
    at0 = got.where(F.col("window_start") == F.lit(T0)).first()["rate"]
    assert at0 == pytest.approx((10 + 20 + 5) / 45)


def test_upsert_follows_bans_and_unbans(spark, scratch):
    src = f"{scratch}/src"
    _write_records(spark, src, "b1", [_product(str(i), f"v{i}", i, 10) for i in range(1, 6)])
    _write_records(spark, src, "b2", [_product("6", "v6", 10, 20)])
    _write_records(spark, src, "b3", [_product("7", "v7", 11, 30), _product("1", "old", 12, 1)])
    start_catalog_upsert(_stream(spark, src), f"{scratch}/t", f"{scratch}/ck", ONCE).awaitTermination()
    for banned in (["1", "2"], ["2"], []):
        deny = spark.createDataFrame([(i,) for i in banned], DENYLIST)
        got = {r["product_id"]: r["name"] for r in read_current(spark, f"{scratch}/t", deny).collect()}
        assert got == {str(i): f"v{i}" for i in range(1, 8) if str(i) not in banned}
    assert read_current(spark, f"{scratch}/absent", deny) is None


def test_streaming_counter_rate_across_a_restart(spark, scratch):
    m = metrics.MESSAGES_IN
    first = [(m, "b1", "t", T0 + dt.timedelta(seconds=s), float(v)) for s, v in [(0, 0), (15, 10), (60, 40)]]
    spark.createDataFrame(first, METRIC).coalesce(1).write.parquet(f"{scratch}/src/b1")

    def run():
        stream = spark.readStream.schema(METRIC).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
        start_counter_rate(stream, f"{scratch}/rates", f"{scratch}/ck", ONCE).awaitTermination()

    run()
    # A late sample for the first window arrives after the stop; the restart must still apply it.
    late = [(m, "b1", "t", T0 + dt.timedelta(seconds=30), 30.0)]
    spark.createDataFrame(late, METRIC).coalesce(1).write.parquet(f"{scratch}/src/b2")
    run()
    run()
    got = current_rates(spark, f"{scratch}/rates")
    want = metrics.counter_rate(spark.read.parquet(f"{scratch}/src/*"))
    cols = ["window_start", "metric", "instance", "topic", "rate"]
    got_rows = {tuple(r[:4]): r[4] for r in got.select(cols).collect()}
    want_rows = {tuple(r[:4]): r[4] for r in want.select(cols).collect()}
    assert set(got_rows) == set(want_rows)
    assert all(got_rows[k] == pytest.approx(want_rows[k]) for k in want_rows)
    assert got_rows[(T0, m, "b1", "t")] == pytest.approx(30 / 30)
