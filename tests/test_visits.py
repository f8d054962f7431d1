"""Visits from streamed views, feed versions and the rewritten archive."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplane.operators import compaction
from shoplane.schemas import TOPIC_RECORD
from shoplane.sources.topics import read_topic
from shoplane.streaming.visits import current_visits, start_visits

T0 = dt.datetime(2026, 3, 2, 23, 0)


def _views(spark, path, views):
    # Made-up views for the test: (offset, user, product, minutes after T0).
    rows = [(None, json.dumps({"type": "view", "user_id": str(u), "product_id": str(p), "timestamp": (T0 + dt.timedelta(minutes=m)).isoformat()}).encode(),
             "client_requests", 0, o, T0, 0) for o, u, p, m in views]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(path)


def test_late_views_join_visits_and_a_restart_repeats_nothing(spark, scratch):
    def run():
        stream = read_topic(spark, f"{scratch}/src/*", streaming=True, max_files_per_trigger=1)
        start_visits(stream, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
        return sorted(((r["started"] - T0).seconds // 60, (r["ended"] - T0).seconds // 60, r["views"], r["products"])
                      for r in current_visits(spark, f"{scratch}/out").where("user_id = 1").collect())

    _views(spark, f"{scratch}/src/a", [(1, 1, 7, 0), (2, 1, 8, 29), (3, 1, 7, 59), (4, 2, 7, 5), (5, 1, 9, 100)])
    assert run() == [(0, 29, 2, 2), (59, 59, 1, 1), (100, 100, 1, 1)]
    # A late view between two visits joins them, one after midnight reaches on; a replayed record counts once.
    _views(spark, f"{scratch}/src/b", [(6, 1, 8, 45), (7, 1, 7, 75), (2, 1, 8, 29)])
    assert run() == [(0, 100, 6, 3)]
    assert run() == [(0, 100, 6, 3)]


def _archive(spark, rows):
    return spark.createDataFrame([("products", 0, o, T0 + dt.timedelta(hours=h), p, {"k": str(o)}) for o, h, p in rows],
                                 "topic string, partition int, offset long, timestamp timestamp, product_id string, specifications map<string,string>")


def test_rewritten_archive_holds_each_record_once(spark, scratch):
    old = _archive(spark, [(1, 0, "a"), (1, 0, "a"), (2, 0, "a"), (3, 2, None), (4, 2, "b"), (4, 2, "b")])
    report = compaction.rewrite_by_day(old, f"{scratch}/new").orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(2, 1, 1), (2, 1, 1)]
    again = compaction.rewrite_by_day(spark.read.parquet(f"{scratch}/new").drop("day"), f"{scratch}/again")
    assert again.agg(F.sum("records"), F.sum("copies")).first() == (4, 0)


def test_a_damaged_rewrite_is_reported(spark, scratch, monkeypatch):
    summed = compaction._by_day
    seen = []

    def one_record_short(records):
        seen.append(records)
        return summed(records if len(seen) == 1 else records.where("offset <> 2"))

    monkeypatch.setattr(compaction, "_by_day", one_record_short)
    with pytest.raises(RuntimeError, match="differs"):
        compaction.rewrite_by_day(_archive(spark, [(1, 0, "a"), (2, 0, "b")]), f"{scratch}/new")
