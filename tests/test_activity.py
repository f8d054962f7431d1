"""Request decoding, views, interactions and quarantine reasons."""

from __future__ import annotations

import datetime as dt
import json

from shoplane.operators import activity
from shoplane.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2)


def _requests(spark, values):
    rows = [(None, None if v is None else v.encode(), "client_requests", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _view(user, product, ts="2026-03-01T00:00:00Z", t="view"):
    return json.dumps({"type": t, "user_id": user, "product_id": product, "timestamp": ts})


def test_only_exact_views_become_interactions(spark):
    # Made-up events for the test, including broken JSON and wrongly typed ids.
    vals = [_view("7", "1"), _view("007", "1"), _view("u1", "1"), _view("1.5", "1"), _view("3000000000", "1"),
            _view("7", "1", t="View"), _view("7", "1", t=" view"), _view(7, 1), "{bad", None,
            json.dumps({"type": None, "user_id": "7", "product_id": "1"})]
    got = activity.interactions(activity.decode_requests(_requests(spark, vals))).collect()
    assert sorted((r["user_id"], r["product_id"], r["rating"]) for r in got) == [(7, 1, 1.0)] * 3


def test_quarantine_reasons(spark):
    # Made-up events for the test; the first three and the last two are deliberately not JSON objects.
    vals = ["{bad", "", "null", json.dumps({"type": "click"}), json.dumps({"type": "view", "user_id": "u1"}),
            json.dumps({"type": "view", "user_id": "1", "product_id": "x"}), _view("1", "2", ts="yesterday"),
            _view("1", "2"), json.dumps({"type": "search", "query": "q"}),
            json.dumps({"type": "recommendation_request", "user_id": " 5 "}),
            json.dumps({"type": "recommendation_request"}), _view("1", "2") + "] junk", _view("1", "2").replace('"', "'")]
    raw = _requests(spark, vals)
    got = [r["reason"] for r in activity.quarantine(activity.decode_requests(raw, keep=tuple(raw.columns)))
           .orderBy("offset").collect()]
    assert got == ["not_json", "not_json", "not_json", "bad_type", "bad_user_id", "bad_product_id",
                   "bad_timestamp", None, None, None, "bad_user_id", "not_json", "not_json"]


def test_search_log_stats_normalizes_text(spark):
    vals = [json.dumps({"type": "search", "query": "  Red  Kettle ", "results_count": 0}),
            json.dumps({"type": "search", "query": "red kettle", "results_count": 4}),
            json.dumps({"type": "search", "query": "red kettle"}),
            json.dumps({"type": "search", "query": None, "results_count": 1})]
    rows = activity.search_log_stats(activity.decode_requests(_requests(spark, vals))).collect()
    assert [(r["query_text"], r["searches"], r["zero_results"], r["mean_results"]) for r in rows] == \
        [("red kettle", 3, 1, 2.0)]


def test_event_lateness(spark):
    # Made-up views for the test: arrivals are T0 + offset seconds (see _requests).
    vals = [_view("1", "2", ts="2026-03-01T23:59:00Z"), _view("1", "2", ts="2026-03-02T00:00:00Z"),
            _view("1", "2", ts="2026-03-01T00:00:00Z"), _view("1", "2", ts="bad"),
            json.dumps({"type": "search", "query": "q", "timestamp": "2026-03-01T00:00:00Z"})]
    rows = {r["day"].isoformat(): (r["views"], r["late_views"], r["max_delay_seconds"])
            for r in activity.event_lateness(activity.decode_requests(_requests(spark, vals))).collect()}
    assert rows == {"2026-03-01": (2, 1, 86402.0), "2026-03-02": (1, 0, 1.0)}
