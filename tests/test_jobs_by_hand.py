"""Named jobs over a small shop whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoplane.plans import catalog, moderation
from shoplane.schemas import CATALOG, DENYLIST_TABLE, PRICE_ADJUSTMENTS, SEARCH_QUERIES, TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2)


def _record(topic, value, offset, minute=0, partition=0):
    return None, value.encode(), topic, partition, offset, T0 + dt.timedelta(minutes=minute), 0


def _feed(pid, name, amount, offset, minute, updated="2026-03-01T00:00:00Z"):
    value = {"product_id": pid, "name": name, "price": {"amount": amount, "currency": "RUB"}, "updated_at": updated}
    return _record("products", json.dumps(value), offset, minute)


def _request(offset, minute=0, **fields):
    return _record("client_requests", json.dumps(fields), offset, minute)


def _view(offset, user, product, time, minute=0):
    return _request(offset, minute, type="view", user_id=user, product_id=product, timestamp=time)


def _product(pid, name, price, stock=None):
    return pid, name, None, price, "home", None, stock, "s", None, [], None, T0, T0, "products", "shop"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    tables = {
        "catalog": ([_product("1", "Kettle", (10.5, "RUB"), (3, 1)), _product("2", "Lamp", (7.0, None)), _product("3", "Cup", (2.345, "EUR")),
                     _product("4", None, (1.0, "RUB")), _product("5", "Pan", None), _product("6", "Pot", (None, "RUB"))], CATALOG),
        "price_adjustments": ([(1, "1", None, 9, T0), (2, "3", None, 5, T0)], PRICE_ADJUSTMENTS),
        "product_records": ([
            _feed("1", "Kettle", 10.0, 5, 0), _feed("1", "Kettle", 12.0, 6, 60), _feed("1", "Kettle", 12.0, 6, 60), _feed("1", "Kettle", 12.0, 7, 90),
            _feed("1", "Kettle", 9.0, 9, 1500), _feed("2", "Lamp", 7.0, 8, 10, "2026-03-01T23:50:00Z"), _feed("3", "Red kettle", 5.0, 10, 20),
            _record("products", "{bad", 2, partition=1)], TOPIC_RECORD),
        "request_records": ([
            _view(0, "1", "1", "2026-03-01T10:00:00Z", 1), _view(1, "1", "1", "2026-03-01T11:00:00Z", 2), _view(2, "2", "1", "2026-03-01T12:00:00Z", 3),
            _view(3, "1", "2", "2026-03-02T00:00:00Z", 4), _view(4, "x", "2", "2026-03-02T00:00:00Z", 5),
            _request(5, 6, type="recommendation_request", user_id="1"), _request(6, 7, type="search", query="green Kettle", results_count=0),
            _request(7, 8, type="search", query="Green green", results_count=0)], TOPIC_RECORD),
        "recommendation_records": ([
            _record("recommendations", json.dumps({"user_id": "1", "products": [{"product_id": "2"}, {"product_id": "1"}]}), 0),
            _record("recommendations", json.dumps({"user_id": 2, "recommendations": [{"product_id": 2}]}), 1)], TOPIC_RECORD),
        "banned_products": ([("2", "recalled"), ("2", None), ("77", "unknown"), (None, "no id")], DENYLIST_TABLE),
        "search_queries": ([(1, "KETTLE", "1", T0), (2, "lamp", None, T0), (3, "...", None, T0)], SEARCH_QUERIES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_product_display(spark, shop):
    assert _rows(catalog.product_display(spark, shop)) == [
        ("1", "Kettle - 10.50 RUB"), ("2", None), ("3", "Cup - 2.35 EUR"), ("4", None), ("5", None), ("6", None)]


def test_delivery_summary(spark, shop):
    # Partition 0 holds offsets 5 to 10, one of them read twice.
    assert _rows(catalog.delivery_summary(spark, shop)) == [("products", 0, 6, 5, 10), ("products", 1, 1, 2, 2)]


def test_catalog_feed_publish(spark, shop):
    got = {r["key"]: (r["amount"], r["available"], r["reserved"]) for r in catalog.catalog_feed_publish(spark, shop).collect()}
    assert got == {"1": (10.5, 9, 1), "2": (7.0, None, None), "3": (2.345, None, None), "4": (1.0, None, None), "5": (None, None, None), "6": (None, None, None)}


def test_price_history(spark, shop):
    got = {r[0]: tuple(r)[1:] for r in catalog.price_history(spark, shop).collect()}
    assert got == {"1": (4, 9.0, 12.0, 10.0, 9.0, 2), "2": (1, 7.0, 7.0, 7.0, 7.0, 0), "3": (1, 5.0, 5.0, 5.0, 5.0, 0)}


def test_feed_freshness(spark, shop):
    got = {r["product_id"]: (r["versions"], r["stale_seconds"]) for r in catalog.feed_freshness(spark, shop).collect()}
    assert got == {"1": (4, 86400 + 1500 * 60.0), "2": (1, 1200.0), "3": (1, 86400 + 1200.0)}


def test_banned_exposure(spark, shop):
    # The view by the invalid user still shows the product.
    assert _rows(moderation.banned_exposure(spark, shop)) == [("2", 2, 2), ("77", 0, 0)]
