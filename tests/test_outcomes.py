"""Views credited to prices, recommendations and searches, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplane.operators import outcomes
from shoplane.schemas import RECOMMENDATION_JSON


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def views(spark):
    rows = [(7, 1, at(0)), (7, 1, at(5)), (7, 2, at(30)), (7, 2, at(31)), (8, 1, at(40)), (7, 3, at(60))]
    return spark.createDataFrame(rows, "user_id int, product_id int, at timestamp")


def test_views_by_price(spark, views):
    prices = spark.createDataFrame(
        [("1", amount, at(hour), 0, i) for i, (amount, hour) in enumerate([(5.0, 1), (5.0, 3), (6.0, 5), (5.0, 50)])],
        "product_id string, amount double, timestamp timestamp, partition int, offset long")
    got = outcomes.views_per_stretch(outcomes.price_stretches(prices), views).orderBy("stretch").collect()
    assert [tuple(r) for r in got] == [
        ("1", 1, 5.0, at(1), at(5), 0), ("1", 2, 6.0, at(5), at(50), 2), ("1", 3, 5.0, at(50), None, 0)]


def test_recommendation_outcomes(spark, views):
    def message(offset, hour, user, ids):
        products = None if ids is None else [(i, 1.0, None, None) for i in ids]
        return ("r", 0, offset, at(hour), user, products, None)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECOMMENDATION_JSON.fields)
    messages = spark.createDataFrame([
        message(0, 3, "7", ["1", "2", "x"]), message(0, 3, "7", ["1", "2", "x"]),  # a replay counts once
        message(1, 31, "7", ["2"]), message(2, 59, "7", None), message(3, 1, "u7", ["1"]),
    ], f"topic string, partition int, offset long, timestamp timestamp, {fields}")
    got = {(r["day"].day, r["position"]): (r["items"], r["viewed"], r["known"])
           for r in outcomes.recommendation_outcomes(messages, views).collect()}
    # The list of the second day holds a product viewed both just before it and at its very start.
    assert got == {(2, 1): (1, 1, 1), (2, 2): (1, 1, 0), (2, 3): (1, 0, 0), (3, 1): (1, 1, 1)}


def test_search_conversion(spark, views):
    searches = spark.createDataFrame(
        [(1, "7", at(4)), (2, " 07", at(30)), (3, "7", at(30)), (4, "x", at(1)), (5, None, at(1)), (6, "9", at(1))],
        "query_id long, user_id string, asked_at timestamp")
    hits = spark.createDataFrame([(1, 1, "2"), (1, 2, "1"), (2, 1, "3"), (2, 4, "2"), (3, 1, "9"), (4, 1, "1")],
                                 "query_id long, rank int, product_id string")
    got = {r["query_id"]: tuple(r)[1:] for r in outcomes.search_conversion(searches, hits, views).collect()}
    assert got == {1: ("7", 2, 1, 2), 2: (" 07", 2, 2, 1), 3: ("7", 1, 0, None), 4: ("x", 1, 0, None), 6: ("9", 0, 0, None)}
