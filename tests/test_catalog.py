"""Feed decoding, newest versions, repricing and restocking."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplane.operators import catalog
from shoplane.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2)


def _records(spark, values):
    rows = [(None if k is None else k.encode(), None if v is None else v.encode(), "products", p, o,
             T0 + dt.timedelta(seconds=s), 0) for k, v, p, o, s in values]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_permissive_decoding(spark):
    # Made-up feed values for the test, deliberately malformed or oddly typed.
    vals = [
        (None, "{bad", 0, 1, 1),
        ("7", json.dumps({"product_id": "7", "extra": 1, "price": {"amount": "1.5", "currency": "RUB"},
                          "created_at": "2026-03-01T10:00:00+03:00"}), 0, 2, 2),
        ("8", json.dumps({"product_id": 8, "name": 5, "tags": ["x", 1], "created_at": "2026-03-01"}), 0, 3, 3),
        (None, "null", 0, 4, 4),
        (None, "", 0, 5, 5),
    ]
    rows = catalog.decode_analytics(_records(spark, vals), keep=("offset",)).orderBy("offset").collect()
    assert len(rows) == 5
    assert all(rows[0][c] is None for c in ("product_id", "name", "price", "created_at"))
    assert rows[1]["product_id"] == "7" and rows[1]["price"]["amount"] is None and rows[1]["price"]["currency"] == "RUB"
    assert rows[1]["created_at"] == dt.datetime(2026, 3, 1, 7, 0)
    assert rows[2]["product_id"] == "8" and rows[2]["name"] == "5" and rows[2]["tags"] == ["x", "1"]
    assert rows[2]["created_at"] is None
    mod = catalog.decode_moderation(_records(spark, vals[1:2])).first()
    assert mod["price"] == {"amount": "1.5", "currency": "RUB"}


def test_latest_version_follows_arrival_not_updated_at(spark):
    vals = [
        ("1", json.dumps({"product_id": "1", "name": "old", "updated_at": "2026-03-05T00:00:00Z"}), 0, 1, 10),
        ("1", json.dumps({"product_id": "1", "name": "new", "updated_at": "2026-03-01T00:00:00Z"}), 1, 1, 20),
        ("1", json.dumps({"product_id": "1", "name": "tie-lower-partition"}), 0, 7, 20),
        ("2", json.dumps({"product_id": "2", "name": None}), 0, 2, 30),
        ("2", json.dumps({"product_id": "2", "name": "earlier"}), 0, 1, 5),
        (None, json.dumps({"name": "no id"}), 2, 1, 40),
    ]
    decoded = catalog.decode_products(_records(spark, vals))
    got = {r["product_id"]: r["name"] for r in catalog.latest_versions(decoded, ["name"]).collect()}
    assert got == {"1": "new", "2": None}


def test_reprice_and_restock(spark):
    products = spark.createDataFrame([
        ("1", (10.05, "RUB"), (5, 1)), ("1", (20.0, "RUB"), (5, 1)), ("2", (3.0, "EUR"), None),
        ("3", None, (1, 1)), ("4", (7.0, "RUB"), (2, 2)),
    ], "product_id string, price struct<amount:double,currency:string>, stock struct<available:int,reserved:int>")
    adj = spark.createDataFrame([
        (1, "1", "0.5000", 1, T0), (2, "1", "1.1000", None, T0 + dt.timedelta(days=1)),
        (3, "2", None, 9, T0), (4, "3", "2.0000", 4, T0), (5, "9", "1.0000", 1, T0),
        (6, "4", "1.5000", 3, T0), (7, "4", None, None, T0),
    ], "adjustment_id bigint, product_id string, price_factor string, available int, drawn_at timestamp")
    adj = adj.withColumn("price_factor", F.col("price_factor").cast("decimal(5,4)"))
    rows = [(r["product_id"], r["price"] and r["price"]["amount"], r["stock"] and tuple(r["stock"]))
            for r in catalog.apply_adjustments(products, adj).orderBy("product_id", "old_amount").collect()]
    assert rows == [("1", 11.06, (5, 1)), ("1", 22.0, (5, 1)), ("2", 3.0, (9, None)), ("3", None, (4, 1)),
                    ("4", 7.0, (2, 2))]


def test_drift_between_product_file_and_feed(spark):
    fields = ("name", "tags", "specifications")
    schema = "product_id string, name string, tags array<string>, specifications map<string,string>"
    listed = spark.createDataFrame([
        ("1", "Mug", ["a", "b"], {"x": "1", "y": "2"}), ("1", "Mug", ["a", "b"], {"x": "1", "y": "2"}),
        ("2", "Lamp", ["a"], None), ("2", "Desk lamp", [], None),
        ("3", None, None, None), ("4", "", [], {}), (None, "no id", None, None),
    ], schema)
    published = spark.createDataFrame([
        ("1", "Mug", ["a", "b"], {"y": "2", "x": "1"}), ("2", "Desk lamp", ["b"], {"x": "1"}),
        ("4", None, None, None), ("5", "New", None, None),
    ], schema)
    got = {r["product_id"]: (r["status"], r["changed_fields"]) for r in catalog.drift(listed, published, fields).collect()}
    assert got == {
        "1": ("same", []), "2": ("changed", ["specifications", "tags"]), "3": ("not_published", []),
        "4": ("changed", ["name", "specifications", "tags"]), "5": ("not_listed", []),
    }
