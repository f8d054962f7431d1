"""Sources and sinks: exact round trips, snapshots, missing inputs, stream equals batch."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shoplane.operators import catalog
from shoplane.schemas import CATALOG, DENYLIST
from shoplane.sources import denylist_store
from shoplane.sources.catalog_file import read_catalog
from shoplane.sources.tables import table_path
from shoplane.sources.topics import keyed_records, read_topic, write_topic
from tests.compare import spark_rows


def test_publish_then_decode_gives_back_every_catalog_row(spark, sf001, scratch):
    products = read_catalog(spark, table_path(sf001, "catalog"))
    target = f"{scratch}/records"
    write_topic(keyed_records(products, "product_id", [f.name for f in CATALOG.fields]), target)
    written = spark.read.parquet(target)
    back = catalog.decode_products(written, keep=("key",))
    assert back.where(F.col("key").cast("string") != F.col("product_id")).count() == 0
    assert spark_rows(back.drop("key")) == spark_rows(products)


def test_newest_published_version_wins(spark, scratch):
    target = f"{scratch}/products"
    for name in ("old", "new"):
        products = spark.createDataFrame([(str(i), name) for i in range(20)], "product_id string, name string")
        write_topic(keyed_records(products, "product_id"), target)
    records = read_topic(spark, target)
    assert records.select("topic", "partition", "offset").distinct().count() == 40
    latest = catalog.latest_versions(catalog.decode_products(records, ("product_id", "name")), ["name"])
    assert [r["name"] for r in latest.collect()] == ["new"] * 20


def test_catalog_json_file(spark, sf0001, scratch):
    products = read_catalog(spark, table_path(sf0001, "catalog"))
    rows = [json.loads(r[0]) for r in products.select(F.to_json(F.struct("*"), {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"})).collect()]
    path = os.path.join(scratch, "products.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(rows, fh, ensure_ascii=False, indent=2)
    from_file = read_catalog(spark, path, fmt="json")
    assert from_file.schema == CATALOG
    assert spark_rows(from_file) == spark_rows(products)


def test_denylist_file_and_store(spark, scratch):
    missing = denylist_store.read_denylist_file(spark, os.path.join(scratch, "absent.json"))
    assert missing.count() == 0 and missing.columns == ["product_id"]
    path = os.path.join(scratch, "banned.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"banned_ids": ["12345", "11223", "12345", " 55667"], "comment": "made up for the test"}, fh)
    ids = sorted(r[0] for r in denylist_store.read_denylist_file(spark, path).collect())
    assert ids == [" 55667", "11223", "12345"]

    store = os.path.join(scratch, "store")
    assert denylist_store.read_denylist(spark, store).count() == 0
    assert denylist_store.save_denylist(spark.createDataFrame([("b",), ("a",), (None,)], DENYLIST), store) == 1
    assert denylist_store.save_denylist(spark.createDataFrame([("c",), ("a",), ("a",)], DENYLIST), store) == 2
    assert sorted(r[0] for r in denylist_store.read_denylist(spark, store).collect()) == ["a", "c"]
    export = os.path.join(scratch, "export")
    denylist_store.export_denylist_json(denylist_store.read_denylist(spark, store), export)
    assert spark.read.json(export).first()["banned_ids"] == ["a", "c"]


def test_stream_read_equals_batch_read(spark, sf0001):
    path = table_path(sf0001, "request_records")
    stream = read_topic(spark, path, streaming=True)
    q = stream.writeStream.format("memory").queryName("topic_copy").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark_rows(spark.table("topic_copy")) == spark_rows(read_topic(spark, path))
