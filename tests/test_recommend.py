"""Factor models checked by their properties; lists and lookups on fixed scores."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest
from pyspark.sql import functions as F

from shoplane.operators import recommend
from shoplane.schemas import INTERACTION, TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def views(spark):
    rnd = random.Random(3)
    rows = [(u, rnd.choice(range(1, 30)) if rnd.random() < 0.7 else rnd.choice([1, 2, 3]), 1.0)
            for u in range(1, 40) for _ in range(rnd.randint(2, 12))]
    return spark.createDataFrame(rows, "user_id int, product_id int, rating double")


@pytest.fixture(scope="module")
def model(views):
    return recommend.fit(views, rank=4, maxIter=5)


def test_factors_are_non_negative_and_predict_dot_products(views, model):
    f = recommend.factors(model)
    assert f.where(F.exists("features", lambda x: x < 0)).count() == 0
    users = {r["id"]: r["features"] for r in f.where("side = 'user'").collect()}
    items = {r["id"]: r["features"] for r in f.where("side = 'item'").collect()}
    assert set(users) == {r[0] for r in views.select("user_id").distinct().collect()}
    for r in recommend.predict(model, views.limit(20)).collect():
        dot = sum(a * b for a, b in zip(users[r["user_id"]], items[r["product_id"]]))
        assert r["prediction"] == pytest.approx(dot, rel=1e-4, abs=1e-5)


def test_cold_start_pairs_are_dropped(spark, model):
    pairs = spark.createDataFrame([(1, 1, 1.0), (999, 1, 1.0), (1, 999, 1.0)], "user_id int, product_id int, rating double")
    assert [(r["user_id"], r["product_id"]) for r in recommend.predict(model, pairs).collect()] == [(1, 1)]


def test_top_k_matches_brute_force(model):
    f = recommend.factors(model)
    users = {r["id"]: r["features"] for r in f.where("side = 'user'").collect()}
    items = {r["id"]: r["features"] for r in f.where("side = 'item'").collect()}
    got = {}
    for r in recommend.top_k(model, 5).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["product_id"], r["rating"]))
    for u, vec in users.items():
        scores = sorted((sum(a * b for a, b in zip(vec, iv)) for iv in items.values()), reverse=True)[:5]
        mine = sorted(got[u])
        assert [rank for rank, _, _ in mine] == list(range(1, len(scores) + 1))
        assert [s for _, _, s in mine] == pytest.approx(scores, rel=1e-4, abs=1e-5)


def test_rmse_rule(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (None, 1.0)], "rating double, prediction double")
    r = recommend.rmse(df).first()
    assert r["rmse"] == pytest.approx(0.707107, abs=1e-6) and r["n"] == 2
    empty = recommend.rmse(df.limit(0)).first()
    assert empty["rmse"] is None and empty["n"] == 0


def test_tuning_marks_the_least_rmse(views):
    model, table = recommend.tune(views, grid={"rank": [2, 4], "maxIter": [3], "regParam": [0.1]})
    rows = table.collect()
    assert len(rows) == 2 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in rows)
    assert model.rank == best["rank"]


def test_most_viewed_against_brute_force(views):
    counts = {}
    for r in views.collect():
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    want = {}
    for (u, p), n in counts.items():
        want.setdefault(u, []).append((-n, p))
    got = {}
    for r in recommend.most_viewed(views, 5).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["product_id"], r["views"]))
    for u, lst in want.items():
        top = sorted(lst)[:5]
        assert sorted(got[u]) == [(i + 1, p, -n) for i, (n, p) in enumerate(top)]


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "recommendations", 0, i, T0 + dt.timedelta(seconds=s), 0)
            for i, (v, s) in enumerate(values)]
    return recommend.decode_messages(spark.createDataFrame(rows, TOPIC_RECORD))


def test_lookup_takes_the_first_message(spark):
    # Made-up messages for the test; one is deliberately broken JSON.
    item = {"product_id": "10", "rating": 0.5, "name": "Kettle", "price": {"amount": 9.5, "currency": "RUB"}}
    msgs = _messages(spark, [
        (json.dumps({"user_id": "1", "products": [item]}), 10),
        (json.dumps({"user_id": 1, "products": []}), 20),
        ("{bad", 1),
        (json.dumps({"user_id": "3", "recommendations": [{"product_id": 4, "rating": 1.0}]}), 5),
    ])
    requests = spark.createDataFrame([(0, 1, "1"), (0, 2, "2"), (0, 3, None), (0, 4, "3"), (0, 5, "1")],
                                     "partition int, offset bigint, user_id string")
    got = {r["offset"]: [(p["product_id"], p["name"], p["amount"]) for p in r["products"]]
           for r in recommend.lookup(requests, recommend.first_lists(msgs)).collect()}
    assert got == {1: [("10", "Kettle", 9.5)], 2: [], 3: [], 4: [], 5: [("10", "Kettle", 9.5)]}
    newest = {r["offset"]: len(r["products"])
              for r in recommend.lookup(requests, recommend.first_lists(msgs, pick="latest")).collect()}
    assert newest == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0}


def test_payload_and_enrich_keep_order(spark):
    msgs = _messages(spark, [
        (json.dumps({"user_id": 5, "recommendations": [{"product_id": 3, "rating": 0.9},
                                                       {"product_id": 1, "rating": 0.8},
                                                       {"product_id": 2, "rating": 0.7}]}), 1),
        (json.dumps({"user_id": "6", "products": []}), 2),
        (json.dumps({"user_id": "7", "products": [{"product_id": "9", "rating": 1}]}), 3),
    ])
    items = recommend.payload_items(msgs, keep=("topic", "partition", "offset"))
    assert [(r["position"], r["product_id"]) for r in items.where("offset = 0").orderBy("position").collect()] == \
        [(1, "3"), (2, "1"), (3, "2")]
    products = spark.createDataFrame([("1", "One", (1.0, "RUB")), ("2", "Two", (2.0, "RUB"))],
                                     "product_id string, name string, price struct<amount:double,currency:string>")
    doubled = items.unionByName(items)
    rows = recommend.enrich(doubled, products).collect()
    assert len(rows) == 2 and rows[0] == rows[1]  # a record read twice gives its row twice
    assert [p["product_id"] for p in rows[0]["products"]] == ["1", "2"]


def test_tuning_keeps_the_files_of_one_model_only(spark):
    views = spark.createDataFrame([(u, p, 1.0) for u in range(40) for p in range(30) if (u * p) % 3], INTERACTION)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files_left(settings):
        recommend.release_files(spark)
        time.sleep(2)  # files are deleted in the background
        before = disk.getAllFiles().size()
        model, _ = recommend.tune(views, grid={"rank": [2], "maxIter": [4], "regParam": settings})
        time.sleep(2)
        assert model.rank == 2
        return disk.getAllFiles().size() - before

    files_left([0.1])
    assert files_left([0.1, 0.2, 0.3, 0.4, 0.5]) < 100


def test_implicit_fit_reads_the_views_once(spark, views):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lists = recommend.implicit_recommend(views.mapInArrow(counted, views.schema), rank=2, maxIter=1)
    assert lists.select("user_id").distinct().count() == 39
    assert read.value == views.count()
