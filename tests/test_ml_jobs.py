"""Model-based jobs over the smallest tables, checked by their properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplane.plans import inputs, recommend


def _check_ranked(rows, user_key="user_id", score="rating"):
    lists = {}
    for r in rows:
        lists.setdefault(r[user_key], []).append((r["rank"], r[score], r["product_id"]))
    for items in lists.values():
        items.sort()
        assert [rank for rank, _, _ in items] == list(range(1, len(items) + 1))
        scores = [s for _, s, _ in items]
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))
        assert all(s >= 0 for s in scores)
        assert len({p for _, _, p in items}) == len(items)
    return lists


def test_als_tune_marks_one_best(spark, sf0001):
    rows = recommend.als_tune(spark, sf0001).collect()
    assert len(rows) == 8
    assert {(r["rank"], r["max_iter"], r["reg_param"]) for r in rows} == \
        {(a, b, c) for a in (10, 50) for b in (5, 10) for c in (0.01, 0.1)}
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in rows)


def test_recommend_top_k_covers_trained_users(spark, sf0001):
    inter = inputs.interactions(spark, sf0001)
    users = {r[0] for r in inter.select("user_id").distinct().collect()}
    products = {r[0] for r in inter.select("product_id").distinct().collect()}
    rows = recommend.recommend_top_k(spark, sf0001).collect()
    lists = _check_ranked(rows)
    assert set(lists) == users
    assert all(len(v) == min(5, len(products)) for v in lists.values())
    assert {r["product_id"] for r in rows} <= products


def test_implicit_recommendations(spark, sf0001):
    rows = recommend.implicit_als_recommend(spark, sf0001).collect()
    lists = _check_ranked(rows, score="score")
    users = {r[0] for r in inputs.interactions(spark, sf0001).select("user_id").distinct().collect()}
    assert set(lists) == users


def test_als_predict_drops_cold_start_pairs(spark, sf0001):
    pred = recommend.als_predict(spark, sf0001)
    assert pred.where(F.col("prediction") < 0).count() == 0
    assert pred.where(F.col("rating") != 1.0).count() == 0
    inter = inputs.interactions(spark, sf0001, keep=("timestamp",))
    cutoff = F.lit(inputs.TRAINED_UNTIL).cast("timestamp")
    train = inter.where(F.col("timestamp") < cutoff)
    later = inter.where(F.col("timestamp") >= cutoff)
    expected = (later.join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("product_id").distinct(), "product_id", "left_semi"))
    assert pred.count() == expected.count()
