"""Related products against a comparison of all pairs, with and without users who viewed nearly everything."""

from __future__ import annotations

import math
import random
import re

import pytest

from shoplane.operators import related
from shoplane.operators.related import also_viewed


def _all_pairs(views, sold, k):
    viewers, n = {}, len({u for u, _ in views})
    for user, product in views:
        viewers.setdefault(product, set()).add(user)
    everyone = {u for u, _ in views}
    rows = []
    for a, seen in viewers.items():
        scored = []
        for b in viewers:
            common = len(seen & viewers[b])
            if a == b or b not in sold or common < 2 or common * n <= len(seen) * len(viewers[b]):
                continue
            score = 0.0
            for x in (seen, everyone - seen):
                for y in (viewers[b], everyone - viewers[b]):
                    if x & y:
                        score += 2 * len(x & y) * math.log(len(x & y) * n / (len(x) * len(y)))
            scored.append((-round(score, 5), b, common))
        rows += [(a, i + 1, b, common) for i, (_, b, common) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("most_paired", [0, 6, 200])
def test_matches_all_pairs(spark, most_paired):
    rng = random.Random(3)
    views = {(user, rng.randrange(8 * (user % 4), 8 * (user % 4) + 12)) for user in range(24) for _ in range(5)}
    # Three crawlers, and products that only they viewed.
    views |= {(100 + c, p) for c in range(3) for p in range(60) if (p + c) % 5}
    sold = {p: f"product {p}" for p in range(60) if p % 7}
    got = also_viewed(spark.createDataFrame(sorted(views), "user_id int, product_id int"),
                      spark.createDataFrame([(str(p), name) for p, name in sold.items()], "product_id string, name string"), 4, most_paired).collect()
    assert sorted((r["product_id"], r["rank"], r["related_id"], r["common"]) for r in got) == _all_pairs(views, sold, 4)
    assert all(r["name"] == sold[r["related_id"]] for r in got)


def test_pairs_are_counted_inside_tasks(spark, monkeypatch):
    """A product's viewers may fill many batches, and over 64 users may be compared by marks."""
    rng = random.Random(5)
    views = {(user, product) for user in range(150) for product in rng.sample(range(30), 12 if user < 70 else 4)}
    monkeypatch.setattr(related, "COUNTED_AT_ONCE", 20)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        best = also_viewed(spark.createDataFrame(sorted(views), "user_id int, product_id int"),
                           spark.createDataFrame([(str(p), "name") for p in range(30)], "product_id string, name string"), 4, 10)
        got = sorted((r["product_id"], r["rank"], r["related_id"], r["common"]) for r in best.collect())
    finally:
        spark.conf.set(batch, before)
    assert got == _all_pairs(views, set(range(30)), 4)
    plan = best._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert not re.search(r"hashpartitioning\(product_id#\d+, related_id#", plan[plan.index("MapInArrow"):])


def test_no_views(spark):
    assert also_viewed(spark.createDataFrame([], "user_id int, product_id int"),
                       spark.createDataFrame([], "product_id string, name string")).count() == 0
