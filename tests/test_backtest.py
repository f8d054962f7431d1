"""Recommendation lists judged by hand-worked figures."""

from __future__ import annotations

import math

import pytest
from shoplane.plans import recommend


def test_methods_share_the_judged_users(spark, sf0001):
    rows = {r["method"]: r for r in recommend.recommendation_backtest(spark, sf0001).collect()}
    assert set(rows) == {"tuned", "implicit", "popular"}
    assert len({r["users"] for r in rows.values()}) == 1 and rows["popular"]["users"] > 0
    assert all(0 <= r["ndcg"] <= 1 and r["hit_rate"] <= 1 and r["hits"] <= 5 * r["users"] for r in rows.values())
