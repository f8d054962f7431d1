"""Jobs over recommendation messages and the request log, against plain-Python recomputation.

Runs over the sf0.01 tables and the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import json
import os
import re

import pytest

from shoplane.plans import inputs, recommend
from shoplane.sources.tables import table_path


def _records(spark, data_dir, name):
    rows = spark.read.parquet(table_path(data_dir, name)).collect()
    return [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["value"]) for r in rows]


def _obj(value):
    try:
        v = json.loads(bytes(value).decode("utf-8")) if value is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _valid_id(text):
    m = re.fullmatch(r"\s*0*([0-9]+)\s*", text or "")
    if not m or len(m.group(1)) > 10 or int(m.group(1)) > 2147483647:
        return None
    return int(m.group(1))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return [(t, p, o, ts, _obj(v)) for t, p, o, ts, v in _records(spark, sf001, "recommendation_records")]


def test_payload(spark, sf001, messages):
    want = []
    for _, p, o, _, m in messages:
        if m is None:
            continue
        items = m.get("products") if m.get("products") is not None else m.get("recommendations")
        for i, it in enumerate(items or []):
            rating = it.get("rating") if isinstance(it, dict) else None
            want.append((p, o, _text(m.get("user_id")), i + 1, _text(it.get("product_id")),
                         None if rating is None or isinstance(rating, str) else round(float(rating), 9)))
    got = [(r["partition"], r["offset"], r["user_id"], r["position"], r["product_id"],
            None if r["rating"] is None else round(r["rating"], 9))
           for r in recommend.recommendation_payload(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_lookup(spark, sf001, messages):
    first = {}
    for _, p, o, ts, m in sorted(messages, key=lambda x: (x[3], x[1], x[2])):
        if m is None or m.get("user_id") is None:
            continue
        first.setdefault(_text(m["user_id"]), [it.get("product_id") for it in (m.get("products") or [])])
    want = []
    for _, p, o, _, v in _records(spark, sf001, "request_records"):
        r = _obj(v)
        if r is not None and r.get("type") == "recommendation_request":
            uid = _text(r.get("user_id"))
            want.append((p, o, uid, tuple(first.get(uid, [])) if uid is not None else ()))
    got = [(r["partition"], r["offset"], r["user_id"], tuple(x["product_id"] for x in r["products"]))
           for r in recommend.recommendation_lookup(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_enrich(spark, sf001, messages):
    current = {r["product_id"]: r["name"] for r in inputs.current_catalog(spark, sf001).collect()}
    want = []
    for _, p, o, _, m in messages:
        if m is None:
            continue
        items = m.get("products") if m.get("products") is not None else m.get("recommendations")
        kept = tuple((_text(it.get("product_id")), current[_text(it.get("product_id"))])
                     for it in (items or []) if _text(it.get("product_id")) in current)
        if kept:
            want.append((p, o, kept))
    rows = recommend.recommendation_enrich(spark, sf001).collect()
    got = [(r["partition"], r["offset"], tuple((x["product_id"], x["name"]) for x in r["products"])) for r in rows]
    assert sorted(got) == sorted(want)


def test_publish(spark, sf001):
    counts = {}
    for _, _, _, _, v in _records(spark, sf001, "request_records"):
        r = _obj(v)
        if r is None or r.get("type") != "view":
            continue
        u, p = _valid_id(_text(r.get("user_id"))), _valid_id(_text(r.get("product_id")))
        if u is not None and p is not None:
            counts[(u, p)] = counts.get((u, p), 0) + 1
    latest = {r["product_id"]: r["name"] for r in inputs.latest_products(spark, sf001).collect()}
    per_user = {}
    for (u, p), n in counts.items():
        per_user.setdefault(u, []).append((-n, p))
    want = {}
    for u, lst in per_user.items():
        kept = [(str(p), float(-n), latest[str(p)]) for n, p in sorted(lst)[:5] if str(p) in latest]
        if kept:
            want[str(u)] = kept
    got = {r["user_id"]: [(x["product_id"], x["rating"], x["name"]) for x in r["products"]]
           for r in recommend.recommendation_publish(spark, sf001).collect()}
    assert got == want
