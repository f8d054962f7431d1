"""Column functions: time parsing, id validation, decimal money, tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplane.functions import parse_time, scale_amount, valid_int_id
from shoplane.functions.json import decode_json


def test_parse_time(spark):
    cases = {
        "2026-03-05T10:00:00Z": dt.datetime(2026, 3, 5, 10, 0, 0),
        "2026-03-05 10:00:00": dt.datetime(2026, 3, 5, 10, 0, 0),
        "2026-03-05T10:00:00.123+03:00": dt.datetime(2026, 3, 5, 7, 0, 0, 123000),
        "2026-03-05T10:00:00-05:00": dt.datetime(2026, 3, 5, 15, 0, 0),
        "2026-03-05": None,
        " 2026-03-05T10:00:00Z": None,
        "not a time": None,
        "2026-02-30T00:00:00Z": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_time(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_valid_int_id(spark):
    cases = {"7": 7, "007": 7, " 12 ": 12, "2147483647": 2147483647, "2147483648": None, "u1": None,
             "1.5": None, "": None, "3000000000": None, "00000000000000000000042": 42, "-1": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", valid_int_id(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_scale_amount_rounds_half_up_in_decimal(spark):
    df = spark.createDataFrame([(10.05, "1.1000"), (2.675, "1.0000"), (100.0, None), (None, "1.05")],
                               "a double, f string").withColumn("f", F.col("f").cast("decimal(5,4)"))
    got = [r["x"] for r in df.select(scale_amount(F.col("a"), F.col("f")).alias("x")).collect()]
    assert got == [11.06, 2.68, 100.0, None]


def test_only_one_json_object_decodes(spark):
    texts = ['{"a": "1"}', '{"a": "1"} junk', '{"a": "1"}{"a": "2"}', "{'a': '1'}", '[{"a": "1"}]', "null", "", None,
             '{"a": "1"}] junk', '{"a": "1"}]', '{"a": "1"},']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = decode_json(rows, F.col("t"), StructType([StructField("a", StringType())]), keep=("i",))
    assert [r.a for r in out.orderBy("i").collect()] == ["1"] + [None] * 10


def test_huge_amounts_and_trailing_newlines(spark):
    row = spark.range(1).select(scale_amount(F.lit(1e30), F.lit(1.1)).alias("huge"), scale_amount(F.lit(10.05), F.lit(1.1)).alias("tie"),
                                parse_time(F.lit("2026-03-02T10:00:00Z\n")).alias("time")).first()
    assert abs(row.huge / 1.1e30 - 1) < 1e-9 and row.tie == 11.06 and row.time is None
