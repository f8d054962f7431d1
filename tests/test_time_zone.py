"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from shoplane.plans import metrics, recommend
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [ metrics.active_controllers,
                                 metrics.counter_rate, recommend.rmse])
def test_same_rows_in_another_zone(spark, sf0001, job):
    utc = spark_rows(job(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = spark_rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == utc
