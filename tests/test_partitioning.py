"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from shoplane.plans import catalog, metrics, moderation
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [catalog.catalog_latest, catalog.price_history, metrics.counter_rate,
                                 moderation.denylist_command_status])
def test_same_rows_with_other_partition_counts(spark, sf0001, job):
    base = spark_rows(job(spark, sf0001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert spark_rows(job(spark, sf0001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
