"""Order-dependent computations that never sort a whole key or the whole table in one task.

The helpers split the order into buckets (a day, an hour) that follow it:
the per-row work happens inside (key, bucket) groups, and only one summary row
per group crosses bucket boundaries.  A key holding a third of all rows is
then spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: list[str], value: str, bucket: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row with the same ``key`` in ``order`` (null for the first).

    ``bucket`` must be non-decreasing along ``order`` (for example the day of
    the ordering time).
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    inner = df.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    last = df.groupBy(key, bucket).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(bucket)
    boundary = last.select(key, bucket, F.lag("_last").over(per_key).alias("_prev_bucket"))
    return (inner.join(boundary, [key, bucket], "left")
            .withColumn(out, F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_in")))
            .drop("_prev_in", "_rn", "_prev_bucket"))


def running_sum(df: DataFrame, value: str, order: list[str], bucket: str) -> DataFrame:
    """Adds ``<value>_running``: inclusive running sum of ``value`` in global ``order``.

    Rows are summed inside ``bucket`` groups, the per-bucket totals (one row
    per bucket) are prefix-summed and broadcast back, and the two are added.
    """
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = df.groupBy(bucket).agg(F.sum(value).alias("_bucket_total"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(bucket, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    return (df.withColumn("_within", F.sum(value).over(within))
            .join(F.broadcast(offsets), bucket)
            .withColumn(f"{value}_running", F.col("_within") + F.col("_offset"))
            .drop("_within", "_offset"))


def numbered(df: DataFrame, key: str, order: list[str], bucket: str, out: str) -> DataFrame:
    """Adds ``out``: the row's number among those with the same ``key`` in ``order``, from 1."""
    inside = F.row_number().over(Window.partitionBy(key, bucket).orderBy(*order))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(key, bucket).agg(F.count("*").alias("_rows"))
               .select(key, bucket, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return (df.withColumn("_inside", inside).join(offsets, [key, bucket])
            .withColumn(out, F.col("_inside") + F.col("_offset")).drop("_inside", "_offset"))


def in_force(events: DataFrame, starts: DataFrame, key: str) -> DataFrame:
    """Adds ``since`` to ``events``: the latest of ``starts`` with the same ``key`` at or before the event.

    Both sides have ``key`` and the time ``at``.  ``since`` is a struct of the
    start's ``at`` and its other columns, which decide between starts at the
    same time (the greatest wins); it is null for events before the first start
    and for those without a key or time.
    """
    start = F.struct("at", *[c for c in starts.columns if c not in (key, "at")]).alias("start")
    both = (events.select(key, "at", F.struct("*").alias("event"))
            .unionByName(starts.where(F.col(key).isNotNull() & F.col("at").isNotNull()).select(key, "at", start), allowMissingColumns=True)
            .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))
    # A range frame includes starts at the event's own time.
    so_far = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (both.groupBy(key, "day").agg(F.max("start").alias("newest"))
            .select(key, "day", F.max("newest").over(earlier).alias("carried")))
    return (both.withColumn("today", F.max("start").over(so_far)).where(F.col("event").isNotNull())
            .join(days, [key, "day"], "left")
            .select("event.*", F.coalesce("today", "carried").alias("since")))
