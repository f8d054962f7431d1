"""Visits: a user's views with less than half an hour between one and the next.

Views are first joined into stretches inside each UTC day, then stretches across
midnight.  A day of a user can be computed anew on its own, which is all that a late view
asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.ordering import in_force, previous_in_order

PAUSE_SECONDS = 1800


def _apart(later: str, earlier: str):
    return F.unix_micros(later) - F.unix_micros(earlier) >= PAUSE_SECONDS * 1_000_000


def day_stretches(views: DataFrame) -> DataFrame:
    """(user_id, day, started, ended, views, products) of every stretch inside a day.

    ``views`` has ``user_id``, ``product_id`` and the event time ``at``; ``products`` is the set
    viewed.  A day is worked through hour by hour, so a crawler's day fills no single task.
    """
    dated = views.withColumns({"day": F.floor(F.unix_seconds("at") / 86400), "hour": F.floor(F.unix_seconds("at") / 3600)})
    keyed = dated.withColumn("key", F.struct("user_id", "day"))
    before = previous_in_order(keyed, "key", ["at"], "at", "hour", "before")
    starts = before.where(F.col("before").isNull() | _apart("at", "before")).select("user_id", "at").distinct()
    started = in_force(dated.select("user_id", "product_id", "day", "at"), starts, "user_id")
    return (started.groupBy("user_id", "day", F.col("since.at").alias("started"))
            .agg(F.max("at").alias("ended"), F.count("*").alias("views"), F.collect_set("product_id").alias("products")))


def visits(stretches: DataFrame) -> DataFrame:
    """(user_id, started, ended, views, products): stretches joined across midnight; ``products`` counts distinct ones."""
    in_order = Window.partitionBy("user_id").orderBy("started")
    first = F.col("before").isNull() | _apart("started", "before")
    marked = stretches.withColumn("before", F.lag("ended").over(in_order)).withColumn("first", F.when(first, F.col("started")))
    joined = marked.withColumn("visit", F.last("first", ignorenulls=True).over(in_order))
    totals = joined.groupBy("user_id", "visit").agg(F.max("ended").alias("ended"), F.sum("views").alias("views"),
                                                    F.count("*").alias("parts"), F.max(F.size("products")).alias("most"))
    # Only visits across midnight need their days' products compared.
    across = (joined.join(totals.where("parts > 1").select("user_id", "visit"), ["user_id", "visit"])
              .select("user_id", "visit", F.explode("products").alias("product"))
              .groupBy("user_id", "visit").agg(F.count_distinct("product").alias("different")))
    return (totals.join(across, ["user_id", "visit"], "left")
            .select("user_id", F.col("visit").alias("started"), "ended", "views", F.coalesce("different", "most").cast("long").alias("products")))
