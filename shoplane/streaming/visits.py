"""Visits kept up to date as views stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.operators import activity, sessions
from shoplane.operators.joins import broadcast_if_small
from shoplane.streaming.common import batch_path, newest_per_key, with_trigger, write_batch

POSITION = ("topic", "partition", "offset")


def start_visits(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's views to the history and compute the days they fall on anew.

    Per batch ``n`` it writes the views to ``out/views/batch_id=n``, one folder per day, and to
    ``out/days/batch_id=n`` the stretches of every user and day that got a view.  However late
    a view comes, its day is replaced by a newer one, and views read twice count once.  Days
    of other users are not touched, and other days not even read.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = (activity.interactions(activity.decode_requests(batch), keep=(*POSITION, "event_time")).where(F.col("event_time").isNotNull())
                 .select(*POSITION, "user_id", "product_id", F.col("event_time").alias("at"), F.floor(F.unix_seconds("event_time") / 86400).alias("day")))
        timed.write.mode("overwrite").partitionBy("day").parquet(batch_path(f"{out}/views", batch_id))
        if timed.isEmpty():
            return
        history = spark.read.parquet(f"{out}/views").where(F.col("batch_id") <= batch_id)
        touched = history.where(F.col("batch_id") == batch_id).select("user_id", "day").distinct()
        again = history.join(broadcast_if_small(touched), ["user_id", "day"], "left_semi").dropDuplicates(POSITION)
        days = sessions.day_stretches(again.select("user_id", "product_id", "at"))
        write_batch(days.groupBy("user_id", "day").agg(F.collect_list(F.struct("started", "ended", "views", "products")).alias("stretches")),
                    f"{out}/days", batch_id)

    writer = records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def current_visits(spark: SparkSession, out: str) -> DataFrame | None:
    """One row per visit as of the last batch, or None before the first view."""
    days = newest_per_key(spark, f"{out}/days", ["user_id", "day"], ["batch_id"])
    return None if days is None else sessions.visits(days.select("user_id", F.inline("stretches")))
