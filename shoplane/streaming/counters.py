"""Counter rates over metric samples read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplane.operators import metrics
from shoplane.streaming.common import newest_per_key, with_trigger, write_batch


def start_counter_rate(samples: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                       lateness: str | None = None) -> StreamingQuery:
    """Keep the samples of every 15-second slice of each counter series as they stream in.

    The checkpointed state holds each slice's distinct samples once.  A micro-batch writes
    the slices that it changed to a folder of its own, so its cost follows its size and a
    replay replaces its own output.  ``current_rates`` turns the newest slices into rates: a
    late sample changes its windows however late it comes, and every window has one row.
    Without ``lateness`` the state keeps every slice; with it (for example "1 hour") slices
    older than the watermark leave the state and later samples for them are ignored.
    """
    counters = metrics.counter_samples(samples)
    if lateness:
        counters = counters.withWatermark("ts", lateness)
    writer = (metrics.slice_samples(counters).writeStream.outputMode("update")
              .foreachBatch(lambda slices, batch_id: write_batch(slices, table, batch_id))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def current_rates(spark: SparkSession, table: str) -> DataFrame | None:
    """The rate of every series and window as of the last batch, or None before the first."""
    slices = newest_per_key(spark, table, ["slice_start", *metrics.SERIES], ["batch_id"])
    return None if slices is None else metrics.slice_rates(slices)
