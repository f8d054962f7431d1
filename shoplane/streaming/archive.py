"""Append-only archives: decoded products and the view history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.operators import activity, catalog
from shoplane.streaming.common import with_trigger


def start_product_archive(records: DataFrame, archive: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded product record (nine analytics fields) to a Parquet archive.

    All versions are kept, malformed values included (as all-null rows).  The
    file sink commits each micro-batch once through its checkpoint, so a rerun
    or restart adds no duplicate rows.
    """
    decoded = catalog.decode_analytics(records)
    writer = (decoded.writeStream.format("parquet").outputMode("append")
              .option("path", archive).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def start_view_history(records: DataFrame, history: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append valid views as integer interactions, with event time and arrival, to a history table."""
    decoded = activity.decode_requests(records)
    inter = activity.interactions(decoded, keep=("partition", "offset", "event_time", "timestamp"))
    rows = inter.select("partition", "offset", "user_id", "product_id", "rating", "event_time",
                        F.col("timestamp").alias("arrived_at"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", history).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
