"""The current catalog, kept from the product feed as it streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.operators import catalog, moderation
from shoplane.streaming.common import newest_per_key, with_trigger, write_batch

CURRENT_FIELDS = ["name", "description", "price", "category", "brand", "stock", "updated_at"]
ORDER = ["arrived_at", "_partition", "_offset"]


def start_catalog_upsert(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's newest version of every product to a folder of its own.

    A batch costs what its own products cost, whatever the table holds, and a replayed
    batch replaces its own folder.  ``read_current`` merges the batches.
    """
    def newest_of_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = catalog.decode_products(batch, ("product_id", *CURRENT_FIELDS))
        placed = decoded.withColumns({"_partition": F.col("partition"), "_offset": F.col("offset")})
        write_batch(catalog.latest_versions(placed, [*CURRENT_FIELDS, "_partition", "_offset"]), table, batch_id)

    writer = records.writeStream.foreachBatch(newest_of_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_current(spark: SparkSession, table: str, denylist: DataFrame) -> DataFrame | None:
    """One row per product: its last-arriving version, without products on ``denylist``.

    The list is applied as it stands now, so a ban or its end takes effect at once and an
    unbanned product comes back whole.  None before the first batch.
    """
    current = newest_per_key(spark, table, ["product_id"], ORDER)
    if current is None:
        return None
    return moderation.moderate(current.select("product_id", *CURRENT_FIELDS, "arrived_at"), denylist)
