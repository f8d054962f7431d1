"""Continuous moderation and ingest of the product feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.operators import catalog, moderation
from shoplane.streaming.common import with_trigger, write_batch


def start_moderation(records: DataFrame, load_denylist: Callable[[], DataFrame], out: str, checkpoint: str,
                     trigger: dict | None = None, forward: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Moderate every product record as it arrives, against the deny list of that moment.

    ``load_denylist`` is called once per micro-batch, so a ban saved between
    two batches applies to the second.  Per batch ``n`` it writes:

    - ``out/results/batch_id=n``: topic, partition, offset, product_id, name, accepted;
    - ``out/filtered/batch_id=n``: accepted records, keyed by product_id, value unchanged;
    - ``out/audit/batch_id=n``: id and name of rejected records.

    ``forward`` also gets the accepted records of each batch, for instance to
    send them on with ``write_topic``; a batch that is replayed after a failure
    is forwarded again.
    """
    def moderate_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = catalog.decode_products(batch, ("product_id", "name"),
                                          keep=("key", "value", "topic", "partition", "offset", "timestamp"))
        flagged = moderation.flag_banned(decoded, load_denylist()).persist()
        try:
            write_batch(flagged.select("topic", "partition", "offset", "product_id", "name", "accepted"),
                        f"{out}/results", batch_id)
            accepted = flagged.where("accepted").select(
                F.col("product_id").cast("binary").alias("key"), "value", "topic", "partition", "offset", "timestamp")
            write_batch(accepted, f"{out}/filtered", batch_id)
            if forward:
                forward(accepted)
            write_batch(flagged.where(~F.col("accepted")).select("topic", "partition", "offset", "product_id",
                                                                  "name"), f"{out}/audit", batch_id)
        finally:
            flagged.unpersist()

    writer = records.writeStream.foreachBatch(moderate_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


INGEST_FIELDS = ("product_id", "name", "description", "price", "category", "brand", "stock", "sku", "tags",
                 "images", "specifications", "created_at", "updated_at", "index", "store_id")


def start_ingest(records: DataFrame, load_denylist: Callable[[], DataFrame], out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Products topic to Parquet archive in one job: decode all fields, drop banned ids, append.

    Accepted versions go to ``out/archive/batch_id=n`` with their record
    position; rejected ids and names to ``out/audit/batch_id=n``.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = catalog.decode_products(batch, INGEST_FIELDS, keep=("topic", "partition", "offset", "timestamp"))
        flagged = moderation.flag_banned(decoded, load_denylist()).persist()
        try:
            write_batch(flagged.where("accepted").drop("accepted"), f"{out}/archive", batch_id)
            write_batch(flagged.where(~F.col("accepted")).select("topic", "partition", "offset", "product_id",
                                                                  "name"), f"{out}/audit", batch_id)
        finally:
            flagged.unpersist()

    writer = records.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
