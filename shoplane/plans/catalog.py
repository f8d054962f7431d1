"""Catalog and product-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import catalog, moderation, outcomes
from shoplane.operators.ordering import previous_in_order
from shoplane.plans import inputs
from shoplane.schemas import CATALOG, PRICE_ADJUSTMENTS
from shoplane.session import run_dir
from shoplane.sources.catalog_file import read_catalog
from shoplane.sources.tables import read_table, table_path
from shoplane.sources.topics import keyed_records, read_topic, write_topic


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product file under the declared fifteen-field schema, every row and field as stored."""
    return read_catalog(spark, table_path(data_dir, "catalog"))


def _publish_and_read_back(spark: SparkSession, products: DataFrame, name: str) -> DataFrame:
    """Encode products keyed by id, append them to a fresh record folder, decode what was written."""
    target = f"{run_dir(spark, name)}/records"
    write_topic(keyed_records(products, "product_id", [f.name for f in CATALOG.fields]), target)
    written = spark.read.parquet(target)
    return catalog.decode_products(written, keep=("key",))


def product_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every catalog row as a JSON record keyed by product id, publish it, and decode it back."""
    back = _publish_and_read_back(spark, catalog_scan(spark, data_dir), "product_publish")
    return back.select("key", "product_id", "name", "price", "stock", "tags", "specifications", "updated_at")


def adjusted_catalog(spark: SparkSession, data_dir: str, fill_missing_stock: bool = True) -> DataFrame:
    adjustments = read_table(spark, data_dir, "price_adjustments", PRICE_ADJUSTMENTS)
    return catalog.apply_adjustments(catalog_scan(spark, data_dir), adjustments, fill_missing_stock)


def catalog_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every catalog row, repriced and restocked by its newest draw, to the products topic."""
    adjusted = adjusted_catalog(spark, data_dir, fill_missing_stock=False).drop("old_amount")
    back = _publish_and_read_back(spark, adjusted, "catalog_feed_publish")
    return back.select(F.col("key").cast("string").alias("key"), "product_id", "name",
                       F.col("price.amount").alias("amount"), F.col("price.currency").alias("currency"),
                       F.col("stock.available").alias("available"), F.col("stock.reserved").alias("reserved"),
                       "store_id")


def reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's amount times its newest factor, rounded half-up to cents."""
    return adjusted_catalog(spark, data_dir).select(
        "product_id", "store_id", "old_amount", F.col("price.amount").alias("amount"),
        F.col("price.currency").alias("currency"))


def restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's available stock replaced by its newest drawn quantity."""
    return adjusted_catalog(spark, data_dir).select(
        "product_id", "store_id", F.col("stock.available").alias("available"),
        F.col("stock.reserved").alias("reserved"))


def product_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name - amount currency`` lines for every catalog row."""
    return catalog.display_line(catalog_scan(spark, data_dir))


def sellable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products may be sold, and at what price: unbanned catalog rows, repriced."""
    adjustments = read_table(spark, data_dir, "price_adjustments", PRICE_ADJUSTMENTS)
    allowed = moderation.moderate(catalog_scan(spark, data_dir), inputs.denylist_table(spark, data_dir))
    return catalog.apply_adjustments(allowed, adjustments).select(
        "product_id", "store_id", "name", F.col("price.amount").alias("amount"),
        F.col("price.currency").alias("currency"))


def catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each product from the re-sent feed, by arrival."""
    return inputs.latest_products(spark, data_dir)


def decode_product_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records decoded to the ten-field moderation record."""
    return catalog.decode_moderation(inputs.records(spark, data_dir, "product_records"))


def decode_product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records decoded to the nine-field analytics record."""
    return catalog.decode_analytics(inputs.records(spark, data_dir, "product_records"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct feed versions, amount range, first and last amount, and price changes.

    Replayed records count once.  The previous amount of each version comes
    from ``previous_in_order`` over (product, hour) groups, so a product
    re-sent millions of times never sorts in one task.
    """
    d = (inputs.decoded_products(spark, data_dir, ("product_id", "price"))
         .select("topic", "partition", "offset", "timestamp", "product_id", F.col("price.amount").alias("amount"))
         .where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
         .dropDuplicates(["topic", "partition", "offset"])
         .withColumn("hour", F.date_trunc("hour", "timestamp")))
    order = ["timestamp", "partition", "offset"]
    with_prev = previous_in_order(d, "product_id", order, "amount", "hour", "prev")
    arrival = F.struct(*order)
    return (with_prev.groupBy("product_id")
            .agg(F.count("*").alias("versions"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"), F.min_by("amount", arrival).alias("first_amount"),
                 F.max_by("amount", arrival).alias("last_amount"),
                 F.count(F.when(F.col("prev") != F.col("amount"), 1)).alias("changes")))


def views_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of unchanged published price of a product, with the views it drew.

    Prices and stretches are written once, so that no later step decodes the feed again.
    """
    base = run_dir(spark, "views_by_price")
    prices = (inputs.decoded_products(spark, data_dir, ("product_id", "price"))
              .select("topic", "partition", "offset", "timestamp", "product_id", F.col("price.amount").alias("amount"))
              .where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
              .dropDuplicates(["topic", "partition", "offset"]))
    prices.write.parquet(f"{base}/prices")
    outcomes.price_stretches(spark.read.parquet(f"{base}/prices")).write.parquet(f"{base}/stretches")
    return outcomes.views_per_stretch(spark.read.parquet(f"{base}/stretches"), inputs.timed_views(spark, data_dir))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products never published, no longer listed, or published with other content than the product file's."""
    feed = inputs.decoded_products(spark, data_dir, ("product_id", *catalog.CONTENT_FIELDS))
    return catalog.drift(catalog_scan(spark, data_dir), catalog.latest_versions(feed, list(catalog.CONTENT_FIELDS)))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct feed versions, and how stale its newest version was when it arrived.

    The feed re-sends every product with new prices but an unchanged
    ``updated_at``; ``stale_seconds`` (arrival of the newest version minus its
    ``updated_at``) shows products whose content has not changed for long.
    Replayed records count once; null when the newest version has no
    ``updated_at``.
    """
    d = (inputs.decoded_products(spark, data_dir, ("product_id", "updated_at")).where(F.col("product_id").isNotNull())
         .select("topic", "partition", "offset", "timestamp", "product_id", "updated_at")
         .dropDuplicates(["topic", "partition", "offset"]))
    arrival = F.struct("timestamp", "partition", "offset")
    per_product = d.groupBy("product_id").agg(
        F.count("*").alias("versions"), F.max_by("updated_at", arrival).alias("updated_at"),
        F.max("timestamp").alias("arrived_at"))
    stale = (F.unix_micros("arrived_at") - F.unix_micros("updated_at")) / 1e6
    return per_product.select("product_id", "versions", "updated_at", "arrived_at", stale.alias("stale_seconds"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic partition (replays once), with the first and last offset."""
    r = inputs.records(spark, data_dir, "product_records").select("topic", "partition", "offset")
    return (r.groupBy("topic", "partition")
            .agg(F.countDistinct("offset").alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client request topic from its earliest record, with the standard record columns."""
    return read_topic(spark, table_path(data_dir, "request_records"))
