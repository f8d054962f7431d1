"""Shared inputs of the named jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import activity, catalog, moderation, recommend
from shoplane.schemas import DENYLIST_TABLE
from shoplane.session import run_dir
from shoplane.sources.paths import path_exists
from shoplane.sources.tables import read_table, table_path
from shoplane.sources.topics import read_topic

# Product fields a current-catalog row carries.
CURRENT_FIELDS = ["name", "description", "price", "category", "brand", "stock", "updated_at"]

# Views recorded before this time train the models that later views and requests meet.
TRAINED_UNTIL = "2026-03-23T00:00:00Z"


def records(spark: SparkSession, data_dir: str, topic_table: str, streaming: bool = False) -> DataFrame:
    return read_topic(spark, table_path(data_dir, topic_table), streaming=streaming)


def denylist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored deny list; an absent table reads as an empty list."""
    path = table_path(data_dir, "banned_products")
    if not path_exists(spark, path):
        return spark.createDataFrame([], DENYLIST_TABLE)
    return read_table(spark, data_dir, "banned_products", DENYLIST_TABLE)


def denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.denylist_ids(denylist_table(spark, data_dir))


def decoded_products(spark: SparkSession, data_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """The product feed, with all product fields or only ``fields`` parsed."""
    return catalog.decode_products(records(spark, data_dir, "product_records"), fields)


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feed version of each product id (catalog_latest)."""
    return catalog.latest_versions(decoded_products(spark, data_dir, ("product_id", *CURRENT_FIELDS)), CURRENT_FIELDS)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feed version of each product, minus deny-listed ids: what is searchable and sellable."""
    return moderation.moderate(latest_products(spark, data_dir), denylist(spark, data_dir))


def decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.decode_requests(records(spark, data_dir, "request_records"))


def interactions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return activity.interactions(decoded_requests(spark, data_dir), keep)


def timed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views with their event time ``at``, replayed records once; written so that the log is decoded once."""
    position = ("topic", "partition", "offset")
    path = f"{run_dir(spark, 'timed_views')}/views"
    (interactions(spark, data_dir, keep=(*position, "event_time")).where(F.col("event_time").isNotNull())
     .dropDuplicates(position).select("user_id", "product_id", F.col("event_time").alias("at")).write.parquet(path))
    return spark.read.parquet(path)


def saved_model(spark: SparkSession, data_dir: str, base: str) -> tuple[str, float]:
    """Tune on the views recorded before ``TRAINED_UNTIL`` and save the model: its path and regularization."""
    early = interactions(spark, data_dir, keep=("timestamp",)).where(F.col("timestamp") < F.lit(TRAINED_UNTIL).cast("timestamp"))
    model, table = recommend.tune(early.drop("timestamp"))
    model.save(f"{base}/model")
    return f"{base}/model", table.where("best").first()["reg_param"]
