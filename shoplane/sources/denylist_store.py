"""The deny-list store: numbered snapshots of product ids.

Each save writes a new snapshot folder ``snapshot=<n>`` and never touches an
older one, so a job that is reading the list (a running stream, say) is never
reading a path being overwritten.  Readers take the newest snapshot; Spark
answers the "newest" question from folder names alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.schemas import DENYLIST
from shoplane.sources.paths import path_exists

def empty_denylist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DENYLIST)


def latest_snapshot_id(spark: SparkSession, store: str) -> int | None:
    if not path_exists(spark, store):
        return None
    row = spark.read.parquet(store).agg(F.max("snapshot").alias("n")).first()
    return None if row is None or row["n"] is None else int(row["n"])


def read_denylist(spark: SparkSession, store: str) -> DataFrame:
    """Distinct non-null ids of the newest snapshot; an absent store is an empty list."""
    n = latest_snapshot_id(spark, store)
    if n is None:
        return empty_denylist(spark)
    return (spark.read.parquet(store).where(F.col("snapshot") == n)
            .select("product_id").where(F.col("product_id").isNotNull()).distinct())


def save_denylist(ids: DataFrame, store: str) -> int:
    """Write ``ids`` as the next numbered snapshot and return its number."""
    spark = ids.sparkSession
    last = latest_snapshot_id(spark, store)
    n = 1 if last is None else last + 1
    (ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
     .write.mode("error").parquet(f"{store.rstrip('/')}/snapshot={n}"))
    return n


def export_denylist_json(ids: DataFrame, path: str) -> None:
    """Export the list as the one object ``{"banned_ids": [sorted ids]}``.

    One object is built in one task, so the list has to fit there; the
    snapshots themselves have no such limit.
    """
    (ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
     .agg(F.sort_array(F.collect_list("product_id")).alias("banned_ids"))
     .coalesce(1).write.mode("error").json(path))


def read_denylist_file(spark: SparkSession, path: str) -> DataFrame:
    """Ids of a deny-list JSON file ``{"banned_ids": [...], "comment": ...}``.

    A missing file is an empty list; repeated ids appear once; the comment is
    ignored.
    """
    if not path_exists(spark, path):
        return empty_denylist(spark)
    from shoplane.schemas import DENYLIST_FILE
    raw = spark.read.schema(DENYLIST_FILE).option("multiLine", True).json(path)
    return (raw.select(F.explode("banned_ids").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())
