"""Parquet tables by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with ``schema``, only those columns.

    Selecting the declared columns lets the scan prune everything else.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


# A scan is spread to at most this many partitions: enough to keep a few
# hundred cores busy on a handful of files, never a reshuffle of a table that
# already arrives in many splits.
SPREAD_MAX_PARTITIONS = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session has cores.

    Decoding JSON, matching patterns and scoring joins are per-row CPU work
    that runs before the first shuffle, so a scan of one unsplittable file
    would do it in one task.  The target is the session's cores, capped at
    ``SPREAD_MAX_PARTITIONS``; a scan of many files already has more
    partitions than that and is left alone, so large inputs get no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        target = min_partitions or min(cores, SPREAD_MAX_PARTITIONS)
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) leave the scan as it is.
        return df
    if partitions < target:
        return df.repartition(target)
    return df
