"""Questions about paths, answered by the file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """False only if the file system says that there is nothing at ``path``;
    a failed look-up raises, so that it never passes for missing data."""
    files, location = _located(spark, path)
    return files.exists(location)


def make_folder(spark: SparkSession, path: str) -> None:
    files, location = _located(spark, path)
    files.mkdirs(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote."""
    files, location = _located(spark, path)
    files.delete(location, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    files, location = _located(spark, path)
    return [status.getPath().getName() for status in files.listStatus(location)] if files.exists(location) else []
