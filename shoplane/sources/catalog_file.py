"""The product catalog file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.times import parse_time
from shoplane.schemas import CATALOG, PRODUCT_JSON, TIME_FIELDS


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read products with the declared fifteen-field schema; types are never inferred.

    ``fmt="json"`` reads a JSON array of products (one file may hold the whole
    array, so multi-line parsing is on); times are parsed by the strict rule.
    Text comes back byte for byte; repeated listings and nulls are kept.
    """
    if fmt == "json":
        raw = spark.read.schema(PRODUCT_JSON).option("multiLine", True).json(path)
        return raw.select(*[parse_time(F.col(c)).alias(c) if c in TIME_FIELDS else F.col(c)
                            for c in raw.columns])
    return spark.read.schema(CATALOG).parquet(path)
