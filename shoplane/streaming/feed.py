"""The product feed from its topic through moderation into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shoplane.functions.json import decode_json
from shoplane.functions.times import parse_time
from shoplane.operators import catalog, moderation
from shoplane.schemas import CATALOG, PRODUCT_JSON, TIME_FIELDS
from shoplane.sources.topics import keyed_records, read_topic, write_topic
from shoplane.streaming.common import with_trigger

POSITION = ("topic", "partition", "offset", "timestamp")
# What a feed record says besides the product's fields: which version it is, and the draw behind it.
VERSION_FIELDS = [StructField("version", LongType()), StructField("adjustment_id", LongType())]


def publish_versions(versions: DataFrame, topic: str) -> None:
    """Write product versions as records keyed by product id, each product's versions in order.

    As on a broker, one partition takes all records of a key, and their offsets grow
    with the version.
    """
    partitions = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = versions.repartition(partitions, "product_id").sortWithinPartitions("product_id", "version")
    write_topic(keyed_records(ordered, "product_id", [*CATALOG.fieldNames(), "version", "adjustment_id"]), topic)


def start_filter(spark: SparkSession, topic: str, denylist: DataFrame, filtered: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Pass on the records of allowed products unchanged, with their key, partition and offset.

    The file sink lists each file once it is complete, and readers follow that list, so a
    restart passes nothing on twice.
    """
    records = read_topic(spark, topic, streaming=True)
    decoded = catalog.decode_products(records, ("product_id",), keep=("key", "value", *POSITION, "timestampType"))
    name = filtered.rstrip("/").rsplit("/", 1)[-1]
    allowed = moderation.moderate(decoded, denylist).select(
        "key", "value", F.lit(name).alias("topic"), "partition", "offset", "timestamp", "timestampType")
    writer = (allowed.writeStream.format("parquet").outputMode("append")
              .option("path", filtered).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def start_archive(spark: SparkSession, filtered: str, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record of the filtered topic to the archive: all product fields, version and position."""
    records = read_topic(spark, filtered, streaming=True)
    schema = StructType([*PRODUCT_JSON.fields, *VERSION_FIELDS])
    decoded = decode_json(records, F.col("value").cast("string"), schema, POSITION)
    writer = (decoded.withColumns({name: parse_time(F.col(name)) for name in TIME_FIELDS})
              .writeStream.format("parquet").outputMode("append").option("path", archive).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
