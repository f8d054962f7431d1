"""Topic sources and sinks.

A topic is read from its earliest record, in batch or as a stream, with the
standard record columns (key, value, topic, partition, offset, timestamp,
timestampType).  With ``fmt="kafka"`` the Kafka connector is used and every
connection or security option comes from the caller; nothing is built in.
With a file format, a folder (or a single file) of records with the same
columns stands in for the topic, which is how the jobs run offline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.schemas import TOPIC_RECORD
from shoplane.sources.tables import spread

# More records than one task can write in a millisecond.
OFFSETS_PER_MILLISECOND = 1 << 20


def stream_path(path: str) -> str:
    """A path a file stream source accepts.

    File stream sources want a folder; a single local file is turned into a
    glob that matches exactly that file.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: str, streaming: bool = False, fmt: str = "parquet",
               options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic (Kafka) or a folder of topic records, from the earliest record."""
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        reader = reader.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
            return spread(reader.options(**options).load())
        return reader.options(**options).load()
    reader = reader.format(fmt).schema(TOPIC_RECORD).options(**options)
    if streaming:
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(stream_path(source))
    return spread(reader.load(source))


def keyed_records(df: DataFrame, key: str | None, value_cols: list[str] | None = None) -> DataFrame:
    """Encode rows as topic records: key bytes (UTF-8 text of ``key``) and JSON value bytes.

    Times are written as ISO-8601 text in UTC; null fields are left out.
    """
    cols = value_cols or df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"})
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"))


def write_topic(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append encoded records (``key``, ``value``) to a topic or a record folder.

    For Kafka every write needs the acknowledgement of all in-sync replicas
    (``acks=all``); a failed write fails the Spark job.  File sinks commit per
    job, so a failure leaves no partial output.  A folder's records get the
    positions a broker would give them: the folder's name as topic, the time of
    the write, and offsets that grow from one write to the next.
    """
    options = dict(options or {})
    if fmt == "kafka":
        (records.select("key", "value").write.format("kafka").option("topic", target)
         .option("kafka.acks", "all").options(**options).save())
        return
    # The upper bits of an offset are the write's time, the lower ones count the rows of a task.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = records.select(
        "key", "value", F.lit(target.rstrip("/").rsplit("/", 1)[-1]).alias("topic"), F.spark_partition_id().alias("partition"),
        (F.unix_millis(F.current_timestamp()) * OFFSETS_PER_MILLISECOND + row).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    placed.write.mode("append").format(fmt).options(**options).save(target)
