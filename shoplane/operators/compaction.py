"""An archive that grew by small files, rewritten into few large ones per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]


def _by_day(records: DataFrame) -> DataFrame:
    """(day, rows, records, content, products) of an archive; copies of a record count once in ``content``."""
    fields = [c for c in records.columns if c not in ("day", "batch_id")]
    summed = records.select("day", *POSITION, "product_id", F.xxhash64(F.to_json(F.struct(*fields))).alias("digest"))
    once = summed.groupBy("day", *POSITION).agg(F.count("*").alias("rows"), F.max("digest").alias("digest"), F.max("product_id").alias("product_id"))
    return once.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("records"), F.sum(F.col("digest").cast("decimal(38,0)")).alias("content"),
                                   F.count_distinct("product_id").alias("products"))


def rewrite_by_day(archive: DataFrame, target: str) -> DataFrame:
    """Write every archived record once to ``target``, a folder per UTC day of its ``timestamp``.

    Rows equal in topic, partition and offset are copies.  Records are cut into ranges of time,
    so a day has as many files as its size asks for, however uneven days are.  The new archive
    is read back and compared with the old one; a difference raises.  Returns (day, records,
    copies, products).
    """
    spark = archive.sparkSession
    dated = archive.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")))
    (dated.drop("batch_id").dropDuplicates(POSITION).repartitionByRange("day", "timestamp").sortWithinPartitions("day", "timestamp", "partition", "offset")
     .write.mode("error").partitionBy("day").parquet(target))
    before, after = _by_day(dated), _by_day(spark.read.schema(dated.drop("batch_id").schema).parquet(target))
    both = before.alias("old").join(after.alias("new"), "day", "full").select(
        "day", F.col("new.records"), (F.col("old.rows") - F.col("new.rows")).alias("copies"), F.col("new.products"),
        (F.struct("old.records", "old.content").eqNullSafe(F.struct("new.records", "new.content")) & (F.col("new.rows") == F.col("new.records"))).alias("equal"))
    both.write.parquet(f"{target.rstrip('/')}_report")
    report = spark.read.parquet(f"{target.rstrip('/')}_report")
    if not report.where(~F.coalesce("equal", F.lit(False))).isEmpty():
        raise RuntimeError(f"{target} differs from the archive it was written from")
    return report.drop("equal")
