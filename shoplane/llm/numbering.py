"""Gapless row numbers without a global sort or a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.common import stored

MIN_SLICES = 4096
ROWS_PER_SLICE = 100_000


def number_rows(rows: DataFrame, groups: list[str], identity: list[str]) -> DataFrame:
    """Add ``index`` (long, gapless from 0 within each value of ``groups``).

    Rows are cut into slices by a hash of ``identity`` and numbered inside
    their slice; a table with one count per slice gives the offsets. A group
    that holds most rows is therefore spread over all slices. The number of
    slices follows from the row count alone, so the same rows get the same
    numbers on any cluster. Rows equal in ``identity`` are interchangeable.

    ``rows`` is read three times: pass a stored table.
    """
    slices = max(MIN_SLICES, rows.count() // ROWS_PER_SLICE)
    key = [*groups, "slice"]
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*identity), F.lit(slices)))
    counts = sliced.groupBy(key).agg(F.count("*").alias("slice_rows"))
    before = W.partitionBy(groups).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*key, F.coalesce(F.sum("slice_rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(W.partitionBy(key).orderBy(identity)) - 1
    numbered = sliced.withColumn("inside", inside).join(offsets, key)
    return numbered.select(*rows.columns, (F.col("offset") + F.col("inside")).alias("index"))


def number_in_order(rows: DataFrame, cut: list[str], order: list[str]) -> DataFrame:
    """Add ``number`` (long, gapless from 0 over the whole table) in ascending ``order``.

    ``cut`` are the columns that range partitions are cut by; they must agree
    with ``order`` but may be shorter, so that no long text is sampled. Rows are
    stored as sorted, each with its place in its partition; the table that
    turns places into numbers has one row per partition.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored(rows.repartitionByRange(*cut).sortWithinPartitions(*order)
                    .select(*rows.columns, F.spark_partition_id().alias("part"), in_partition.alias("place")), "ordered")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("part_rows"))
    starts = starts.select("part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part").select(*rows.columns, (F.col("start") + F.col("place")).alias("number"))
