"""A reproducible shuffle of any table into shards with computable places.

Every row gets a global number. A Feistel network permutes the numbers: it
maps a power-of-four range onto itself, and a value that falls past the last
row walks on through the network until it lands inside. The place of a row
follows from its number, the row count and the seed alone, so a reader can
compute where any row went, and which row stands at any place.

Shards differ by at most one row, however large a group of equal texts is.

Defined results: a null text counts as empty; rows that share an id get places
of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.llm.common import documents, stored
from shoplane.llm.numbering import number_rows

ROUNDS = 4


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A fixed 64-bit scramble of each value (multiply and shift)."""
    x = (half ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permute numbers of 0 to ``total`` - 1 among themselves, or undo it."""
    width = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(width)) - 1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> width, out[outside] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mixed(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[outside] = (left << width) | right
        outside = out >= total
    return out.astype(np.int64)


def shuffled_place(index: Column | str, total: int, seed: int) -> Column:
    @F.pandas_udf(T.LongType())
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    return place(index)


def shard_rows(rows: DataFrame, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to
    a stored table. ``identity`` are the columns that fix the row numbers."""
    total = rows.count()
    whole = rows.select(F.struct("*").alias("row"))  # no column of the caller meets one of the numbering
    placed = number_rows(whole, [], [f"row.{name}" for name in identity]).withColumn("place", shuffled_place("index", total, seed))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "shard-rows")
    return shard_rows(rows, ["doc_id", "size", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
