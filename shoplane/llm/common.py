"""Text expressions and storage steps shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.session import run_dir

# A word is a run of characters other than space and the five ASCII line and tab characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
# A key is heavy when it has over one row in so many.
HEAVY_SHARE = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared working folder and read them back.

    Later steps then start from files that outlive any executor, and every
    step sees the same rows.
    """
    path = f"{run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; plain ASCII text takes the faster built-in."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(folded)


def document_key() -> Column:
    """Key ``document`` that tells rows apart even where ids are null or repeated.

    It pairs the id with a hash of the text: rows that share an id keep their
    own results, and rows equal in both count as one document. Keys compare
    as whole values, so a null id matches a null id.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def lookup(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with a stored ``table`` that has one row per key
    and the number of rows it will meet in the column ``n_rows``.

    Keys of more than a thousandth of all ``total`` rows are fewer than a
    thousand: they are broadcast, so that no key fills a task of its own.
    """
    heavy = F.col("n_rows") > total / HEAVY_SHARE
    hot, rest = table.filter(heavy).drop("n_rows"), table.filter(~heavy).drop("n_rows")
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)))


# Longs that a broadcast table may hold: 32 MB.
LIGHT_LONGS = 1 << 22


def light(table: DataFrame, longs: Column) -> DataFrame:
    """``table`` marked for broadcast if its rows hold few ``longs`` in all.

    Texts then stay where they are and the table comes to them; a larger table is
    joined by one shuffle of the texts.
    """
    return F.broadcast(table) if (table.agg(F.sum(longs)).first()[0] or 0) <= LIGHT_LONGS else table
