"""From raw documents to packed training batches, in five stages.

Each stage takes what its predecessor kept: documents of low quality go, lines
that many documents share go, one document of each near-duplicate group stays,
sources are mixed to their target weights (documents drop out or repeat), and
what is left is packed into batches. All stages but the last return documents
with their own columns, whatever those are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import lines, mixing, packing, quality, simhash
from shoplane.llm.common import document_key, documents, light, stored, word_count


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).filter("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text.

    The first occurrence of a line stays, so that a text with many copies keeps one whole copy.
    """
    cleaned = lines.without_shared_lines(docs, keep_first=True)
    changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.when(changed, F.col("kept_text")).otherwise(F.col("row.text")))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(changed, F.length("kept_text")).otherwise(F.col("row.n_chars")))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each document.

    Most documents stay, so only the others' keys are looked up: those that go, and those
    with more than one row.
    """
    judged = simhash.near_duplicates(docs).groupBy("document").agg(F.count("*").alias("n_rows"), F.max("kept").alias("kept"))
    special = stored(judged.filter("NOT kept OR n_rows > 1"), "dropped-or-repeated")
    rows = docs.select(F.struct("*").alias("row"), document_key()).join(light(special, F.lit(lines.KEY_LONGS)), "document", "left")
    repeated = rows.filter("kept AND n_rows > 1").groupBy("document").agg(F.first("row").alias("row"))
    return rows.filter("kept IS NULL").select("row").unionByName(repeated.select("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    sizes = mixing.sized(docs)
    plan = mixing.mix_plan(sizes, mixing.repeating_weights(sizes))
    rows = docs.select(F.struct("*").alias("row"), document_key(), "source", word_count(F.col("text")).alias("size"))
    taken = mixing.with_copies(rows, plan).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bucket, batch and place of every remaining document's sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored
    before the next stage reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
