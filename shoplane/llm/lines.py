"""Lines that many documents share: menus, notices, boilerplate.

Every line becomes a 64-bit hash of its key (the line without blanks at its
ends, A-Z lower-cased). Lines are range-partitioned by hash and sorted by
document and position, so that one pass over each hash sees its first
occurrence and counts its documents. What comes back is one compact bitmap per
document that says which lines stay; texts are never shuffled for the search.

A hash that holds a large part of all lines would fill one task. Hashes with
over a thousandth of all lines (so fewer than a thousand) are settled by
partial aggregation instead, and their verdict is broadcast.

Defined results: a null or empty text is one empty line; blank lines always
stay; rows equal in id and text count as one document; an empty table gives an
empty result. Hash collisions could drop a line that is not shared: with a
trillion different lines, fewer than a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.common import BLANKS, HEAVY_SHARE, ascii_lower, document_key, documents, light, stored

KEY_LONGS = 8  # what a row takes besides its bitmap
BITS = 63  # lines per bitmap word, so that a word never turns negative


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: Column) -> Column:
    """One hash per line, null for a blank line."""
    def key_hash(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANKS))
        return F.when(key != "", F.xxhash64(key))

    return F.transform(split_lines(ascii_lower(text)), key_hash)


def shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Bitmaps ``keep`` for the documents that lose lines.

    A line is lost when its key stands in ``min_documents`` documents or more;
    ``keep_first`` spares its first occurrence (by document id, then
    position). Bit p % 63 of ``keep[p / 63]`` is 1 if line p stays; lines past
    the last word stay. Result: ``document``, ``keep``.
    """
    hashed = stored(docs.select(document_key(), line_hashes(F.col("text")).alias("hashes")), "line-hashes")
    lines = stored(hashed.dropDuplicates(["document"])
                   .select("document", F.posexplode("hashes").alias("position", "hash")).filter("hash IS NOT NULL"), "lines")

    heavy_rows = max(min_documents, lines.count() // HEAVY_SHARE)
    heavy = lines.groupBy("hash").count().filter(F.col("count") > heavy_rows).select("hash")
    heavy = stored(heavy, "heavy-lines")
    place = F.struct("document", "position")
    verdicts = (lines.join(F.broadcast(heavy), "hash").groupBy("hash")
                .agg(F.min(place).alias("first"), F.count_distinct("document").alias("documents")))
    often = lines.join(F.broadcast(verdicts), "hash").withColumn("is_first", place == F.col("first")).drop("first")

    by_hash = W.partitionBy("hash")
    in_order = by_hash.orderBy("document", "position")
    seldom = (lines.join(F.broadcast(heavy), "hash", "left_anti")
              .repartitionByRange("hash").sortWithinPartitions("hash", "document", "position")
              .withColumn("before", F.lag("document").over(in_order))
              .withColumn("documents", F.sum(F.when(F.col("before").eqNullSafe(F.col("document")), 0).otherwise(1)).over(by_hash))
              .withColumn("is_first", F.col("before").isNull()).drop("before"))

    lost = often.unionByName(seldom).filter(F.col("documents") >= min_documents)
    if keep_first:
        lost = lost.filter(~F.col("is_first"))
    words = (lost.groupBy("document", F.floor(F.col("position") / BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("position") % BITS).cast("int"))).alias("lost"))
             .groupBy("document").agg(F.map_from_entries(F.collect_list(F.struct("word", "lost"))).alias("lost")))
    kept = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("lost"))),
                       lambda word: F.lit(2**BITS - 1) - F.coalesce(F.try_element_at("lost", word), F.lit(0)))
    return words.select("document", kept.alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that a bitmap keeps; a null bitmap keeps all."""
    def stays(_: Column, position: Column) -> Column:
        word = F.get(keep, F.floor(position / BITS).cast("int"))
        return F.coalesce(F.getbit(word, (position % BITS).cast("int")), F.lit(1)) == 1

    return F.when(keep.isNull(), split_lines(text)).otherwise(F.filter(split_lines(text), stays))


def without_shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``n_lines``,
    ``n_dropped`` and ``kept_text`` (the lines that stay, joined again)."""
    bitmaps = stored(shared_lines(docs, min_documents, keep_first), "line-bitmaps")
    rows = docs.select(F.struct("*").alias("row"), document_key())
    text = F.col("row.text")
    return (rows.join(light(bitmaps, F.size("keep") + KEY_LONGS), "document", "left")
            .select("row", F.size(split_lines(text)).cast("long").alias("n_lines"), kept_lines(text, F.col("keep")).alias("kept"))
            .select("row", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept_text")))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the digest of what is left."""
    return without_shared_lines(documents(spark, folder)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
