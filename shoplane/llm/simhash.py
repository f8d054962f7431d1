"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position of its shingles' 64-bit
hashes, set if over half of them set it. Fingerprints that differ in few bits
are linked, and linked documents form a group.

The search works on different fingerprints only, so exact copies cost one row.
Two fingerprints at a distance of at most d agree in one of d + 1 bit blocks,
which gives the candidates. Each fingerprint's distances to a table of
reference fingerprints (pivots) are computed once; a pair whose distances to
any pivot differ by more than d cannot be close and is discarded, and the rest
is verified. A block value shared by very many fingerprints would need a
quadratic number of comparisons; at a distance of two its members are linked
exactly through the values one flipped bit away from them, which is linear.

Defined results: a null text and a text without words have fingerprint zero and
are linked like any other; rows that share an id are grouped one by one; a
group of rows without ids has no id; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.llm.common import document_key, documents, lookup, stored
from shoplane.llm.components import components

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
CROWDED = 1000  # fingerprints that share a block value before bit flips take over
SHINGLES_AT_ONCE = 1 << 16
ROWS_PER_TASK = 50_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes: A-Z and ASCII blanks only
    size = min(shingle_words, len(words))
    if not size:
        return 0
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        block = np.fromiter(digests, np.uint64, min(SHINGLES_AT_ONCE, count - start))
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit number."""
    @F.arrow_udf(T.LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of_texts(text)


def close_groups(prints: np.ndarray, blocks: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the smallest index linked to it inside its block
    value; rows are sorted by ``blocks``."""
    to_pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(prints))
    left, gap = np.arange(len(prints)), 0
    while left.size:
        gap += 1
        left = left[left + gap < len(prints)]
        left = left[blocks[left] == blocks[left + gap]]
        maybe = left[(np.abs(to_pivots[left] - to_pivots[left + gap]) <= distance).all(axis=1)]
        linked = maybe[np.bitwise_count(prints[maybe] ^ prints[maybe + gap]) <= distance]
        a, b = group[linked], group[linked + gap]
        while (a != b).any():  # hang the higher root under the lower one until every link is inside one tree
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group != group[group]).any():
                group = group[group]
            a, b = group[linked], group[linked + gap]
    return group


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` (each
    given once) whose distance is at most ``distance``; not every close pair
    is listed, but its two ends are always connected."""
    edges = np.linspace(0, 64, distance + 2).astype(int)
    blocks = F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(
            F.lit(int(np.array([(1 << int(to)) - (1 << int(start))], np.uint64).view(np.int64)[0]))).alias("bits"))
        for i, (start, to) in enumerate(zip(edges, edges[1:], strict=False))))
    placed = stored(prints.select("fingerprint", F.explode(blocks).alias("block")), "fingerprint-blocks")
    shared = placed.groupBy("block").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    shared = stored(shared.withColumn("crowded", F.lit(distance == 2) & (F.col("n_rows") > CROWDED)), "shared-blocks")
    placed = lookup(placed, shared, "block", placed.count())
    placed = stored(placed, "candidates")
    tasks = max(64, placed.count() // ROWS_PER_TASK)

    def inside(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "bits", "fingerprint"], ignore_index=True)
        values = rows["fingerprint"].to_numpy()
        blocks = np.cumsum((rows[["part", "bits"]].diff() != 0).any(axis=1).to_numpy())
        group = close_groups(values.view(np.uint64), blocks, distance)
        linked = group != np.arange(len(values))
        return pd.DataFrame({"a": values[group[linked]], "b": values[linked]})

    few = (placed.filter("NOT crowded").select("fingerprint", "block.part", "block.bits")
           .groupBy(F.pmod(F.xxhash64("part", "bits"), F.lit(tasks))).applyInPandas(inside, "a long, b long"))
    many = placed.filter("crowded").select("fingerprint").distinct()
    return few.unionByName(flip_links(many))


def flip_links(prints: DataFrame) -> DataFrame:
    """The same links for a crowd and two bits: fingerprints two bits apart
    share a value one flip away from both, and no value has more than 65
    fingerprints around it, all within two bits of each other."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.col("fingerprint").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    around = prints.select("fingerprint", F.explode(F.array_append(flips, F.col("fingerprint"))).alias("value"))
    return (around.groupBy("value").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1).select("a", F.explode("members").alias("b")).filter("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Per row of ``docs``: ``document``, ``fingerprint``, ``component_id`` (the
    smallest id of its group) and ``kept`` (the document that stands for the
    group: the one with that id, or any one if the group has no ids)."""
    printed = stored(docs.select(document_key(), fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    by_id = F.struct(F.col("document.doc_id").isNull(), F.col("document"))
    prints = stored(printed.groupBy("fingerprint").agg(F.count("*").alias("n_rows"), F.min(by_id).alias("first")), "prints")
    labels = components(close_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = stored(prints.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")), "groups")
    firsts = grouped.groupBy("label").agg(F.min("first").getField("document").alias("kept_document"))
    table = stored(grouped.join(firsts, "label").select("fingerprint", "n_rows", "kept_document"), "group-firsts")
    return lookup(printed, table, "fingerprint", printed.count()).select(
        "document", "fingerprint", F.col("kept_document.doc_id").alias("component_id"),
        (F.col("document") == F.col("kept_document")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "document.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
