"""Training batches with little padding: optimal length buckets.

Sequences of similar length share a bucket and are padded to its boundary.
Dynamic programming over the histogram of all lengths finds the boundaries
with the least padding in total. Inside a bucket, a batch takes as many
sequences as its token budget holds at the bucket's length.

Tokens are words unless the caller gives token counts. A document longer than
the longest sequence is cut into pieces, so nothing is lost.

Defined results: a document without tokens has one row without bucket and
batch; repeated rows are packed as often as they occur; a null text has no
tokens; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.common import documents, stored, word_count
from shoplane.llm.numbering import number_rows

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 32_768


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding.

    The cost of a range is its number of sequences times its upper bound; the
    tokens themselves are the same for every choice.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    below = np.concatenate([[0], np.cumsum([histogram[int(n)] for n in lengths])]).astype(float)
    best = np.where(below == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        # cost[i, j]: sequences up to the j-th length, the last range starting after the i-th
        cost = best[:, None] + (below[None, 1:] - below[:, None]) * lengths
        cost[np.arange(len(below))[:, None] > np.arange(len(lengths))] = np.inf
        cuts.append(cost.argmin(axis=0))
        best = np.concatenate([[0.0], cost.min(axis=0)])
    bounds, end = [], len(lengths)
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(cut[end - 1])
    return bounds[::-1]


def pack(docs: DataFrame, tokens: Column | None = None, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` and ``length`` in tokens,
    ``bucket`` (its padded length), ``batch`` (gapless from 0 in a bucket) and
    ``place`` in the batch.

    The histogram has at most ``max_length`` entries, whatever the input.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError("a batch must hold the longest sequence")
    total = word_count(F.col("text")) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    pieces = stored(docs.select("doc_id", total.alias("total")).select("doc_id", "total", F.explode(starts).alias("start"))
                    .select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(max_length)).cast("int").alias("length")),
                    "sequences")
    histogram = {r.length: r["count"] for r in pieces.filter("length > 0").groupBy("length").count().collect()}
    bounds = best_boundaries(histogram, buckets)
    bucket = F.lit(None).cast("int")
    for bound in reversed(bounds):
        bucket = F.when(F.col("length") <= bound, F.lit(bound)).otherwise(bucket)
    placed = number_rows(pieces.withColumn("bucket", F.when(F.col("length") > 0, bucket).otherwise(0)), ["bucket"],
                         ["doc_id", "start", "length"])
    room = F.floor(F.lit(batch_tokens) / F.nullif("bucket", F.lit(0)))
    return placed.select("doc_id", "start", "length", F.nullif("bucket", F.lit(0)).alias("bucket"),
                         F.floor(F.col("index") / room).alias("batch"), (F.col("index") % room).cast("int").alias("place"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket, batch and place of every document's sequences."""
    return pack(documents(spark, folder))
