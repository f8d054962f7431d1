"""Connected components of a link table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it reaches) of every linked node.

    ``links`` has the columns ``a`` and ``b``. Each pass takes the smallest
    label among a node's neighbours, then the label of that label, so the
    number of passes grows with the logarithm of the longest chain. Every pass
    is stored, and only a count comes back to say whether anything changed.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("lower"))
        far = labels.select(F.col("node").alias("lower"), F.col("label").alias("far"))
        jumped = stored(lower.join(far, "lower").select("node", F.col("label").alias("before"), F.least("lower", "far").alias("label")), "labels")
        labels = jumped.select("node", "label")
        if jumped.filter("label <> before").isEmpty():
            return labels
