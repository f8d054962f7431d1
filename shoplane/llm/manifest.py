"""A Merkle manifest: one digest for a whole table, and a short proof for every row.

Every row becomes a leaf digest. Inside each group the leaves stand in order,
and every ``FANOUT`` consecutive ones are hashed into a parent until one digest
is left; the groups' digests are joined in the same way into the root. Whoever
holds the root can check any single row from the row and its proof: the
digests of its siblings on the way up.

Parents are formed by a slot pivot: conditional aggregates spread the children
of a block into columns, one per slot. Hashing the concatenated columns gives
the parent, and the columns without a node's own are its siblings. A block
covers ``LEVELS`` levels, so a billion rows take eight shuffles, each a
sixteenth of the one before.

Defined results: a null field counts as "-"; rows of equal order are told apart
by their leaf digests, and equal rows are interchangeable; a group of one leaf is
its own digest; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.common import stored
from shoplane.llm.numbering import number_in_order
from shoplane.operators.joins import broadcast_if_small

FANOUT = 2
LEVELS = 4
SLOTS = FANOUT**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after the other; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, ":" and its value, or "-" if null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``SLOTS`` consecutive nodes: its slots, their paths to
    the block's own node, and that node's ``digest``.

    ``nodes`` has ``tree``, ``place`` (gapless from 0), ``size`` (nodes of the
    tree at this level), ``digest`` and ``item`` (anything to carry along).
    """
    slot = F.col("place") % SLOTS
    spread = nodes.groupBy("tree", "size", F.floor(F.col("place") / SLOTS).alias("block")).agg(
        *(F.max(F.when(slot == s, F.struct("digest", "item"))).alias(f"slot_{s}") for s in range(SLOTS)))
    level = [f"slot_{s}.digest" for s in range(SLOTS)]
    size, paths = F.col("size"), [[] for _ in range(SLOTS)]
    for height in range(LEVELS):
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        for s in range(SLOTS):
            run, own = divmod(s // FANOUT**height, FANOUT)
            siblings = F.struct(F.concat_ws("", *runs[run][:own]).alias("before"), F.concat_ws("", *runs[run][own + 1:]).alias("after"))
            paths[s].append(F.when(size > 1, siblings))
        # A tree that is down to one node keeps it; a run without nodes has no parent.
        parents = [F.when((size > 1) & F.col(run[0]).isNotNull(), digest(*map(F.col, run))).otherwise(F.col(run[0])) for run in runs]
        level = [f"level_{height}_{i}" for i in range(len(runs))]
        spread = spread.select("*", *(parent.alias(name) for parent, name in zip(parents, level, strict=True)))
        size = F.ceil(size / FANOUT)
    slots = F.array(*(F.struct(F.lit(s).alias("slot"), F.col(f"slot_{s}").alias("node"), F.array_compact(F.array(*path)).alias("path"))
                      for s, path in enumerate(paths)))
    return spread.select("tree", "block", size.alias("size"), F.col(level[0]).alias("digest"),
                         F.filter(slots, lambda s: s["node"].isNotNull()).alias("slots"))


def prove(leaves: DataFrame) -> DataFrame:
    """``tree``, ``item``, ``digest``, ``path`` and ``root`` of every leaf.

    ``leaves`` has ``tree``, ``place`` (gapless from 0 in each tree), ``size``
    (leaves of the tree), ``digest`` and ``item``. A path lists the siblings
    ``before`` and ``after`` the node on each level, from the leaf up.
    """
    # Trees are compared as whole values, so that a null tree is one, too.
    nodes, steps = leaves.withColumn("tree", F.struct("tree")), []
    while not steps or not steps[-1].filter("size > 1").isEmpty():
        steps.append(stored(_blocks(nodes), "manifest-blocks"))
        nodes = steps[-1].select("tree", F.col("block").alias("place"), "size", "digest", F.lit(None).cast("boolean").alias("item"))
    above = steps[-1].select("tree", "block", F.array().cast("array<struct<before:string,after:string>>").alias("rest"), F.col("digest").alias("root"))
    for step in reversed(steps):
        nodes = (step.join(above, ["tree", "block"])
                 .select("tree", "block", "rest", "root", F.explode("slots").alias("slot"))
                 .select("tree", (F.col("block") * SLOTS + F.col("slot.slot")).alias("block"), F.concat("slot.path", "rest").alias("rest"), "root", "slot.node"))
        above = nodes.drop("node")
    return nodes.select("tree.tree", "node.item", "node.digest", F.col("rest").alias("path"), "root")


def fold(start: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its path."""
    return F.aggregate(path, start, lambda own, step: digest(step["before"], own, step["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and left to right."""
    return digest(F.transform(path, lambda step: F.concat(step["before"], step["after"])))


def manifest(rows: DataFrame, group: str, order: str, fields: list[str]) -> DataFrame:
    """Every row's ``order`` column with ``leaf``, ``subroot`` (the digest of its
    ``group``), ``root`` and ``path`` (its siblings up to the root).

    Groups are ordered by value, null first.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("item"), leaf(*(F.col(f) for f in fields)).alias("digest"))
    ordered = stored(number_in_order(leaves, ["tree", "item", "digest"], ["tree", "item", "digest"]), "manifest-leaves")
    same = F.struct("tree").alias("same")
    sizes = ordered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    placed = ordered.select("*", same).join(broadcast_if_small(stored(sizes.select("first", "size", same), "manifest-sizes")), "same")
    proven = stored(prove(placed.select("tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "item")), "manifest-groups")

    subroots = stored(number_in_order(proven.select("tree", "root").distinct(), ["tree"], ["tree"]), "manifest-subroots")
    tops = prove(subroots.select(F.lit(0).alias("tree"), F.col("number").alias("place"), F.lit(subroots.count()).alias("size"),
                                 F.col("root").alias("digest"), F.struct("tree").alias("item")))
    tops = stored(tops.select(F.col("item").alias("same"), F.col("path").alias("top_path"), F.col("root").alias("top")), "manifest-tops")
    return (proven.select("*", same).join(broadcast_if_small(tops), "same")
            .select(F.col("item").alias(order), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("top").alias("root"), F.concat("path", "top_path").alias("path")))
