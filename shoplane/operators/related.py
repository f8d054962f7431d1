"""Products whose viewers also viewed other products more often than by chance.

Most users viewed few products.  The products of such a user go, as one list, to each of them,
and a task counts what the lists of a product have in common; only the best go on.  A crawler
viewed nearly all products, and its pairs would number the square of the catalog.  Its views are
marks on the products instead, and two products compare their marks.  Products that only crawlers
have in common fall into classes, those with the same crawlers and the same number of viewers:
all products of a class score alike, so only the classes are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Users who viewed at most so many different products always have them paired up.
MOST_PAIRED = 200
COUNTED_AT_ONCE = 2_000_000  # pairs that a task gathers before it scores them
PAIR = ["product_id", "related_id", "common", "viewers", "related_viewers"]


def _column_cell(n: Column, expected: Column) -> Column:
    return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)


def _array_cell(n: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1))


def likelihood_ratio(both, first, second, total, cell: Callable = _column_cell):
    """Log-likelihood ratio of the 2x2 table of ``total`` users by having viewed either product."""
    return 2 * sum(cell(n, row * 1.0 * column / total) for n, row, column in (
        (both, first, second), (first - both, first, total - second), (second - both, total - first, second),
        (total - first - second + both, total - first, total - second)))


def _scored(pairs: DataFrame, users: int) -> DataFrame:
    """Pairs that are related, with their ``score``; ``pairs`` has ``common``, ``viewers`` and ``related_viewers``."""
    by_chance = F.col("viewers").cast("double") * F.col("related_viewers")
    score = likelihood_ratio(F.col("common"), F.col("viewers"), F.col("related_viewers"), F.lit(users))
    return pairs.where((F.col("common") >= 2) & (F.col("common") * F.lit(float(users)) > by_chance)).withColumn("score", F.round(score, 6))


def _first(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def _class_candidates(items: DataFrame, users: int, k: int) -> DataFrame:
    """Each product's ``k`` best by the wide users alone, with ``common`` and the viewers of both.

    Any other viewer in common only raises a score.  So a product without one that is among the
    ``k`` best of all is among the ``k`` best here too, and one with others in common stands
    no higher than it should.
    """
    kind = ["crowd", "viewers"]
    seen = items.where(F.size("crowd") >= 2)
    # One more than k, since a product may meet itself.
    members = (_first(seen.where("sold"), kind, [F.col("product_id")], k + 1).groupBy(*kind)
               .agg(F.collect_list("product_id").alias("members")))
    left = seen.select(*kind).distinct().select(*kind, F.explode("crowd").alias("user_id"))
    right = members.select(F.struct(*kind).alias("other"), F.explode("crowd").alias("user_id"))
    common = (left.join(right, "user_id").groupBy(*kind, "other").agg(F.count("*").alias("common"))
              .withColumn("related_viewers", F.col("other.viewers")))
    best = (_scored(common, users).join(members.select(F.struct(*kind).alias("other"), "members"), "other")
            .select(*kind, "score", "common", "related_viewers", F.explode("members").alias("related_id")))
    best = _first(best, kind, [F.col("score").desc(), F.col("related_id")], k + 1)
    return seen.select("product_id", *kind).join(best, kind).where("product_id != related_id").select(*PAIR)


def _best_of_lists(users: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the viewers that a product has in common with others, and hands on its ``k`` best.

    Rows are sorted by product; each has the products that one of its viewers viewed.
    """
    def counted(batch: pa.RecordBatch) -> np.ndarray:
        """Columns: product and related product in one number, viewers in common, marks in common, viewers of both."""
        lists = batch.column("related_ids")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        product, related = batch.column("product_id").to_numpy().astype(np.int64)[row], lists.flatten().to_numpy().astype(np.int64)
        pair, at, paired = np.unique((product << 32) + (related + 2**31), return_index=True, return_counts=True)
        row = row[at]
        own = batch.column("marks").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
        other = batch.column("related_marks").flatten().to_numpy().view(np.uint64).reshape(len(related), own.shape[1])
        marks = np.bitwise_count(own[row] & other[at]).sum(axis=1, dtype=np.int64)
        return np.stack([pair, paired, marks, batch.column("viewers").to_numpy()[row], batch.column("related_viewers").flatten().to_numpy()[at]])

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1))
        paired = np.add.reduceat(rows[1], starts)
        rows = rows[:, starts]
        rows[1] = paired
        return rows

    def best(rows: np.ndarray) -> pa.RecordBatch:
        product, related = rows[0] >> 32, (rows[0] & 0xFFFFFFFF) - 2**31
        common, viewers, others = rows[1] + rows[2], rows[3], rows[4]
        kept = np.flatnonzero((product != related) & (common >= 2) & (common * float(users) > viewers * others.astype(float)))
        product, related, common, viewers, others = (x[kept] for x in (product, related, common, viewers, others))
        score = np.floor(likelihood_ratio(common, viewers, others, users, _array_cell) * 1e6 + 0.5)
        order = np.lexsort((related, -score, product))
        starts = np.flatnonzero(np.diff(product[order], prepend=-2**40))
        place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        order = order[place < k]
        return pa.RecordBatch.from_arrays([pa.array(x[order].astype(kind)) for x, kind in (
            (product, np.int32), (related, np.int32), (common, np.int64), (viewers, np.int64), (others, np.int64))], names=PAIR)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, enough = [], 0, COUNTED_AT_ONCE
        for batch in batches:
            if not batch.num_rows:
                continue
            parts.append(counted(batch))
            size += parts[-1].shape[1]
            if size > enough:
                rows = merged(parts)
                # The last product may go on in the next batch.
                last = np.searchsorted(rows[0], rows[0, -1] >> 32 << 32)
                yield best(rows[:, :last])
                parts, size = [rows[:, last:]], rows.shape[1] - last
                enough = max(COUNTED_AT_ONCE, 2 * size)
        if parts:
            yield best(merged(parts))

    return scored


def also_viewed(views: DataFrame, sold: DataFrame, k: int = 10, most_paired: int | None = None) -> DataFrame:
    """(product_id, rank, related_id, common, score, name): the ``k`` products most related to each viewed one.

    ``views`` has distinct (user_id, product_id) and is read several times; ``sold`` has the text
    ``product_id`` and ``name`` of products that may be shown.  Two products are related if at
    least two users viewed both, and more than chance would have it.  Equal scores go to the
    smaller id.  Products without related ones have no rows.  Users who viewed more than
    ``most_paired`` products are compared by marks; by default those whose pairs alone would
    outnumber all views.
    """
    sizes = views.groupBy("user_id").agg(F.count("*").alias("products"))
    users, total = sizes.agg(F.count("*"), F.coalesce(F.sum("products"), F.lit(0))).first()
    if most_paired is None:
        most_paired = max(MOST_PAIRED, math.isqrt(total))
    # At most the square root of all views, by default.
    wide = (sizes.where(F.col("products") > most_paired)
            .select("user_id", (F.row_number().over(Window.orderBy("user_id")) - 1).alias("wide")))
    words = -(-wide.count() // 64) or 1
    marked = views.join(wide, "user_id", "left")
    names = sold.select(F.col("product_id").alias("related_text"), "name")
    marks = F.expr(f"transform(sequence(0, {words - 1}), w -> aggregate(filter(crowd, u -> u div 64 = w), 0L, (m, u) -> m | shiftleft(1L, u % 64)))")
    items = (marked.groupBy("product_id").agg(F.count("*").alias("viewers"), F.sort_array(F.collect_list("wide")).alias("crowd"))
             .join(names.select("related_text", F.lit(True).alias("sold")), F.col("product_id").cast("string") == F.col("related_text"), "left")
             .select("product_id", "viewers", "crowd", marks.alias("marks"), F.coalesce("sold", F.lit(False)).alias("sold")))
    narrow = marked.where("wide IS NULL").select("user_id", "product_id").join(items.drop("crowd"), "product_id")
    lists = (narrow.where("sold").groupBy("user_id").agg(F.collect_list(F.struct("product_id", F.col("viewers").cast("int").alias("viewers"), "marks")).alias("list"))
             .select("user_id", F.col("list.product_id").alias("related_ids"), F.col("list.viewers").alias("related_viewers"), F.flatten("list.marks").alias("related_marks")))
    paired = (narrow.drop("sold").join(lists, "user_id").drop("user_id").repartition("product_id").sortWithinPartitions("product_id")
              .mapInArrow(_best_of_lists(users, k), "product_id int, related_id int, common long, viewers long, related_viewers long"))
    pairs = (paired.unionByName(_class_candidates(items, users, k)).groupBy("product_id", "related_id", "viewers", "related_viewers")
             .agg(F.max("common").alias("common")))
    best = _first(_scored(pairs, users), ["product_id"], [F.col("score").desc(), F.col("related_id")], k)
    return (best.join(names, F.col("related_id").cast("string") == F.col("related_text"))
            .select("product_id", "rank", "related_id", "common", "score", "name"))
