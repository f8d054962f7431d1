"""Source mixes with target weights, by entropy balancing.

Every source has a target number of words. Among all ways to weigh its documents that
meet the target, with no weight above ``MAX_COPIES``, the one closest to the corpus (in
relative entropy, counted in documents) gives a document of ``size`` words the rate
exp(dual value * size), or the limit if that is lower. So a source that must shrink
gives up its long documents first, and one that must grow repeats them first.

The dual has one value per source. Newton steps find all values at once; each step sums
over the whole table, reduced to how many documents of each size a source has. Rates
then become whole copies, from the longest documents to the shortest, so that short
documents make up for what long ones cannot meet.

Defined results: a null source is a source of its own; a null text has no
words; rows that share an id are treated one by one, and rows equal in id and
text get the same number of copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.llm.common import document_key, documents, stored, word_count

MAX_COPIES = 3
NEWTON_STEPS = 60
PRECISION = 1e-7  # of a target


def sized(docs: DataFrame) -> DataFrame:
    """``document``, ``source`` and ``size`` in words, stored."""
    return stored(docs.select(document_key(), "source", word_count(F.col("text")).alias("size")), "document-sizes")


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Share all words among the sources by ``weights`` (``source``, ``weight``).

    A target stops at ``MAX_COPIES`` times the source's words and the rest goes
    to the others by weight, until no target is above. That is one water level:
    a source gets weight times level, or its limit. With sources in the order
    of limit per weight, the level is the highest that any of them would set
    if all before it were at their limit. Returns one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    limit = F.col("source_size") * MAX_COPIES
    full_first = W.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(full_first.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = ((F.sum("source_size").over(W.partitionBy()) - before)
             / F.sum("weight").over(full_first.rowsBetween(W.currentRow, W.unboundedFollowing)))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(W.partitionBy()))
    return levelled.select("source", "source_size",
                           F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def source_duals(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``dual`` value of each source, by safeguarded Newton steps.

    The words that a dual value takes grow with it. The smallest document of a source
    bounds the answer from both sides; a step that leaves the bounds halves them
    instead, in logarithms where both have one sign. Every step is stored, and only a
    count comes back to say whether a source still misses its target.
    """
    counts = sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents"))
    counts = stored(counts.select(F.struct("source").alias("key"), "size", "documents"), "size-counts")
    least = counts.groupBy("key").agg(F.min("size").alias("least"))
    down, up = F.col("target") < F.col("source_size"), F.log(F.lit(1.0 * MAX_COPIES)) / F.col("least")
    state = (targets.select(F.struct("source").alias("key"), "source_size", "target").join(least, "key").filter("target > 0")
             .withColumn("low", F.when(down, F.log(F.col("target") / F.col("source_size")) / F.col("least")).otherwise(0.0))
             .withColumn("high", F.when(down, 0.0).otherwise(up)).withColumn("dual", F.lit(0.0)).withColumn("met", F.lit(False)))
    state = stored(state, "duals")
    for _ in range(NEWTON_STEPS):
        tilted = F.exp(F.col("dual") * F.col("size"))
        words, free = F.col("documents") * F.col("size"), tilted < MAX_COPIES
        sums = (counts.join(state.select("key", "dual"), "key").groupBy("key")
                .agg(F.sum(words * F.least(tilted, F.lit(1.0 * MAX_COPIES))).alias("taken"),
                     F.sum(F.when(free, words * F.col("size") * tilted).otherwise(0.0)).alias("slope")))
        over = F.col("taken") > F.col("target")
        moved = (state.join(sums, "key").withColumn("low", F.when(over, F.col("low")).otherwise(F.col("dual")))
                 .withColumn("high", F.when(over, F.col("dual")).otherwise(F.col("high")))
                 .withColumn("step", F.col("dual") - F.try_divide(F.col("taken") - F.col("target"), F.col("slope"))))
        between = F.when(F.col("low") * F.col("high") > 0, F.signum("low") * F.sqrt(F.col("low") * F.col("high"))).otherwise((F.col("low") + F.col("high")) / 2)
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        met = F.abs(F.col("taken") - F.col("target")) <= PRECISION * F.col("target")
        state = stored(moved.select("key", "source_size", "target", "low", "high", F.when(met, F.col("dual")).when(inside, F.col("step")).otherwise(between).alias("dual"),
                                    met.alias("met")), "duals")
        if state.filter("NOT met").isEmpty():
            break
    duals = state.select("key", "dual")
    return (targets.select(F.struct("source").alias("key"), "*").join(duals, "key", "left").drop("key"))


def tilted_rate(dual: Column, size: Column) -> Column:
    """Copies of a document in millionths, exact so that sums do not depend on their order."""
    return F.round(1e6 * F.least(F.exp(dual * size), F.lit(1.0 * MAX_COPIES))).cast("long")


def draw(document: Column) -> Column:
    """A reproducible number in [0, 1) per document."""
    return F.pmod(F.xxhash64(document, F.lit("copies")), F.lit(1 << 40)) / (1 << 40)


def with_part(rows: DataFrame) -> DataFrame:
    """``rows`` with the size ``class`` of each document (null without words)
    and its ``portion``: fifteen portions hold a sixteenth of all documents
    each, fifteen more a sixteenth of the rest each, and so on down to single
    documents."""
    digits = F.hex((draw(F.col("document")) * (1 << 40)).cast("long"))
    return (rows.withColumn("class", F.floor(F.log2("size")))
            .withColumn("portion", F.concat(F.length(digits), F.lit("-"), F.left(digits, F.lit(1)))))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def part_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """``copies`` of every part (``class`` and ``portion``) of every source.

    Each source decides its parts from the longest documents to the shortest. A part
    takes a whole number of copies next to its documents' rate. With each class the
    rates of what is left are scaled to the words still missing, so shorter documents make
    up for what longer ones could not meet. No part takes a number of copies that
    the parts after it could not complete to the target, unless all its numbers are
    such; then it takes the one that ends nearest.
    """
    rated = with_part(sizes).filter("size > 0").join(rates.select(F.col("source").alias("name"), "dual"), F.col("source").eqNullSafe(F.col("name")))
    wanted = F.sum(F.coalesce(tilted_rate(F.col("dual"), F.col("size")), F.lit(0)) * F.col("size").cast("decimal(20,0)")) / 1_000_000
    parts = rated.groupBy("source", "class", "portion").agg(F.sum("size").cast("double").alias("words"), wanted.cast("double").alias("wanted"))
    ordered = parts.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("class", "words", "portion", "wanted")), asc=False).alias("parts"),
                                          F.sum(F.col("wanted").cast("decimal(38,6)")).cast("double").alias("left_wanted"))
    start = rates.select(F.col("source").alias("name"), F.col("target").alias("missing"), F.col("source_size").cast("double").alias("left"))
    decided = T.ArrayType(T.StructType([*ordered.schema["parts"].dataType.elementType, T.StructField("copies", T.IntegerType())]))

    def copies(missing: Column, words: Column, after: Column, scale: Column, wanted: Column, wanted_after: Column) -> Column:
        fewest, most = F.ceil((missing - MAX_COPIES * after) / words), F.floor(missing / words)
        rate = F.least(scale * wanted / words, F.lit(1.0 * MAX_COPIES))
        by_rate = F.least(F.greatest(F.round((missing - scale * wanted_after) / words), F.floor(rate)), F.ceil(rate))
        nearest = F.round((missing - MAX_COPIES * after / 2) / words)
        chosen = F.when(fewest > most, nearest).otherwise(F.least(F.greatest(by_rate, fewest), most))
        return F.least(F.greatest(chosen, F.lit(0)), F.lit(MAX_COPIES)).cast("int")

    def decide(state: Column, part: Column) -> Column:
        missing, left, left_wanted = (state.getField(name) for name in ("missing", "left", "left_wanted"))
        words, wanted = part.getField("words"), part.getField("wanted")
        anew = F.coalesce(F.greatest(F.try_divide(missing, left_wanted), F.lit(0.0)), F.lit(0.0))
        scale = F.when(part.getField("class") == state.getField("class"), state.getField("scale")).otherwise(anew)
        return named(scale, lambda scale: named(copies(missing, words, left - words, scale, wanted, left_wanted - wanted), lambda taken: F.struct(
            (missing - taken * words).alias("missing"), (left - words).alias("left"), (left_wanted - wanted).alias("left_wanted"),
            part.getField("class").alias("class"), scale.alias("scale"),
            F.array_append(state.getField("decided"), part.withField("copies", taken)).alias("decided"))))

    nothing = F.struct("missing", "left", "left_wanted", F.lit(-1).cast("long").alias("class"), F.lit(0.0).alias("scale"), F.array().cast(decided).alias("decided"))
    return (ordered.join(start, F.col("source").eqNullSafe(F.col("name")))
            .select("source", F.inline(F.aggregate("parts", nothing, decide, lambda state: state.getField("decided")))).drop("words", "wanted"))


def mix_plan(sizes: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored targets and dual values per source, and copies per part, of a mix."""
    duals = stored(source_duals(sizes, source_targets(sizes, weights)), "source-duals")
    return duals, stored(part_copies(sizes, duals), "part-copies")


def with_copies(rows: DataFrame, plan: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``rows`` (with ``document``, ``source`` and ``size``) with ``source_size``,
    ``target``, ``rate`` and ``copies``; a document without words changes no total and is
    taken once. Sources and parts are few, so Spark broadcasts the plan by its stored size."""
    duals, parts = (table.withColumnRenamed("source", "name") for table in plan)
    same_source = F.col("source").eqNullSafe(F.col("name"))
    placed = with_part(rows.join(duals, same_source, "left").drop("name"))
    parts = parts.withColumnsRenamed({"class": "part_class", "portion": "part_portion"})
    return (placed.join(parts, same_source & (F.col("class") == F.col("part_class")) & (F.col("portion") == F.col("part_portion")), "left")
            .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(tilted_rate(F.col("dual"), F.col("size")) / 1e6, F.lit(0.0))))
            .withColumn("copies", F.coalesce("copies", F.lit(1)))
            .drop("name", "class", "portion", "part_class", "part_portion", "dual"))


def repeating_weights(sizes: DataFrame, pattern: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in the order of their names, null last."""
    names = sizes.select("source").distinct()
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(pattern)
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, pattern)), place + 1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes."""
    sizes = sized(documents(spark, folder))
    mixed = with_copies(sizes, mix_plan(sizes, repeating_weights(sizes)))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate")
