"""Document fingerprints by winnowing.

Every run of five words is hashed. Of each four neighbouring hashes the
smallest is chosen (the rightmost of equal ones) and kept with its position, so
any passage of eight words or more that two texts share gives both a common
hash, wherever it stands.

Defined results: a null text is an empty text, which has an empty fingerprint;
a text of fewer than five words is hashed as a whole; very long texts are
handled row by row without a shuffle; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.common import BLANKS, documents, stored

GRAM_WORDS = 5
WINDOW_STEPS = (1, 2)  # smallest of two neighbours, then of two such pairs: windows of four hashes
LAST = (1 << 28) - 1  # positions take the lower 28 bits of a rank; a text has fewer words
RANGES_PER_PARTITION = 8


def text_words(text: Column) -> Column:
    spaced = text
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def gram_hashes(words: Column) -> Column:
    """A hash per run of five words; one for all words if there are fewer."""
    runs = F.slice(words, 1, F.greatest(F.size(words) - GRAM_WORDS + 1, F.least(F.size(words), F.lit(1))))
    return F.transform(runs, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, GRAM_WORDS))))


def ranked(hashes: Column) -> Column:
    """Each hash's upper bits and its position from the end in one number, so
    that the smallest number is the rightmost smallest hash."""
    return F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~LAST)).bitwiseOR((F.lit(LAST) - i).cast("long")))


def pair_minima(ranks: Column, step: int) -> Column:
    """The smaller of each number and the one ``step`` further on; the
    smallest of all if no number is that far from another."""
    pairs = F.greatest(F.size(ranks) - step, F.lit(0))
    all_in_one = F.filter(F.array(F.array_min(ranks)), lambda r: r.isNotNull())
    return F.when(pairs == 0, all_in_one).otherwise(
        F.zip_with(F.slice(ranks, 1, pairs), F.slice(ranks, step + 1, pairs), lambda a, b: F.least(a, b)))


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, longer by underscores if ``rows`` has such a column."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def fingerprints(rows: DataFrame, text: str, positions: str = "positions", hashes: str = "hashes") -> DataFrame:
    """Add the chosen grams' hashes and their positions (the number of words before them)."""
    words, grams, ranks = (unused_name(rows, name) for name in ("words", "grams", "ranks"))
    out = (rows.withColumn(words, text_words(F.coalesce(text, F.lit(""))))
           .withColumn(grams, gram_hashes(F.col(words))).drop(words).withColumn(ranks, ranked(F.col(grams))))
    for step in WINDOW_STEPS:
        out = out.withColumn(ranks, pair_minima(F.col(ranks), step))
    chosen = F.transform(F.array_distinct(ranks), lambda r: (F.lit(LAST) - r.bitwiseAND(F.lit(LAST))).cast("int"))
    return (out.withColumn(positions, chosen).withColumn(hashes, F.transform(positions, lambda p: F.get(grams, p)))
            .drop(grams, ranks))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' different hashes; 1 if both are empty."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and its fingerprint, with ``next``: the text and
    hashes of the next document by id (of the first, after the last).

    Documents are dealt into ranges of ids by quantiles. Inside a range the
    next row follows directly; only each range's first document is looked up
    from the range before, so texts are shuffled once.
    """
    session = docs.sparkSession
    ranges = RANGES_PER_PARTITION * int(session.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)
    bounds = sorted(set(docs.agg(cuts).first()[0] or []))
    in_range = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound < F.col("doc_id")))
    placed = docs.select("doc_id", "text", in_range.alias("range"))

    firsts = stored(placed.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("first")), "range-firsts")
    firsts = fingerprints(firsts.select("range", "first.text"), "text")
    following = W.orderBy("range")
    first = F.struct("text", "hashes")
    wrapped = F.coalesce(F.lead(first).over(following), F.first(first).over(following))
    after = stored(firsts.select("range", wrapped.alias("after")), "range-followers")

    printed = fingerprints(placed.repartition("range"), "text")
    inside = F.lead(F.struct("text", "hashes")).over(W.partitionBy("range").orderBy("doc_id", "text"))
    return (printed.withColumn("next", inside).join(after, "range")
            .withColumn("next", F.coalesce("next", "after")).drop("range", "after"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints follow an edit: each document against itself with
    its last quarter replaced by the start of the next, and against the next."""
    rows = with_next(documents(spark, folder)).withColumn("text", F.coalesce("text", F.lit("")))
    n_chars = F.length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed),
                      F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), changed))
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), "positions", "hashes",
                       F.col("next.hashes").alias("next_hashes"), edited.alias("edited"))
    return fingerprints(rows, "edited", "edited_positions", "edited_hashes").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.hex(F.xxhash64("positions", "hashes")).alias("fingerprint"),
        F.hex(F.xxhash64("edited_positions", "edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
