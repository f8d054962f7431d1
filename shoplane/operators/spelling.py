"""Near spellings for searched words that the index lacks.

Two words at most d edits apart still have something in common after at most d
characters are deleted from each, and that holds for their first characters alone.  So
every word is filed under what is left of its beginning after deletions; words that meet
there are candidates, and their true distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.text import tokens

BEGINNING = 10
MAX_EDITS = 2


def allowed_edits(word: Column) -> Column:
    """Two edits for words of six characters or more, one from three on, none below."""
    return F.when(F.length(word) >= 6, 2).when(F.length(word) >= 3, 1).otherwise(0)


def deletions(word: Column, edits: int = MAX_EDITS) -> Column:
    """The beginning of ``word`` and every string left of it after up to ``edits`` deletions."""
    def shorter(text: Column) -> Column:
        cuts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(cuts, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = last = F.array(F.left(word, F.lit(BEGINNING)))
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.array_union(found, last)
    return found


def nearest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """(word, term): the term with fewest edits for each of the distinct ``word``; words without one are left out.

    ``terms`` has ``term`` and ``products``, the number of products with it.  Ties go to the term
    of more products, then to the first in code point order.
    """
    filed = terms.select("term", "products", F.explode(deletions(F.col("term"))).alias("rest"))
    sought = words.select("word", F.explode(deletions(F.col("word"))).alias("rest"))
    edits = F.levenshtein("word", "term", MAX_EDITS)
    met = sought.join(filed, "rest").select("word", "term", "products", edits.alias("edits"))
    near = met.where((F.col("edits") >= 0) & (F.col("edits") <= allowed_edits(F.col("word"))))
    return near.groupBy("word").agg(F.min(F.struct("edits", -F.col("products"), "term")).getField("term").alias("term"))


def correct(queries: DataFrame, index: DataFrame) -> DataFrame:
    """(query_id, query): every query that matches no indexed term, with its words replaced by near ones.

    Words without a near term are left out; the query is null if none has one.
    ``index`` has a row per ``product_id``, field and ``term``.
    """
    asked = queries.select("query_id", F.posexplode(tokens(F.col("query"))).alias("place", "word"))
    terms = index.groupBy("term").agg(F.count_distinct("product_id").alias("products"))
    found = asked.join(terms.select(F.col("term").alias("word")), "word", "left_semi").select("query_id").distinct()
    missed = asked.join(found, "query_id", "left_anti")
    near = missed.join(nearest_terms(missed.select("word").distinct(), terms), "word", "left")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "term"))), lambda x: x["term"])
    text = F.array_join(in_order, " ")
    return near.groupBy("query_id").agg(F.when(F.count("term") > 0, text).alias("query"))
