"""Licence notices in documents, found by ordered signatures.

One cheap pattern picks the texts that mention any licence word. Their words
are lower-cased and joined by single spaces, each signature whose keyword
occurs is searched, and every match becomes an interval of words. An interval
inside another one is suppressed, and of equal intervals the signature that
comes first in the list wins; so "Apache License, Version 2.0" is one
detection, not three.

Defined results: a null text has no words and no notices; rows equal in id and
text share their result; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.common import ascii_lower, document_key, documents, stored
from shoplane.llm.license_signatures import PHRASES, signatures

# ASCII letters, digits and all characters beyond ASCII form words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_LOWER_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Any text that a signature matches contains one of these.
MENTIONS = "(?i)(?<![a-z0-9])(?:" + "|".join(words.replace(" ", GAP) for words in (
    "(?:un)?licen[cs]e", "[al]?gpl", "cc by", "cc0", "creative commons", "clause bsd", "cecill", "public domain", "rights reserved",
    "free software", "free of charge", "redistribution and use", "permission to use", "implied warranty",
    "(?:released|distributed|published|available|provided) under", "permission notice", "redistributions of source", "to endorse or promote",
    "deal with the software", "used in advertising", "hereby granted", "openssl toolkit", "php software", "hosted or managed", "misrepresented",
    "plainly marked", "anyone is free", "neighboring rights", "apache (?:software )?(?:v(?:ersion)? )?v?[12]", "bsd [0-4]", "0bsd", "mit (?:0|no attribution)",
    "(?:asl|mpl|epl|edl|cpl|bsl|afl|osl|upl|psf)(?: v(?:ersion)?)?(?: )?[1-3]", "cddl", "gfdl", "ms [pr]l", "artistic [12]", "ofl", "eupl", "odbl", "odc by",
    "busl", "sspl", "ogl (?:uk |canada )?[1-3]", "wtfpl", "(?:creativeml |bigscience )?openrail")) + ")"
MARK = "\x01"


def joined_words(text: Column) -> Column:
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(ascii_lower(text), BETWEEN_LOWER_WORDS, " ")), F.lit(" "))


def intervals(words: Column, pattern: Column) -> Column:
    """First and last word (from 0) of every match of ``pattern``."""
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit(f"{MARK}$0{MARK}"))

    def places(at: Column, test) -> Column:
        return F.filter(F.transform(at, lambda word, i: F.when(test(word, F.lit(MARK)), i - 1)), lambda i: i.isNotNull())

    split = F.split(marked, " ")
    found = F.arrays_zip(places(split, F.startswith).alias("first"), places(split, F.endswith).alias("last"))
    return F.when(F.contains(marked, F.lit(MARK)), found)


def notice_intervals(text: Column) -> Column:
    """All matches in a text: ``rank`` in the signature list, ``first``, ``last``.
    The counted phrases have negative ranks."""
    rules = [(i - len(PHRASES), phrase, phrase) for i, phrase in enumerate(PHRASES)]
    rules += [(i, s.keyword, s.pattern) for i, s in enumerate(signatures())]
    table = F.array(*(F.struct(F.lit(rank).alias("rank"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
                      for rank, keyword, pattern in rules))

    def search(words: Column) -> Column:
        gated = F.filter(table, lambda rule: F.contains(words, rule.getField("keyword")))
        return F.flatten(F.filter(F.transform(gated, lambda rule: F.transform(
            intervals(words, rule.getField("pattern")), lambda found: F.struct(
                rule.getField("rank").alias("rank"), found.getField("first").alias("first"), found.getField("last").alias("last")))),
            lambda found: found.isNotNull()))

    return F.when(F.rlike(text, F.lit(MENTIONS)), F.element_at(F.transform(F.array(joined_words(text)), search), 1))


def scan(docs: DataFrame) -> DataFrame:
    """``document``, ``n_words`` and its matches ``found``, stored."""
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(document_key(), n_words.alias("n_words"), notice_intervals(F.col("text")).alias("found")), "licence-matches")


def detections(scanned: DataFrame) -> DataFrame:
    """One row per match: ``document``, ``label``, ``first_word``,
    ``last_word``, ``certainty``, ``phrase`` (a counted phrase) and
    ``suppressed``."""
    labels = [*((label, 0.6) for label in PHRASES.values()), *((s.label, s.certainty) for s in signatures())]
    rule = F.element_at(F.array(*(F.struct(F.lit(label).alias("label"), F.lit(sure).alias("certainty")) for label, sure in labels)),
                        F.col("rank") + len(PHRASES) + 1)
    found = scanned.filter("found IS NOT NULL").dropDuplicates(["document"]).select("document", F.inline("found"))
    phrase = F.col("rank") < 0
    widest_first = W.partitionBy("document").orderBy("first", F.desc("last"), phrase, "rank").rowsBetween(W.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(widest_first) >= F.col("last"), F.lit(False))
    return (found.withColumn("suppressed", covered).withColumn("rule", rule)
            .select("document", "rule.label", F.col("first").alias("first_word"), F.col("last").alias("last_word"),
                    "rule.certainty", phrase.alias("phrase"), "suppressed"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of every document, and where the counted phrases stand."""
    scanned = scan(documents(spark, folder))

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    phrase = F.col("phrase")
    notices = detections(scanned).groupBy("document").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        listed(F.when(phrase, F.col("label"))).alias("base_labels"),
        listed(F.when(phrase | ~F.col("suppressed"), F.col("label"))).alias("labels"), F.max("certainty").alias("score"))
    return (scanned.select("document", "n_words").join(notices, "document", "left")
            .select("document.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
