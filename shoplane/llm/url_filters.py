"""Web captures judged by the block lists of their time.

List edits (an entry added or removed at a time) become validity intervals. A
capture matches entries for its host, for any parent domain and for any
leading part of its path; it is blocked if such an entry was active at the moment
it was fetched, whatever the list says today.

Entries are grouped into one row per key with all its intervals; edits that
change nothing make none. Keys of very many captures are looked up from a
broadcast table.

Defined results: a null or malformed url, or a null fetch time, matches
nothing; an edit counts from its own time on, and of edits at the same time a
removal wins; rows equal in id, url and time share their result; an empty table gives an
empty result, and empty lists block nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.common import lookup, stored

# Scheme, optional user, host, optional port, path.
URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def url_keys(url: Column) -> Column:
    """Every key a list entry for this url may have: "example.com" for a host
    below that domain, "www.example.com/a/b" for a path below it."""
    host = F.lower(F.regexp_extract(url, URL, 1))
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda part: part != "")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(hosts, paths)))


def validity(edits: DataFrame) -> DataFrame:
    """Intervals ``since`` (inclusive) to ``until`` (exclusive, null if still
    active) per ``list`` and ``entry``, from edits with ``action`` (``add`` or
    ``remove``) and ``edited_at``."""
    known = edits.filter(F.col("action").isin("add", "remove") & F.col("entry").isNotNull() & F.col("edited_at").isNotNull())
    states = (known.groupBy("list", F.lower("entry").alias("entry"), F.col("edited_at").alias("since"))
              .agg(F.bool_and(F.col("action") == "add").alias("active")))
    in_order = W.partitionBy("list", "entry").orderBy("since")
    changes = states.withColumn("before", F.lag("active", 1, False).over(in_order)).filter("active <> before")
    return changes.withColumn("until", F.lead("since").over(in_order)).filter("active").drop("active", "before")


def judge_captures(captures: DataFrame, edits: DataFrame) -> DataFrame:
    """``captures`` (``page_id``, ``url``, ``fetched_at``) with ``blocked`` and
    the most specific active entry: ``entry``, ``list`` and ``since``."""
    rows = stored(captures.select(F.struct("page_id", "url", "fetched_at").alias("capture")), "captures")
    keyed = rows.distinct().select("capture", F.explode(url_keys(F.col("capture.url"))).alias("entry"))
    keyed = stored(keyed, "capture-keys")
    entries = validity(edits).groupBy("entry").agg(F.collect_list(F.struct("list", "since", "until")).alias("intervals"))
    table = stored(entries.join(keyed.groupBy("entry").agg(F.count("*").alias("n_rows")), "entry"), "list-entries")
    at = F.col("capture.fetched_at")
    active = F.filter("intervals", lambda i: (i.getField("since") <= at) & (i.getField("until").isNull() | (at < i.getField("until"))))
    hits = (lookup(keyed, table, "entry", keyed.count()).select("capture", "entry", F.explode(active).alias("active"))
            .groupBy("capture").agg(F.max(F.struct(F.length("entry").alias("specific"), "entry", "active")).alias("hit")))
    return rows.join(hits, "capture", "left").select(
        "capture.*", F.col("hit").isNotNull().alias("blocked"), "hit.entry", "hit.active.list", "hit.active.since")
