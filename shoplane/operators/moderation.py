"""Moderation against the deny list, and deny-list editing.

Ids are exact strings everywhere: case, empty text and surrounding spaces
make different ids, and a null id is never on the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.operators.joins import broadcast_if_small
from shoplane.operators.ordering import previous_in_order, running_sum

BAN, UNBAN, LIST = "ban", "unban", "list_banned"


def denylist_ids(table: DataFrame) -> DataFrame:
    """Distinct non-null ids of a deny-list table (comments ignored)."""
    return table.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def moderate(products: DataFrame, denylist: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose id is not on the list; null ids pass; repeats are kept."""
    ids = broadcast_if_small(denylist_ids(denylist))
    return products.join(ids.withColumnRenamed("product_id", key), key, "left_anti")


def rejected(products: DataFrame, denylist: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose id is on the list: the complement of ``moderate``."""
    ids = broadcast_if_small(denylist_ids(denylist))
    return products.join(ids.withColumnRenamed("product_id", key), key, "left_semi")


def flag_banned(products: DataFrame, denylist: DataFrame, key: str = "product_id") -> DataFrame:
    """Adds ``accepted``: false exactly when the id is on the list.

    One pass that splits the input into accepted and rejected rows.
    """
    ids = broadcast_if_small(denylist_ids(denylist)).select(
        F.col("product_id").alias("_banned_id"), F.lit(True).alias("_banned"))
    joined = products.join(ids, F.col(key) == F.col("_banned_id"), "left")
    return joined.withColumn("accepted", F.col("_banned").isNull()).drop("_banned_id", "_banned")


def banned_stretches(denylist: DataFrame, commands: DataFrame) -> DataFrame:
    """(product_id, banned_from, banned_until): when each id was on the list; it still is where ``banned_until`` is null.

    The list starts as ``denylist``; each ``ban`` or ``unban`` counts from its ``issued_at`` on.
    """
    order = ["at", "command_id"]
    at_first = denylist_ids(denylist).select(
        "product_id", F.lit("0001-01-01").cast("timestamp").alias("at"), F.lit(0).cast("long").alias("command_id"), F.lit(BAN).alias("command"))
    edits = (at_first.unionByName(_effective(commands).select("product_id", F.col("issued_at").alias("at"), "command_id", "command"))
             .withColumn("day", F.floor(F.unix_seconds("at") / 86400)))
    changes = (previous_in_order(edits, "product_id", order, "command", "day", "before")
               .where(F.col("before").isNull() | (F.col("before") != F.col("command"))))
    ended = (previous_in_order(changes, "product_id", order, "at", "day", "banned_from")
             .where((F.col("command") == UNBAN) & (F.col("banned_from") < F.col("at")))
             .select("product_id", "banned_from", F.col("at").alias("banned_until")))
    newest = changes.groupBy("product_id").agg(F.max_by(F.struct("command", "at"), F.struct(*order)).alias("newest"))
    lasting = newest.where(F.col("newest.command") == BAN).select(
        "product_id", F.col("newest.at").alias("banned_from"), F.lit(None).cast("timestamp").alias("banned_until"))
    return ended.unionByName(lasting)


def flag_banned_at_arrival(records: DataFrame, denylist: DataFrame, commands: DataFrame) -> DataFrame:
    """Adds ``accepted``: false exactly when the id was on the list at the record's ``timestamp``.

    The records meet the few stretches of bans where they are, so the feed is not shuffled.
    The result does not depend on the order of the rows.
    """
    stretches = broadcast_if_small(banned_stretches(denylist, commands)).withColumnRenamed("product_id", "banned_id")
    during = ((F.col("product_id") == F.col("banned_id")) & (F.col("timestamp") >= F.col("banned_from"))
              & (F.col("banned_until").isNull() | (F.col("timestamp") < F.col("banned_until"))))
    return (records.join(stretches, during, "left").withColumn("accepted", F.col("banned_id").isNull())
            .drop("banned_id", "banned_from", "banned_until"))


def ban(denylist: DataFrame, ids: DataFrame) -> DataFrame:
    """The list with ``ids`` added; idempotent; existence is not checked."""
    return denylist_ids(denylist).unionByName(denylist_ids(ids)).distinct()


def unban(denylist: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove requested ids.  Returns (new list, per-request status).

    ``requests`` has ``command_id`` and ``product_id``; status is ``removed``
    when the id was on the old list, else ``not_found`` (also for a null id).
    """
    old = denylist_ids(denylist)
    marked = broadcast_if_small(old).select(F.col("product_id").alias("_listed_id"),
                                            F.lit(True).alias("_listed"))
    status = (requests.join(marked, F.col("product_id") == F.col("_listed_id"), "left")
              .select("command_id", "product_id",
                      F.when(F.col("_listed"), "removed").otherwise("not_found").alias("status")))
    new = old.join(denylist_ids(requests), "product_id", "left_anti")
    return new, status


def _effective(commands: DataFrame) -> DataFrame:
    """Commands that can change the list: exactly ban or unban, with an id."""
    return commands.where(F.col("command").isin(BAN, UNBAN) & F.col("product_id").isNotNull())


def replay_final(denylist: DataFrame, commands: DataFrame) -> DataFrame:
    """The list after applying ``commands`` in (issued_at, command_id) order.

    Each id's fate depends only on its own commands, so instead of a
    sequential loop this takes, per id, the last effective command (a keyed
    ``max_by``, reduced map-side): ban keeps it listed, unban removes it, and
    ids without one keep their starting state.
    """
    last = (_effective(commands).groupBy("product_id")
            .agg(F.max_by("command", F.struct("issued_at", "command_id")).alias("last")))
    start = denylist_ids(denylist).withColumn("listed", F.lit(True))
    merged = start.join(last, "product_id", "full")
    keep = F.when(F.col("last").isNull(), F.col("listed")).otherwise(F.col("last") == BAN)
    return merged.where(keep).select("product_id")


def replay_status(denylist: DataFrame, commands: DataFrame) -> DataFrame:
    """What each command did when the commands run in (issued_at, command_id) order.

    ban: ``added`` or ``already_banned``; unban: ``removed`` or ``not_found``;
    list_banned: ``listed`` with ``size`` = list size after all earlier
    commands; anything else (case matters) and null ids: ``ignored``.

    The state before a command is the previous effective command on the same
    id, or the starting list; the list size is the starting size plus a
    running sum of +1/-1 changes in global order.  Both are computed per day
    and carried across days by per-day summaries (``operators.ordering``), so
    neither a busy id nor the whole command log is sorted in one task.
    """
    start = denylist_ids(denylist)
    start_size = start.count()
    listed0 = broadcast_if_small(start).select(F.col("product_id").alias("_start_id"),
                                               F.lit(True).alias("_start"))
    eff = _effective(commands).withColumn("_day", F.date_trunc("day", F.col("issued_at")))
    eff = previous_in_order(eff, "product_id", ["issued_at", "command_id"], "command", "_day", "_prev_cmd")
    prev = (eff.join(listed0, F.col("product_id") == F.col("_start_id"), "left")
            .withColumn("_was_listed", F.when(F.col("_prev_cmd").isNull(), F.coalesce(F.col("_start"), F.lit(False)))
                        .otherwise(F.col("_prev_cmd") == BAN))
            .withColumn("status", F.when(F.col("command") == BAN,
                                         F.when(F.col("_was_listed"), "already_banned").otherwise("added"))
                        .otherwise(F.when(F.col("_was_listed"), "removed").otherwise("not_found")))
            .withColumn("delta", F.when(F.col("status") == "added", 1)
                        .when(F.col("status") == "removed", -1).otherwise(0))
            .select("command_id", "status", "delta"))
    every = (commands.join(prev, "command_id", "left")
             .withColumn("status", F.when(F.col("command") == LIST, "listed")
                         .otherwise(F.coalesce(F.col("status"), F.lit("ignored"))))
             .withColumn("delta", F.coalesce(F.col("delta"), F.lit(0)).cast("bigint"))
             .withColumn("_day", F.date_trunc("day", F.col("issued_at"))))
    running = running_sum(every, "delta", ["issued_at", "command_id"], "_day")
    size = F.when(F.col("status") == "listed", F.col("delta_running") + F.lit(start_size)).cast("bigint")
    return running.select("command_id", "command", "product_id", "status", size.alias("size"))
