"""What followed a price change, a recommendation or a search: the views made while it was in force.

``views`` has one row per view with ``user_id`` and ``product_id`` (integers)
and its event time ``at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import valid_int_id
from shoplane.operators.ordering import in_force, numbered, previous_in_order
from shoplane.operators.recommend import payload_items

MESSAGE = ["topic", "partition", "offset"]


def price_stretches(prices: DataFrame) -> DataFrame:
    """(product_id, stretch, amount, valid_from): runs of feed records with an unchanged amount.

    ``prices`` has one row per feed record with ``product_id``, ``amount``,
    ``timestamp``, ``partition`` and ``offset``.
    """
    order = ["timestamp", "partition", "offset"]
    dated = prices.withColumn("day", F.floor(F.unix_seconds("timestamp") / 86400))
    changed = previous_in_order(dated, "product_id", order, "amount", "day", "before").where(
        F.col("before").isNull() | (F.col("before") != F.col("amount")))
    return numbered(changed, "product_id", order, "day", "stretch").select(
        "product_id", F.col("stretch").cast("long").alias("stretch"), "amount", F.col("timestamp").alias("valid_from"))


def views_per_stretch(stretches: DataFrame, views: DataFrame) -> DataFrame:
    """Stretches with their end ``valid_to`` (null for a product's last) and the ``views`` in between."""
    following = stretches.select("product_id", (F.col("stretch") - 1).alias("stretch"), F.col("valid_from").alias("valid_to"))
    viewed = in_force(views.select(F.col("product_id").cast("string").alias("product_id"), "at"),
                      stretches.select("product_id", F.col("valid_from").alias("at"), "stretch"), "product_id")
    counts = (viewed.where(F.col("since").isNotNull())
              .groupBy("product_id", F.col("since.stretch").alias("stretch")).agg(F.count("*").alias("views")))
    return (stretches.join(following, ["product_id", "stretch"], "left").join(counts, ["product_id", "stretch"], "left")
            .select("product_id", "stretch", "amount", "valid_from", "valid_to", F.coalesce("views", F.lit(0)).alias("views")))


def recommendation_outcomes(messages: DataFrame, views: DataFrame) -> DataFrame:
    """Per UTC day and list position: items recommended, viewed while in force, and known before.

    A message is in force until its user's next one, even one without items.
    Replayed messages count once; messages without a valid user are left out.
    """
    known_users = (messages.withColumn("user", valid_int_id(F.col("user_id"))).where(F.col("user").isNotNull())
                   .dropDuplicates(MESSAGE))
    starts = known_users.select(F.col("user").alias("user_id"), F.col("timestamp").alias("at"), "partition", "offset", "topic")
    viewed = (in_force(views, starts, "user_id").where(F.col("since").isNotNull())
              .select(*[F.col(f"since.{c}").alias(c) for c in MESSAGE], F.col("product_id").alias("product"))
              .distinct().withColumn("viewed", F.lit(True)))
    first_views = views.groupBy(F.col("user_id").alias("user"), F.col("product_id").alias("product")).agg(F.min("at").alias("first_view"))
    items = payload_items(known_users, (*MESSAGE, "timestamp", "user")).withColumn("product", valid_int_id(F.col("product_id")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return (items.join(viewed, [*MESSAGE, "product"], "left").join(first_views, ["user", "product"], "left")
            .groupBy(day.alias("day"), "position")
            .agg(F.count("*").alias("items"), F.count("viewed").alias("viewed"),
                 F.count_if(F.col("first_view") < F.col("timestamp")).alias("known")))


def search_conversion(searches: DataFrame, hits: DataFrame, views: DataFrame) -> DataFrame:
    """Per search with a user: its hits, how many the user viewed before searching again, and the best rank viewed.

    Searches of one user at the same time share the views that follow.
    """
    named = searches.where(F.col("user_id").isNotNull()).select(
        "query_id", "user_id", valid_int_id(F.col("user_id")).alias("user"), F.col("asked_at").alias("at"))
    starts = named.where(F.col("user").isNotNull() & F.col("at").isNotNull()).select(F.col("user").alias("user_id"), "at").distinct()
    viewed = (in_force(views, starts, "user_id").where(F.col("since").isNotNull())
              .select(F.col("user_id").alias("user"), F.col("since.at").alias("at"), F.col("product_id").cast("string").alias("product_id"))
              .distinct())
    found = (hits.join(named.select("query_id", "user", "at"), "query_id").join(viewed, ["user", "at", "product_id"])
             .groupBy("query_id").agg(F.count_distinct("product_id").alias("viewed"), F.min("rank").cast("int").alias("first_rank")))
    counts = hits.groupBy("query_id").agg(F.count("*").alias("hits"))
    return (named.join(counts, "query_id", "left").join(found, "query_id", "left")
            .select("query_id", "user_id", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("viewed", F.lit(0)).alias("viewed"), "first_rank"))
