"""Client request events: decoding, views, interactions, log events and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ids import valid_int_id
from shoplane.functions.json import decode_json, is_object
from shoplane.functions.text import normalize_query
from shoplane.functions.times import parse_time
from shoplane.schemas import REQUEST_JSON

VIEW, SEARCH, REC_REQUEST = "view", "search", "recommendation_request"
KNOWN_TYPES = (VIEW, SEARCH, REC_REQUEST)


def decode_requests(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode mixed request values to type, query, user_id, product_id, event time and results_count.

    Text fields are kept exactly as sent (a JSON number gives its text; no
    trimming or case change).  ``event_time`` is the JSON ``timestamp`` under
    the strict time rule; the record's own ``timestamp`` column (arrival) is
    kept as is.  Values that are not JSON objects give all-null fields and the
    row is kept.
    """
    decoded = decode_json(records, F.col("value").cast("string"), REQUEST_JSON, keep,
                          names={"timestamp": "event_time_text"})
    return decoded.select(*keep, "type", "query", "user_id", "product_id",
                          parse_time(F.col("event_time_text")).alias("event_time"), "results_count")


def views(decoded: DataFrame) -> DataFrame:
    """Requests whose type is exactly ``view`` (case-sensitive, no trimming)."""
    return decoded.where(F.col("type") == VIEW)


def interactions(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Integer (user_id, product_id, rating 1.0) triples of views with two valid ids.

    Repeated views, replays included, stay separate rows.
    """
    v = views(decoded).select(*keep, valid_int_id(F.col("user_id")).alias("user_id"),
                              valid_int_id(F.col("product_id")).alias("product_id"))
    return (v.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select(*keep, "user_id", "product_id", F.lit(1.0).alias("rating")))


def search_events(searches: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One ``search`` log event per search: its query text and the hits returned.

    ``counts`` has ``query_id`` and ``results_count``; searches without a
    count (no hits) get 0.  Without ``counts`` every count is 0.
    """
    if counts is None:
        return searches.select("query_id", F.lit(SEARCH).alias("type"), "query",
                               F.lit(0).alias("results_count"))
    return (searches.join(counts, "query_id", "left")
            .select("query_id", F.lit(SEARCH).alias("type"), "query",
                    F.coalesce(F.col("results_count"), F.lit(0)).cast("int").alias("results_count")))


def recommendation_request_events(lookups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``recommendation_request`` log event per lookup, user_id as given."""
    return lookups.select(*keep, F.lit(REC_REQUEST).alias("type"), "user_id")


def log_entries(events: DataFrame) -> DataFrame:
    """Events shaped as request-log fields (type, query, user_id, results_count); absent ones null."""
    cols = {"type": "string", "query": "string", "user_id": "string", "results_count": "int"}
    return events.select(*[(F.col(c) if c in events.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in cols.items()])


def quarantine(decoded_with_value: DataFrame) -> DataFrame:
    """Adds ``reason``: the first check a request fails, or null when it passes.

    Checks in order: ``not_json`` (value not a JSON object), ``bad_type`` (not
    exactly view, search or recommendation_request), ``bad_user_id`` (view or
    recommendation_request without a valid 32-bit id), ``bad_product_id``
    (view), ``bad_timestamp`` (view with a missing or unparseable time).
    Needs the raw ``value`` column next to the decoded fields.
    """
    t = F.col("type")
    needs_user = t.isin(VIEW, REC_REQUEST)
    reason = (F.when(~is_object(F.col("value").cast("string")), "not_json")
              .when(t.isNull() | ~t.isin(*KNOWN_TYPES), "bad_type")
              .when(needs_user & valid_int_id(F.col("user_id")).isNull(), "bad_user_id")
              .when((t == VIEW) & valid_int_id(F.col("product_id")).isNull(), "bad_product_id")
              .when((t == VIEW) & F.col("event_time").isNull(), "bad_timestamp"))
    return decoded_with_value.withColumn("reason", reason)


def search_log_stats(decoded: DataFrame) -> DataFrame:
    """Per normalized search text: searches, zero-result searches and mean results."""
    s = decoded.where((F.col("type") == SEARCH) & F.col("query").isNotNull())
    return (s.groupBy(normalize_query(F.col("query")).alias("query_text"))
            .agg(F.count("*").alias("searches"),
                 F.count(F.when(F.col("results_count") == 0, 1)).alias("zero_results"),
                 F.avg("results_count").alias("mean_results")))


def user_activity(decoded: DataFrame) -> DataFrame:
    """Per valid user: views, recommendation requests, distinct products viewed, first and last arrival."""
    r = (decoded.where(F.col("type").isin(VIEW, REC_REQUEST))
         .select("type", "timestamp", valid_int_id(F.col("user_id")).alias("user_id"),
                 F.when(F.col("type") == VIEW, valid_int_id(F.col("product_id"))).alias("viewed"))
         .where(F.col("user_id").isNotNull()))
    return (r.groupBy("user_id")
            .agg(F.count(F.when(F.col("type") == VIEW, 1)).alias("views"),
                 F.count(F.when(F.col("type") == REC_REQUEST, 1)).alias("requests"),
                 F.countDistinct("viewed").alias("products"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def daily_product_views(inter: DataFrame) -> DataFrame:
    """Views and distinct viewers per (UTC event day, product); needs ``event_time``.

    The day is computed from the instant itself, so it does not move with the
    session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return (inter.where(F.col("event_time").isNotNull())
            .groupBy(day.alias("day"), "product_id")
            .agg(F.count("*").alias("views"), F.countDistinct("user_id").alias("viewers")))


def approx_viewers(inter: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct viewers per product, by mergeable HyperLogLog sketches.

    A sketch grows with its product's viewers up to 2 to the power of
    ``log_size`` registers (14: a relative error under one percent), so the
    many products with few viewers stay small.
    """
    sketch = F.hll_sketch_agg("user_id", log_size)
    return inter.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("viewers_est"))


# A view arriving later than this after its event time counts as late.
LATE_AFTER_SECONDS = 600


def event_lateness(decoded: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event day: views with an event time, how many arrived late, and the worst delay.

    The delay is arrival (the record's ``timestamp``) minus event time, in
    seconds; it bounds the lateness a streaming watermark on event time must
    allow before it starts dropping views.
    """
    v = views(decoded).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return (v.select(day.alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count("*").alias("views"),
                 F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_views"),
                 F.max("delay").alias("max_delay_seconds")))
