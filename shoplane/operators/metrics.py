"""Broker traffic metrics: exporter naming, counter rates, dashboard panels.

Counter rates work per series (metric, instance, topic) and per sliding
window [start, start + length).  Inside a window the samples are ordered by
time; each step adds ``value - previous``, or ``value`` when the counter fell
(a restart); the rate is that total divided by the seconds between the first
and last sample.  A series with fewer than two distinct sample times in a
window gives no rate, and nothing is extrapolated to the window edges.

Samples are first gathered per slice of 15 seconds, the step between windows.
A window is then put together from its four slices, so no sample is copied into every
window that covers it, and a stream only has to keep slices.  Windows are formed inside
blocks of an hour, which spreads a series of any length over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.ordering import numbered

MESSAGES_IN = "kafka_server_brokertopicmetrics_messagesin_total"
BYTES_IN = "kafka_server_brokertopicmetrics_bytesin_total"
BYTES_OUT = "kafka_server_brokertopicmetrics_bytesout_total"
ACTIVE_CONTROLLERS = "kafka_controller_kafkacontroller_activecontrollercount"
SERIES = ("metric", "instance", "topic")
# Seconds a window covers, and from one window's start to the next.
LENGTH, SLIDE = 60, 15
SLICES_PER_BLOCK = 240

# Exporter naming rules, first match wins: (bean pattern, name template).
# The patterns match the whole bean, case-sensitively, with greedy captures.
JMX_RULES = [
    (r"kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2"),
    (r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2"),
]
# Label every normalized reading carries.
KAFKA_ID = "1"


def normalize_readings(readings: DataFrame, rules=JMX_RULES, kafka_id: str = KAFKA_ID) -> DataFrame:
    """Rename raw exporter readings to lower-case gauge names with a broker label.

    The name is lower-cased and every character outside [a-z0-9_:] becomes
    ``_``.  Readings no rule matches, and null values, are dropped.
    """
    name = F.lit(None).cast("string")
    for pattern, template in reversed(rules):
        anchored = f"^(?:{pattern})$"
        name = F.when(F.col("bean").rlike(anchored),
                      F.regexp_replace(F.col("bean"), anchored, template)).otherwise(name)
    clean = F.regexp_replace(F.lower(name), r"[^a-z0-9_:]", "_")
    return (readings.where(F.col("value").isNotNull())
            .select(clean.alias("metric"), "instance", F.lit(kafka_id).alias("kafka_id"), "ts", "value")
            .where(F.col("metric").isNotNull()))


def rate_of(samples: Column) -> Column:
    """Rate of an array of (ts, value) structs, or null with fewer than two distinct times."""
    s = F.array_sort(F.array_distinct(samples))
    n = F.size(s)
    steps = F.zip_with(F.slice(s, 1, n - 1), F.slice(s, 2, n - 1),
                       lambda p, c: F.when(c["value"] >= p["value"], c["value"] - p["value"])
                       .otherwise(c["value"]))
    total = F.aggregate(steps, F.lit(0.0), lambda acc, x: acc + x)
    span = (F.unix_micros(F.element_at(s, -1)["ts"]) - F.unix_micros(F.element_at(s, 1)["ts"])) / 1e6
    distinct_times = F.size(F.array_distinct(F.transform(s, lambda x: x["ts"])))
    return F.when(distinct_times >= 2, total / span)


def counter_samples(samples: DataFrame) -> DataFrame:
    """Counter samples (metrics ending in ``_total``) with a value."""
    return (samples.where(F.col("metric").endswith("_total") & F.col("value").isNotNull())
            .select(*SERIES, "ts", "value"))


def slice_samples(samples: DataFrame, slide: int = SLIDE) -> DataFrame:
    """(slice_start, metric, instance, topic, samples): distinct samples per series and slice."""
    w = F.window("ts", f"{slide} seconds")
    return (samples.groupBy(w.alias("w"), *SERIES).agg(F.collect_set(F.struct("ts", "value")).alias("samples"))
            .select(F.col("w.start").alias("slice_start"), *SERIES, "samples"))


def window_slices(slices: DataFrame, length: int = LENGTH, slide: int = SLIDE) -> DataFrame:
    """(window_start, metric, instance, topic, samples) for every window with a sample.

    Slices and windows are numbered by their start.  Each slice is the first one with
    samples in the windows that start after the slice before it; those windows take
    the slices that follow up to their end.  A block also sees the first slices of the
    next one, which its last windows reach into.
    """
    span = length // slide
    place = F.floor(F.unix_seconds("slice_start") / slide)
    blocks = F.array_distinct(F.array(F.floor(place / SLICES_PER_BLOCK), F.floor((place - span + 1) / SLICES_PER_BLOCK)))
    placed = slices.select(*SERIES, place.alias("place"), "samples", F.explode(blocks).alias("block"))
    in_order = Window.partitionBy(*SERIES, "block").orderBy("place")
    starts = placed.select(
        *SERIES, F.collect_list(F.struct("place", "samples")).over(in_order.rangeBetween(0, span - 1)).alias("ahead"),
        F.greatest(F.col("place") - span + 1, F.lag("place").over(in_order) + 1, F.col("block") * SLICES_PER_BLOCK).alias("first"),
        F.least(F.col("place"), (F.col("block") + 1) * SLICES_PER_BLOCK - 1).alias("last")).where("first <= last")
    windows = starts.select(*SERIES, "ahead", F.explode(F.sequence("first", "last")).alias("start"))
    inside = F.filter("ahead", lambda s: s["place"] < F.col("start") + span)
    return windows.select(F.timestamp_seconds(F.col("start") * slide).alias("window_start"), *SERIES,
                          F.flatten(F.transform(inside, lambda s: s["samples"])).alias("samples"))


def slice_rates(slices: DataFrame, length: int = LENGTH, slide: int = SLIDE) -> DataFrame:
    """(window_start, metric, instance, topic, rate) from the slices of counter series."""
    return (window_slices(slices, length, slide).select("window_start", *SERIES, rate_of(F.col("samples")).alias("rate"))
            .where(F.col("rate").isNotNull()))


def counter_rate(samples: DataFrame, length: int = LENGTH, slide: int = SLIDE) -> DataFrame:
    """(window_start, metric, instance, topic, rate) for every counter series and window."""
    return slice_rates(slice_samples(counter_samples(samples), slide), length, slide)


def message_rate_by_topic(rates: DataFrame) -> DataFrame:
    """Messages per second per topic: per-series rates summed over brokers."""
    return (rates.where(F.col("metric") == MESSAGES_IN)
            .groupBy("window_start", "topic").agg(F.sum("rate").alias("rate")))


def byte_rates(rates: DataFrame) -> DataFrame:
    """Total bytes per second in and out, over all brokers and topics; a side without rates is null."""
    return (rates.where(F.col("metric").isin(BYTES_IN, BYTES_OUT))
            .groupBy("window_start")
            .agg(F.sum(F.when(F.col("metric") == BYTES_IN, F.col("rate"))).alias("bytes_in"),
                 F.sum(F.when(F.col("metric") == BYTES_OUT, F.col("rate"))).alias("bytes_out")))


def latest_gauge(samples: DataFrame, at, metric: str = ACTIVE_CONTROLLERS) -> DataFrame:
    """(instance, ts, value, total): each instance's last non-null sample not after ``at``.

    ``total`` sums the returned values; the per-instance rows are few (one
    per broker), so the total is a window over that small result.
    """
    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    last = (samples.where((F.col("metric") == metric) & F.col("value").isNotNull() & (F.col("ts") <= at_col))
            .groupBy("instance").agg(F.max_by(F.struct("ts", "value"), "ts").alias("s"))
            .select("instance", F.col("s.ts").alias("ts"), F.col("s.value").alias("value")))
    return last.withColumn("total", F.sum("value").over(Window.partitionBy()))


def dashboard(samples: DataFrame, length: int = LENGTH, slide: int = SLIDE) -> DataFrame:
    """The three traffic panels per window: (window_start, panel, label, value).

    messages_in by topic, bytes_in and bytes_out totals (label ''), and
    active_controllers = sum over instances of each one's last gauge value in
    the window.  A window appears for a panel only if some series contributes.

    One scan and one set of slices serve all panels: counter
    groups yield their rate, gauge groups their last sample.
    """
    used = (F.col("metric").isin(MESSAGES_IN, BYTES_IN, BYTES_OUT, ACTIVE_CONTROLLERS)
            & F.col("value").isNotNull())
    grouped = window_slices(slice_samples(samples.where(used).select(*SERIES, "ts", "value"), slide), length, slide)
    is_gauge = F.col("metric") == ACTIVE_CONTROLLERS
    value = F.when(is_gauge, F.element_at(F.array_sort(F.col("samples")), -1)["value"]).otherwise(
        rate_of(F.col("samples")))
    panel = (F.when(F.col("metric") == MESSAGES_IN, "messages_in").when(F.col("metric") == BYTES_IN, "bytes_in")
             .when(F.col("metric") == BYTES_OUT, "bytes_out").otherwise("active_controllers"))
    label = F.when(F.col("metric") == MESSAGES_IN, F.col("topic")).otherwise(F.lit(""))
    return (grouped.select("window_start", panel.alias("panel"), label.alias("label"), value.alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("window_start", "panel", "label").agg(F.sum("value").alias("value")))


def traffic_alerts(rates: DataFrame, slide: int = SLIDE) -> DataFrame:
    """Runs of windows in which a topic's message rate was unusual for that hour of the week.

    ``rates`` has ``window_start``, ``topic`` and ``rate``.  Usual is what lies within one and a half
    quartile distances of the middle half of all rates of that topic and hour, in any week.
    A run ends where a window is missing, usual, or unusual the other way.
    """
    timed = rates.select("topic", "window_start", F.round("rate", 6).alias("rate"), F.struct("topic").alias("name"),
                         (F.floor(F.unix_seconds("window_start") / 3600) % 168).alias("hour"))
    quartile = "percentile_disc({}) WITHIN GROUP (ORDER BY rate)"
    usual = timed.groupBy("name", "hour").agg(F.expr(quartile.format(0.25)).alias("q1"), F.expr(quartile.format(0.75)).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    kind = F.when(F.col("rate") < F.col("q1") - reach, "low").when(F.col("rate") > F.col("q3") + reach, "high")
    unusual = (timed.join(usual, ["name", "hour"]).withColumn("kind", kind).where(F.col("kind").isNotNull())
               .select("window_start", "rate", F.struct("topic", "kind").alias("series"),
                       F.floor(F.unix_seconds("window_start") / slide).alias("place"), F.floor(F.unix_seconds("window_start") / 86400).alias("day")))
    # In a run, places and row numbers grow alike.
    runs = numbered(unusual, "series", ["place"], "day", "number").withColumn("run", F.col("place") - F.col("number"))
    extreme = F.when(F.col("series.kind") == "low", F.min("rate")).otherwise(F.max("rate"))
    return (runs.groupBy("series", "run").agg(F.min("window_start").alias("started"), F.max("window_start").alias("ended"),
                                              F.count("*").alias("windows"), extreme.alias("extreme"))
            .select("series.topic", "started", "ended", "series.kind", "windows", "extreme"))
