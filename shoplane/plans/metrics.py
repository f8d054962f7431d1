"""Broker traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import metrics
from shoplane.schemas import JMX_READING, METRIC
from shoplane.session import run_dir
from shoplane.sources.tables import read_table

# The moment active_controllers reports by default.
DEFAULT_AT = "2026-03-16T03:00:00Z"


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples", METRIC)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second growth of each counter series in one-minute windows sliding by 15 seconds."""
    return metrics.counter_rate(_samples(spark, data_dir))


def message_rate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per second per topic, summed over brokers, per window."""
    return metrics.message_rate_by_topic(metrics.counter_rate(_samples(spark, data_dir)))


def byte_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bytes per second in and out per window."""
    return metrics.byte_rates(metrics.counter_rate(_samples(spark, data_dir)))


def active_controllers(spark: SparkSession, data_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Each broker's active-controller gauge as of ``at``, and their total."""
    return metrics.latest_gauge(_samples(spark, data_dir), at)


def traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's three panels per one-minute sliding window."""
    return metrics.dashboard(_samples(spark, data_dir))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a topic's message traffic stalled or surged for its hour of the week."""
    path = f"{run_dir(spark, 'traffic_alerts')}/rates"
    message_rate_by_topic(spark, data_dir).write.parquet(path)
    return metrics.traffic_alerts(spark.read.parquet(path))


def metric_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exporter readings renamed to lower-case gauge names with a broker label."""
    return metrics.normalize_readings(read_table(spark, data_dir, "jmx_readings", JMX_READING))
