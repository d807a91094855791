"""Traffic report entry points that read from a capture folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.traffic import anomalies, causes, sketches, totals
from cartwake.sources import capture
from cartwake.sources.capture import PERIOD_END, PERIOD_START


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every combination of day, device, country and source."""
    return totals.cube(capture.events(spark, folder))


def traffic_anomalies(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the minutes in which traffic spikes or drops."""
    return anomalies.spikes_and_drops(capture.events(spark, folder), start, end)


def conversion_change_causes(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the segments that explain the conversion rate change between a period's two halves."""
    return causes.conversion_causes(capture.events(spark, folder), start, end)


def page_latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate median and tail latencies per page and device."""
    return sketches.latency_percentiles(capture.events(spark, folder))


def heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages, referrers, users and sessions with roughly 0.5% or more of all traffic."""
    return sketches.heavy_hitters(capture.events(spark, folder))
