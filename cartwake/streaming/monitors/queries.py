"""Queries that run a monitor over a capture as a single backlog and return its table."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cartwake.sources import capture
from cartwake.sources.feeds import Feed
from cartwake.streaming.monitors import (
    cart_outcomes,
    live_sessions,
    rejects,
    returning_users,
    sliding_kpis,
    slow_pages,
    trending_pages,
    unique_funnel,
)
from cartwake.streaming.runner import create_scratch_run, await_queries


def reject_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw message and reject counts per arrival minute, broken down by failed rule."""
    return _run_monitor(spark, rejects, capture.feed(folder, capture.RAW))


def deduplicated_funnel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-minute funnel, deduplicated by event id."""
    return _run_monitor(spark, unique_funnel, capture.feed(folder, capture.CLEANED))


def sliding_kpis_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic, revenue, sessions and conversion for each 15-minute sliding window."""
    return _run_monitor(spark, sliding_kpis, capture.feed(folder, capture.CLEANED))


def trending_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten pages by traffic for each five-minute window."""
    return _run_monitor(spark, trending_pages, capture.feed(folder, capture.CLEANED))


def live_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session window and whether it is still open."""
    return _run_monitor(spark, live_sessions, capture.feed(folder, capture.CLEANED))


def cart_outcome_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each add-to-cart event with its matching purchase, if any."""
    return _run_monitor(spark, cart_outcomes, capture.feed(folder, capture.CLEANED))


def returning_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute traffic of new users, returning users and buyers, using event history."""
    source = capture.feed(folder, capture.CLEANED)
    history = capture.events(spark, folder)
    return _run_monitor(spark, returning_users, source, history=history)


def slow_page_alerts_stream(
    spark: SparkSession, folder: str, slow_ms: float = slow_pages.SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return one alert per page for each run of consecutive high-latency minutes."""
    return _run_monitor(
        spark, slow_pages, capture.feed(folder, capture.CLEANED), slow_ms=slow_ms
    )


def _run_monitor(
    spark: SparkSession, monitor: ModuleType, source: Feed, **settings
) -> DataFrame:
    warehouse, options = create_scratch_run(spark)
    await_queries([monitor.start(spark, source, warehouse, options, **settings)])
    return warehouse.gold(monitor.TABLE).read(spark).select(*monitor.TABLE.columns)
