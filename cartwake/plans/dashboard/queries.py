"""Entry points for running dashboard reports on a captured dataset."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.metrics import DEVICES, FUNNEL, METRICS, PAGES
from cartwake.plans.dashboard import reports
from cartwake.plans.dashboard.refresh import (
    DEFAULT_RANGE,
    ServingTables,
    refresh_dashboard,
)
from cartwake.sources import capture
from cartwake.sources.capture import PERIOD_END, PERIOD_START


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    now: datetime = PERIOD_END,
    length: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Compute the values for all nine dashboard panels."""
    snapshot_logs = (capture.snapshots(spark, folder, metric) for metric in METRICS)
    return refresh_dashboard(
        ServingTables(capture.events(spark, folder), *snapshot_logs), now, length
    )


def event_volume(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Count events by minute and type."""
    return reports.event_volume(capture.events(spark, folder), start, end)


def revenue_total(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return total purchase revenue."""
    return reports.revenue(capture.events(spark, folder), start, end)


def purchase_count(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the number of purchases."""
    return reports.purchase_count(capture.events(spark, folder), start, end)


def session_count(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the exact number of distinct sessions."""
    return reports.session_count(capture.events(spark, folder), start, end)


def conversion_rate(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the ratio of purchases to page views."""
    return reports.conversion_rate(capture.events(spark, folder), start, end)


def top_pages(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    count: int = reports.TOP_PAGES,
) -> DataFrame:
    """Return the top pages by event count, with distinct user counts."""
    return reports.top_pages(capture.events(spark, folder), start, end, count)


def funnel_series(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the stored funnel metrics as a per-minute time series."""
    return reports.funnel_series(capture.snapshots(spark, folder, FUNNEL), start, end)


def top_device_country(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    count: int = reports.TOP_DEVICE_COUNTRIES,
) -> DataFrame:
    """Return the top device and country pairs by event count."""
    return reports.top_device_country(
        capture.snapshots(spark, folder, DEVICES), start, end, count
    )


def page_latency_series(
    spark: SparkSession,
    folder: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return mean page-view latency by minute and page."""
    return reports.page_latency(capture.snapshots(spark, folder, PAGES), start, end)


def events_per_minute_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL view `events_per_minute` and return it."""
    return reports.events_per_minute(capture.events(spark, folder))
