"""One function per dashboard panel. Time ranges are inclusive at both ends.

Event reports take the event table. Metric reports take a serving table or a raw log of
cumulative snapshots, and deduplicate either input to the latest snapshot per group.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import MINUTE, floor_time
from cartwake.operators.metrics import (
    DEVICES,
    FUNNEL,
    PAGES,
    Metric,
    get_latest_snapshots,
)
from cartwake.operators.selection import filter_time_range

TOP_PAGES = 10
TOP_DEVICE_COUNTRIES = 20
EVENTS_PER_MINUTE_VIEW = "events_per_minute"


def events_per_minute(
    events: DataFrame, view: str = EVENTS_PER_MINUTE_VIEW
) -> DataFrame:
    """Register and return a temp view of all-time event counts by minute and type, newest first."""
    _count_events_per_minute(events).orderBy(
        F.desc("minute"), "event_type"
    ).createOrReplaceTempView(view)
    return events.sparkSession.table(view)


def event_volume(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return event counts by minute and type as a time series, oldest first."""
    counts = _count_events_per_minute(filter_time_range(events, "event_ts", start, end))
    return counts.toDF("time", "metric", "value").orderBy("time", "metric")


def revenue(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row with the sum of purchase amounts, including refunds."""
    return _filter_purchases(events, start, end).agg(
        E.sum_money("amount").alias("revenue")
    )


def purchase_count(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row with the number of purchases, regardless of amount."""
    return _filter_purchases(events, start, end).agg(F.count("*").alias("purchases"))


def session_count(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row with the exact number of distinct sessions."""
    events_in_range = filter_time_range(events, "event_ts", start, end)
    return events_in_range.agg(F.count_distinct("session_id").alias("sessions"))


def conversion_rate(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row with purchases per page view. The rate is 0 with no views and can exceed 1."""
    return filter_time_range(events, "event_ts", start, end).agg(
        E.conversion().alias("cvr")
    )


def top_pages(
    events: DataFrame, start: datetime, end: datetime, count: int = TOP_PAGES
) -> DataFrame:
    """Return the top pages by event count, with exact distinct user counts. Ties sort by page."""
    page_totals = (
        filter_time_range(events, "event_ts", start, end)
        .groupBy("page")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )
    return page_totals.orderBy(F.desc("events"), "page").limit(count)


def funnel_series(funnel: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the funnel metrics as a per-minute time series, oldest first."""
    snapshots = _get_latest_snapshots(funnel, FUNNEL, start, end)
    return snapshots.select(
        F.col("window_start").alias("time"), *FUNNEL.measures
    ).orderBy("time")


def top_device_country(
    metrics: DataFrame,
    start: datetime,
    end: datetime,
    count: int = TOP_DEVICE_COUNTRIES,
) -> DataFrame:
    """Return the top device and country pairs by event count. Ties sort by device, then country."""
    pair_totals = (
        _get_latest_snapshots(metrics, DEVICES, start, end)
        .groupBy("device", "country")
        .agg(
            F.sum("event_count").alias("events"),
            F.sum("purchases").alias("purchases"),
            E.sum_money("revenue").alias("revenue"),
        )
    )
    return pair_totals.orderBy(F.desc("events"), "device", "country").limit(count)


def page_latency(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each page's mean page-view latency as a per-minute time series."""
    page_views = _get_latest_snapshots(
        metrics.filter(E.is_event_type(E.PAGE_VIEW)), PAGES, start, end
    )
    return page_views.select("window_start", "page", "avg_latency_ms").toDF(
        "time", "metric", "value"
    )


def _count_events_per_minute(events: DataFrame) -> DataFrame:
    grouped_events = events.groupBy(
        floor_time("event_ts", MINUTE).alias("minute"), "event_type"
    )
    return grouped_events.agg(F.count("*").alias("events"))


def _filter_purchases(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return filter_time_range(events, "event_ts", start, end).filter(
        E.is_event_type(E.PURCHASE)
    )


def _get_latest_snapshots(
    snapshots: DataFrame, metric: Metric, start: datetime, end: datetime
) -> DataFrame:
    return get_latest_snapshots(
        filter_time_range(snapshots, "window_start", start, end), metric
    )
