"""Alerts for pages that load slowly."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions import events as E
from cartwake.functions.clock import HOUR, MINUTE
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.intervals import sessionize_intervals
from cartwake.operators.metrics import tumbling
from cartwake.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, WINDOW, TableSpec
from cartwake.sources.feeds import Feed
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out, with_transform

SLOW_THRESHOLD_MS = 300

# Alerts are partitioned by end time, because new minutes extend an alert at its end.
TABLE = TableSpec(
    "slow_page_alerts",
    {
        "page": TEXT,
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "views": LONG,
        "worst_latency_ms": DOUBLE,
    },
    time_column="ended_at",
    key=("page", "ended_at"),
)
_PAGE_LATENCY = TableSpec(
    "page_latency",
    {**WINDOW, "page": TEXT, "views": LONG, "latency_sum": LONG},
    time_column="window_start",
    key=("window_start", "page"),
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    slow_ms: float = SLOW_THRESHOLD_MS,
) -> StreamingQuery:
    """Start a query that maintains one alert per page and run of consecutive slow minutes.

    A minute is slow if its mean latency exceeds `slow_ms`. An arbitrarily late page view can
    extend, merge, split or retract an alert, so each batch recomputes the alerts that overlap or
    are adjacent to its minutes, and writes only those that changed.
    """
    latencies = warehouse.keyed("state", _PAGE_LATENCY)
    alerts = warehouse.gold(TABLE)
    is_slow = _mean_latency() > slow_ms

    def refresh_alerts(updates: DataFrame, batch_name: str) -> None:
        session, margin = updates.sparkSession, HOUR
        period = Period.around(updates, "window_start", MINUTE)
        while True:
            affected = _expand_to_adjacent_slow_minutes(
                updates, latencies.read(session, period), is_slow
            )
            if Period.around(affected, "window_start", MINUTE).hours <= period.hours:
                break
            # A run of slow minutes may extend beyond the hours read, so widen the period.
            period = Period.around(affected, "window_start", margin)
            margin = 4 * margin
        alert_keys = affected.select("page", F.col("window_end").alias("ended_at"))
        existing_alerts = alerts.read(session, period).join(
            alert_keys, alert_keys.columns, "left_semi"
        )
        alerts.replace(
            existing_alerts, merge_slow_minutes(affected.filter(is_slow)), batch_name
        )

    events = decode_cleaned(read_messages(spark, source, options), ["latency_ms"])
    views = events.filter(E.is_event_type(E.PAGE_VIEW) & F.isnotnull("latency_ms"))
    measures = {"views": F.count("*"), "latency_sum": F.sum("latency_ms")}
    aggregate_batch = partial(tumbling, keys=["page"], measures=measures)
    return start_query(
        TABLE.name,
        views,
        with_transform(aggregate_batch, fan_out(latencies.add, refresh_alerts)),
        options,
    )


def merge_slow_minutes(slow_minutes: DataFrame) -> DataFrame:
    """Merge each page's consecutive slow minutes into alerts."""
    sessionized = sessionize_intervals(
        slow_minutes, "page", "window_start", "window_end"
    )
    return sessionized.groupBy("page", "stretch").agg(
        F.min("window_start").alias("started_at"),
        F.max("window_end").alias("ended_at"),
        F.sum("views").alias("views"),
        F.max(_mean_latency()).alias("worst_latency_ms"),
    )


def _mean_latency() -> Column:
    return F.col("latency_sum") / F.col("views")


def _expand_to_adjacent_slow_minutes(
    updates: DataFrame, minutes: DataFrame, is_slow: Column
) -> DataFrame:
    """Return each page's updated minutes and any adjacent runs of consecutive slow minutes."""
    join_keys = list(_PAGE_LATENCY.key)
    flagged = minutes.join(
        updates.select(*join_keys, F.lit(True).alias("changed")), join_keys, "left"
    )
    sessionized = sessionize_intervals(
        flagged.filter(is_slow | F.col("changed")), "page", *WINDOW
    )
    is_affected = F.bool_or("changed").over(Window.partitionBy("page", "stretch"))
    return sessionized.withColumn("changed", is_affected).filter("changed")
