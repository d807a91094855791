"""Refresh all dashboard panels in a single query."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import as_utc, timestamp_literal
from cartwake.operators.metrics import FUNNEL, METRICS
from cartwake.operators.selection import filter_time_range
from cartwake.plans.dashboard import reports
from cartwake.schemas import EVENTS
from cartwake.sources.periods import ALL_TIME, Period
from cartwake.sources.warehouse import Warehouse

DEFAULT_RANGE = timedelta(minutes=15)


class ServingTables(NamedTuple):
    """The four tables that the dashboard reads."""

    events: DataFrame
    pages: DataFrame
    funnel: DataFrame
    devices: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, warehouse: Warehouse, period: Period = ALL_TIME
    ) -> Self:
        """Read the given period from the tables maintained by the curation job."""
        metric_dfs = (
            warehouse.serving(metric.serving).read(spark, period) for metric in METRICS
        )
        return cls(warehouse.events().read(spark, period), *metric_dfs)

    def register_views(self) -> None:
        """Register temp views named after the database tables, plus `events_per_minute`."""
        for spec, df in zip(
            (EVENTS, *(metric.serving for metric in METRICS)), self, strict=True
        ):
            df.createOrReplaceTempView(spec.name)
        reports.events_per_minute(self.events)


def refresh_dashboard(
    tables: ServingTables, now: datetime, lookback: timedelta = DEFAULT_RANGE
) -> DataFrame:
    """Compute all panels over the `lookback` period ending at `now`, with one row per value.

    The panel scans run in parallel in one plan, and the four single-value panels share a scan.
    """
    start = as_utc(now) - lookback
    refresh_ts = timestamp_literal(now)
    totals = filter_time_range(tables.events, "event_ts", start, now).agg(
        E.revenue().alias("revenue"),
        E.count_event_type(E.PURCHASE).alias("purchases"),
        F.count_distinct("session_id").alias("sessions"),
        E.conversion().alias("cvr"),
    )
    volume = reports.event_volume(tables.events, start, now).withColumnRenamed(
        "value", "events"
    )
    pages = reports.top_pages(tables.events, start, now)
    funnel = reports.funnel_series(tables.funnel, start, now)
    device_country = reports.top_device_country(tables.devices, start, now)
    latency = reports.page_latency(tables.pages, start, now)
    latency = latency.withColumnRenamed("value", "avg_latency_ms")
    panels = [
        _unpivot_panel("volume", volume, F.col("time"), ["metric"], ["events"]),
        _unpivot_panel("totals", totals, refresh_ts, [], totals.columns),
        _unpivot_panel("top_pages", pages, refresh_ts, ["page"], ["events", "users"]),
        _unpivot_panel("funnel", funnel, F.col("time"), [], FUNNEL.measures),
        _unpivot_panel(
            "device_country",
            device_country,
            refresh_ts,
            device_country.columns[:2],
            device_country.columns[2:],
        ),
        _unpivot_panel(
            "latency", latency, F.col("time"), ["metric"], ["avg_latency_ms"]
        ),
    ]
    return reduce(DataFrame.union, panels)


def _unpivot_panel(
    panel: str,
    df: DataFrame,
    time: Column,
    labels: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    label, sublabel, *_ = [*labels, F.lit(""), F.lit("")]
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")
        )
        for name in measures
    )
    unpivoted = df.select(
        F.lit(panel), time, label, sublabel, F.inline(F.array(*measure_structs))
    )
    return unpivoted.toDF("panel", "time", "label", "sublabel", "measure", "value")
