"""The three windowed metrics: pages, funnel, and device by country."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions import events as E
from cartwake.functions.clock import (
    EPOCH,
    MINUTE,
    floor_time,
    timestamp_literal,
    duration_micros,
    add_duration,
)
from cartwake.functions.money import total_cents

WATERMARK_DELAY = timedelta(minutes=2)
DISTINCT_COUNT_RSD = 0.05
# Maps each distinct count in the page metrics to its source column.
DISTINCT_COUNT_COLUMNS = {"unique_users": "user_id", "unique_sessions": "session_id"}

_WATERMARK_COL = "_clock"
_GROUPING_COL = "_grouping"


@dataclass(frozen=True)
class Metric:
    """A windowed metric, defined by its snapshot schema and monetary column."""

    snapshots: schemas.TableSpec
    money: str

    @property
    def serving(self) -> schemas.TableSpec:
        """The serving table spec for dashboards, with the monetary column widened for totals."""
        widened_spec = self.snapshots.with_columns(**{self.money: schemas.TOTAL_MONEY})
        return replace(widened_spec, optional=(*widened_spec.optional, self.money))

    @property
    def gold(self) -> schemas.TableSpec:
        """The gold table spec, where the monetary column is a double not rounded to cents."""
        return self.serving.with_columns(**{self.money: schemas.DOUBLE})

    @property
    def dimensions(self) -> list[str]:
        """The grouping columns, excluding the window bounds."""
        return [name for name in self.serving.key if name not in schemas.WINDOW]

    @property
    def measures(self) -> list[str]:
        """The aggregate columns, in table order."""
        return [name for name in self.serving.values if name not in schemas.WINDOW]

    def standing(self) -> Column:
        """Return the snapshot sort key, which compares measures in table order with nulls first."""
        return F.struct(*self.measures, "window_end")

    def rows_in(self, metrics_df: DataFrame) -> DataFrame:
        """Select this metric's rows from the output of `compute_metrics`."""
        matches_metric = F.col(_GROUPING_COL) == ",".join(sorted(self.dimensions))
        return metrics_df.filter(matches_metric).select(*self.serving.columns)

    def in_cents(self, df: DataFrame) -> DataFrame:
        """Convert the monetary column to cent precision for the serving table."""
        return df.withColumn(self.money, total_cents(F.col(self.money)))


PAGES = Metric(schemas.PAGE_METRICS, money="total_amount")
FUNNEL = Metric(schemas.FUNNEL_METRICS, money="revenue")
DEVICES = Metric(schemas.DEVICE_METRICS, money="revenue")
METRICS = (PAGES, FUNNEL, DEVICES)


def with_watermark(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add a watermark that closes windows once the latest event time is `delay` past their end.

    Spark's watermark starts at the Unix epoch and would drop earlier events even from the initial
    backlog, so it is set on a copy of the event time clamped to the epoch.
    """
    clamped = events.withColumn(
        _WATERMARK_COL, F.greatest("event_ts", timestamp_literal(EPOCH))
    )
    return clamped.withWatermark(
        _WATERMARK_COL, f"{duration_micros(delay)} microseconds"
    )


def tumbling(
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    width: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate a batch or stream by key and epoch-aligned tumbling window (end exclusive)."""
    windowed, window_cols = _assign_windows(events, width)
    aggregated = windowed.groupBy(*window_cols, *keys).agg(*_alias_measures(measures))
    return aggregated.select(*_window_bounds(width), *keys, *measures)


def compute_metrics(
    events: DataFrame,
    metrics: Sequence[Metric],
    width: timedelta = MINUTE,
    rsd: float = DISTINCT_COUNT_RSD,
) -> DataFrame:
    """Compute several metrics in one aggregation using grouping sets.

    This lets a stream parse its input only once. Every group computes the measures of all metrics,
    so combine only those with small aggregation state. Use `Metric.rows_in` to split the result.
    """
    keys = sorted({name for metric in metrics for name in metric.dimensions})
    all_measures = _build_measures(rsd)
    measures = {
        name: all_measures[name] for metric in metrics for name in metric.measures
    }
    windowed, window_cols = _assign_windows(_fill_missing_labels(events, keys), width)
    grouping_sets = [[*window_cols, *metric.dimensions] for metric in metrics]
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in keys)
    )
    aggregated = windowed.groupingSets(grouping_sets, *window_cols, *keys).agg(
        grouping_label.alias(_GROUPING_COL), *_alias_measures(measures)
    )
    return aggregated.select(_GROUPING_COL, *_window_bounds(width), *keys, *measures)


def compute_metric(
    events: DataFrame,
    metric: Metric,
    width: timedelta = MINUTE,
    rsd: float = DISTINCT_COUNT_RSD,
) -> DataFrame:
    """Compute one metric.

    `rsd` is the relative standard deviation of distinct counts. Use 0 for exact counts,
    which are only feasible in batch queries.
    """
    all_measures = _build_measures(rsd)
    measures = {name: all_measures[name] for name in metric.measures}
    return tumbling(
        _fill_missing_labels(events, metric.dimensions),
        metric.dimensions,
        measures,
        width,
    )


def page_metrics(
    events: DataFrame, width: timedelta = MINUTE, rsd: float = DISTINCT_COUNT_RSD
) -> DataFrame:
    """Aggregate traffic, distinct counts, mean latency and amount by window, page and event type."""
    return compute_metric(events, PAGES, width, rsd)


def page_audience(
    events: DataFrame, width: timedelta = MINUTE, rsd: float = DISTINCT_COUNT_RSD
) -> DataFrame:
    """Return only the distinct user and session counts from `page_metrics`."""
    pages = page_metrics(events, width, rsd)
    return pages.select(*schemas.WINDOW, *PAGES.dimensions, *DISTINCT_COUNT_COLUMNS)


def funnel(events: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Count views, clicks, cart adds and purchases independently per window, and sum revenue."""
    return compute_metric(events, FUNNEL, width)


def device_country_metrics(events: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Aggregate events, purchases and revenue by window, device and country."""
    return compute_metric(events, DEVICES, width)


def get_latest_snapshots(
    snapshots: DataFrame, metric: Metric, *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per group from a log of cumulative snapshots.

    The log has no version column, and summing its rows would double-count events, so the latest
    snapshot is the one with the highest `Metric.standing`. `extra_aggs` are additional aggregates
    over each group's snapshots.
    """
    latest = snapshots.groupBy(*metric.serving.key).agg(
        F.max(metric.standing()).alias("current"), *extra_aggs
    )
    return latest.select("*", "current.*").drop("current")


def _build_measures(rsd: float) -> dict[str, Column]:
    def count_distinct(column: str) -> Column:
        if rsd:
            return F.approx_count_distinct(column, rsd)
        return F.count_distinct(column)

    return {
        "event_count": F.count("*"),
        **{
            name: count_distinct(column)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        },
        "avg_latency_ms": F.avg("latency_ms"),
        "total_amount": E.total("amount"),
        "page_views": E.count_event_type(E.PAGE_VIEW),
        "clicks": E.count_event_type(E.CLICK),
        "add_to_carts": E.count_event_type(E.ADD_TO_CART),
        "purchases": E.count_event_type(E.PURCHASE),
        "revenue": E.revenue(),
    }


def _fill_missing_labels(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events.withColumns(
        {name: E.labelled(name) for name in keys if name in E.DEFAULT_LABELS}
    )


def _assign_windows(events: DataFrame, width: timedelta) -> tuple[DataFrame, list[str]]:
    """Add window grouping columns. With a watermark, include `window` so Spark can evict state."""
    windowed = events.withColumn("window_start", floor_time("event_ts", width))
    if _WATERMARK_COL not in events.columns:
        return windowed, ["window_start"]
    watermarked = windowed.select(
        "*", F.window(_WATERMARK_COL, f"{duration_micros(width)} microseconds")
    )
    return watermarked, ["window", "window_start"]


def _window_bounds(width: timedelta) -> list[Column]:
    return [
        F.col("window_start"),
        add_duration("window_start", width).alias("window_end"),
    ]


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]
