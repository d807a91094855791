"""Dashboard KPIs over a sliding window with a one-minute slide interval."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions import events as E
from cartwake.functions.clock import (
    MINUTE,
    duration_micros,
    micros_between,
    add_duration,
)
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import tumbling
from cartwake.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, WINDOW, TableSpec
from cartwake.sources.feeds import Feed
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out, with_transform

_ADDITIVE_MEASURES = {
    "events": LONG,
    "page_views": LONG,
    "purchases": LONG,
    "revenue": DOUBLE,
}
TABLE = TableSpec(
    "sliding_kpis",
    {**WINDOW, **_ADDITIVE_MEASURES, "sessions": LONG, "cvr": DOUBLE},
    time_column="window_start",
    key=("window_start",),
)
_SESSION_MINUTES = TableSpec(
    "session_minutes",
    {"window_start": TIMESTAMP, "session_id": TEXT, **_ADDITIVE_MEASURES},
    time_column="window_start",
    key=("window_start", "session_id"),
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    minutes: int = 15,
) -> StreamingQuery:
    """Start a query that tracks traffic, revenue, sessions and conversion per sliding window.

    Streaming aggregations do not support exact distinct counts, so each batch is added to a state
    table of totals per session and minute, and the affected windows are recomputed. Late events
    are never dropped.
    """
    session_minutes = warehouse.keyed("state", _SESSION_MINUTES)

    def refresh_windows(updates: DataFrame, batch_name: str) -> None:
        period = Period.around(updates, "window_start", (minutes - 1) * MINUTE)
        windows = aggregate_sliding_windows(
            session_minutes.read(updates.sparkSession, period), minutes
        )
        affected_windows = _explode_windows(
            updates.select("window_start").distinct(), minutes
        )
        warehouse.gold(TABLE).upsert(
            windows.join(affected_windows, "window_start", "left_semi"), batch_name
        )

    events = decode_cleaned(read_messages(spark, source, options), ["amount"])
    measures = {
        "events": F.count("*"),
        "page_views": E.count_event_type(E.PAGE_VIEW),
        "purchases": E.count_event_type(E.PURCHASE),
        "revenue": E.revenue(),
    }
    aggregate_batch = partial(tumbling, keys=["session_id"], measures=measures)
    sink = with_transform(
        aggregate_batch, fan_out(session_minutes.add, refresh_windows)
    )
    return start_query(TABLE.name, events, sink, options)


def aggregate_sliding_windows(session_minutes: DataFrame, minutes: int) -> DataFrame:
    """Aggregate totals per session and minute into sliding windows of length `minutes`.

    A session is counted once per window, at its first active minute in that window. Whether a
    minute is the first depends only on the gap since the session's previous one, so rows are
    pre-aggregated by minute and gap, and only that small result is exploded into windows.
    """
    previous_minute = F.lag("window_start").over(
        Window.partitionBy("session_id").orderBy("window_start")
    )
    gap = F.least(
        micros_between(previous_minute, "window_start") / duration_micros(MINUTE),
        F.lit(minutes),
    )
    sums = [F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    totals_by_gap = (
        session_minutes.withColumn("pause", gap)
        .groupBy("window_start", "pause")
        .agg(F.count("*").alias("sessions"), *sums)
    )
    is_first_in_window = F.col("lead") < F.col("pause")
    windows = (
        _explode_windows(totals_by_gap, minutes)
        .groupBy("window_start")
        .agg(
            F.sum(F.when(is_first_in_window, F.col("sessions"))).alias("sessions"),
            *sums
        )
    )
    return windows.withColumns(
        {
            "window_end": add_duration("window_start", minutes * MINUTE),
            "cvr": E.ratio_or_zero("purchases", "page_views"),
        }
    )


def _explode_windows(df: DataFrame, minutes: int) -> DataFrame:
    """Emit each row once per window containing it. `lead` is its minute offset in that window."""
    exploded = df.withColumn(
        "lead", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
    )
    start_micros = F.unix_micros("window_start") - F.col("lead").cast(
        "long"
    ) * duration_micros(MINUTE)
    return exploded.withColumn("window_start", F.timestamp_micros(start_micros))
