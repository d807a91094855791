"""Streaming sessionization that tracks both open and closed session windows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions import events as E
from cartwake.functions.clock import (
    HOUR,
    epoch_hour,
    timestamp_literal,
    duration_micros,
)
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.intervals import sessionize_intervals
from cartwake.operators.metrics import tumbling
from cartwake.operators.selection import get_time_bounds
from cartwake.operators.skew import prefilter_by_keys
from cartwake.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, TEXT, TableSpec
from cartwake.session import cached
from cartwake.sources.feeds import Feed
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out, with_transform

_ADDITIVE_MEASURES = {"events": LONG, "purchases": LONG, "revenue": DOUBLE}
_SESSION_WINDOW_COLUMNS = {
    "session_id": TEXT,
    "started_at": TIMESTAMP,
    "last_event_at": TIMESTAMP,
    **_ADDITIVE_MEASURES,
}
# Session windows are partitioned by end time, because that is where new events extend them.
TABLE = TableSpec(
    "live_sessions",
    {**_SESSION_WINDOW_COLUMNS, "is_open": BOOLEAN},
    time_column="last_event_at",
    key=("session_id", "last_event_at"),
)
# Indexes each closed window by every hour it spans before its last, so late events can look it up.
_SESSION_WINDOW_INDEX = TableSpec(
    "stretch_signposts",
    {"hour": TIMESTAMP, "session_id": TEXT, "last_event_at": TIMESTAMP},
    "hour",
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    silence: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start maintaining session windows, which close after an inactivity gap exceeding `silence`.

    The table itself holds the state, because Spark's built-in session windows are emitted only
    once closed. Late events are never dropped: one that bridges two stored windows merges them.
    Each batch reads the open windows and those close in time to its events, skipping the
    partitions in between.
    """
    table = warehouse.gold(TABLE)
    gap_micros = duration_micros(silence)
    window_index = warehouse.log("state", _SESSION_WINDOW_INDEX)

    def read_nearby_closed_windows(buckets: DataFrame, open_since: int) -> DataFrame:
        batch_spark = buckets.sparkSession
        lookup_period = Period.around(buckets, "window_start", 2 * silence)
        index_entries = prefilter_by_keys(
            window_index.read(batch_spark, lookup_period), buckets, ["session_id"]
        )
        hours = (
            lookup_period.hours | Period.around(index_entries, "last_event_at").hours
        )
        closed_windows = table.read(
            batch_spark, Period(end=open_since - 1, hours=hours)
        )
        return prefilter_by_keys(closed_windows, buckets, ["session_id"])

    def merge_batch(buckets: DataFrame, batch: str) -> None:
        batch_spark = buckets.sparkSession
        _, batch_max_ts = get_time_bounds(buckets, "last_event_at")
        stored_max_ts = table.versions.newest_time(batch_spark, default=batch_max_ts)
        existing = table.read(
            batch_spark, Period(stored_max_ts - gap_micros)
        ).unionByName(read_nearby_closed_windows(buckets, stored_max_ts - gap_micros))

        intervals = buckets.select(*_SESSION_WINDOW_COLUMNS).unionByName(
            existing.select(*_SESSION_WINDOW_COLUMNS)
        )
        is_open = F.col("last_event_at") >= timestamp_literal(
            max(stored_max_ts, batch_max_ts) - gap_micros
        )
        with cached(
            _merge_session_windows(intervals, silence).withColumn("is_open", is_open)
        ) as merged:
            window_index.append(
                _build_hourly_index(merged.filter(~F.col("is_open"))),
                batch,
                regroup=True,
            )
            table.replace(existing, merged, batch)

    events = options.plausible(
        decode_cleaned(read_messages(spark, source, options), ["amount"])
    )
    sink = with_transform(partial(_slots, silence=silence), fan_out(merge_batch))
    return start_query(TABLE.name, events, sink, options)


def _slots(events: DataFrame, silence: timedelta) -> DataFrame:
    measures = {
        "started_at": F.min("event_ts"),
        "last_event_at": F.max("event_ts"),
        "events": F.count("*"),
        "purchases": E.count_event_type(E.PURCHASE),
        "revenue": E.revenue(),
    }
    return tumbling(events, ["session_id"], measures, silence)


def _merge_session_windows(intervals: DataFrame, silence: timedelta) -> DataFrame:
    sessionized = sessionize_intervals(
        intervals, "session_id", "started_at", "last_event_at", silence
    )
    return sessionized.groupBy("session_id", "stretch").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_event_at").alias("last_event_at"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
    )


def _build_hourly_index(windows: DataFrame) -> DataFrame:
    start_hour = epoch_hour("started_at")
    end_hour = epoch_hour("last_event_at")
    exploded = windows.filter(start_hour < end_hour).withColumn(
        "hour", F.explode(F.sequence(start_hour, end_hour - 1))
    )
    return exploded.withColumn(
        "hour", F.timestamp_micros(F.col("hour") * duration_micros(HOUR))
    )
