"""Bot detection based on per-session event rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.clock import MINUTE, floor_time, duration_micros, add_duration
from cartwake.operators.ordered import scan_groups, running_sum
from cartwake.operators.skew import prefilter_by_keys
from cartwake.scratch import materialize_as_parquet

BURST_THRESHOLD = 20


def bursting_sessions(
    events: DataFrame, threshold: int = BURST_THRESHOLD, span: timedelta = MINUTE
) -> DataFrame:
    """Return sessions with at least `threshold` events in any `span` window, and their first peak.

    Each event adds +1 to its session's window count at its timestamp and -1 `span` later. A running
    sum of these deltas takes linear time, whereas a sliding window frame would recount a crawler's
    entire burst for each of its events.
    """
    bucketed = events.withColumn("slot", floor_time("event_ts", span))
    candidates = materialize_as_parquet(
        _filter_peak_candidate_buckets(bucketed, threshold, span)
    )

    event_micros = F.unix_micros("event_ts")
    increment = F.struct(event_micros.alias("at"), F.lit(1).alias("step"))
    decrement = F.struct(
        (event_micros + duration_micros(span)).alias("at"), F.lit(-1).alias("step")
    )
    deltas = materialize_as_parquet(
        prefilter_by_keys(bucketed, candidates, ["session_id", "slot"])
        .select("session_id", F.inline(F.array(increment, decrement)))
        .groupBy("session_id", "at")
        .agg(F.sum("step").alias("step"))
    )
    window_count = F.col("before") + F.col("step")
    peaks = (
        scan_groups(deltas, ["session_id"], ["at"], before=running_sum(F.col("step")))
        .filter(window_count >= threshold)
        .groupBy("session_id")
        .agg(
            F.max(window_count).alias("peak_events"),
            F.timestamp_micros(F.min_by("at", F.struct(-window_count, "at"))).alias(
                "peak_at"
            ),
        )
    )
    totals = (
        prefilter_by_keys(events, candidates, ["session_id"])
        .groupBy("session_id")
        .agg(F.count("*").alias("events"), F.count_distinct("page").alias("pages"))
    )
    return peaks.join(totals, "session_id")


def _filter_peak_candidate_buckets(
    bucketed: DataFrame, threshold: int, span: timedelta
) -> DataFrame:
    """Return the time buckets that could contain events from each session's peak window.

    A peak window covers at most two adjacent buckets, so one of them holds at least half of its
    events. The peak count is also at least the session's largest bucket count.
    """
    peak_upper_bound = 2 * F.col("count")
    adjacent_buckets = F.array(
        *(add_duration("slot", offset * span) for offset in (-1, 0, 1))
    )
    return (
        bucketed.groupBy("session_id", "slot")
        .count()
        .filter(peak_upper_bound >= threshold)
        .withColumn("fullest", F.max("count").over(Window.partitionBy("session_id")))
        .filter(peak_upper_bound >= F.col("fullest"))
        .select("session_id", F.explode(adjacent_buckets).alias("slot"))
    )
