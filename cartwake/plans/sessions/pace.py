"""Time to purchase, and session conversion by page load latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import seconds_between
from cartwake.operators.percentiles import percentile, ranked_values

LATENCY_BUCKETS_MS = (0, 50, 100, 200, 400, 800, 1_600)


def purchase_delays(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time from session start to first purchase, in whole seconds.

    Each session is attributed to the device and source of its first event.
    """
    sessions = events.groupBy("session_id").agg(
        F.min(E.position(E.labelled("device"), E.labelled("utm_source"))).alias(
            "first"
        ),
        F.min(F.when(E.is_event_type(E.PURCHASE), F.col("event_ts"))).alias(
            "bought_at"
        ),
    )
    delay_seconds = seconds_between("first.event_ts", "bought_at").alias("value")
    delays = sessions.select("first.device", "first.utm_source", delay_seconds).dropna()
    group_keys = ["device", "utm_source"]
    return (
        ranked_values(delays, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("tally").alias("buying_sessions"),
            percentile(50).alias("p50_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def conversion_by_speed(
    events: DataFrame, bands_ms: Sequence[int] = LATENCY_BUCKETS_MS
) -> DataFrame:
    """Aggregate sessions, conversions and revenue by the latency of the first measured page view.

    Each latency bucket is identified by its lower bound, `from_ms`. Sessions without a measured
    page view are excluded.
    """
    is_measured = E.is_event_type(E.PAGE_VIEW) & (F.col("latency_ms") > 0)
    sessions = events.groupBy("session_id").agg(
        F.min(F.when(is_measured, E.position("latency_ms")))["latency_ms"].alias(
            "latency_ms"
        ),
        F.bool_or(E.is_event_type(E.PURCHASE)).alias("bought"),
        E.revenue().alias("revenue"),
    )
    lower_bounds = sorted(bands_ms, reverse=True)
    bucket = F.coalesce(
        *(F.when(F.col("latency_ms") >= bound, bound) for bound in lower_bounds)
    )
    bucket_totals = (
        sessions.withColumn("from_ms", bucket)
        .filter(F.isnotnull("from_ms"))
        .groupBy("from_ms")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bought").alias("buying_sessions"),
            E.sum_money("revenue").alias("revenue"),
        )
    )
    return bucket_totals.withColumn(
        "session_cvr", F.col("buying_sessions") / F.col("sessions")
    )
