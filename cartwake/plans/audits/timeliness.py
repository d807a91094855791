"""Audits of ingestion delay, late data loss and clock skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    duration_micros,
    micros_between,
    seconds_between,
    add_duration,
)
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import WATERMARK_DELAY
from cartwake.operators.ordered import running_max, scan_groups
from cartwake.operators.percentiles import percentile, ranked_near
from cartwake.scratch import materialize_as_parquet

WATERMARK_DELAYS_SECONDS = (0, 60, 120, 300, 900, 3600)
_PERCENTILES = (50, 95, 99)


def ingest_delays(
    events: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute exact event-to-ingestion delay percentiles in microseconds, per ingestion hour."""
    delays = events.select(
        floor_time("ingested_at", HOUR).alias("hour_start"),
        micros_between("event_ts", "ingested_at").alias("value"),
    )
    delay_us = F.col("value")
    event_count = F.col("tally")
    threshold_us = duration_micros(lateness)
    return (
        ranked_near(delays, ["hour_start"], _PERCENTILES, limits=[0, threshold_us])
        .groupBy("hour_start")
        .agg(
            F.sum(event_count).alias("events"),
            *(percentile(percent).alias(f"p{percent}_us") for percent in _PERCENTILES),
            F.max(delay_us).alias("max_us"),
            E.total(F.when(delay_us > threshold_us, event_count)).alias("late_events"),
            E.total(F.when(delay_us < 0, event_count)).alias("future_events"),
        )
    )


def lateness_losses(
    cleaned_messages: DataFrame,
    limits_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS,
) -> DataFrame:
    """Estimate the events and revenue dropped from per-minute metrics for each watermark delay.

    Assumes the worst case, where the watermark advances after every event.
    """
    # Break arrival-time ties by event time so simultaneous arrivals never make each other late.
    order_by = ["broker_ts", "event_ts", "msg_offset"]
    purchase_amount = F.when(E.is_event_type(E.PURCHASE), F.col("amount")).alias("paid")
    events = materialize_as_parquet(
        decode_cleaned(cleaned_messages, ["amount"]).select(*order_by, purchase_amount)
    )
    with_max_event_time = scan_groups(
        events, [], order_by, high_mark=running_max(F.col("event_ts"))
    )
    lateness_us = micros_between(
        add_duration(floor_time("event_ts", MINUTE), MINUTE), "high_mark"
    )

    def aggregate_losses(delay_seconds: int) -> Column:
        is_dropped = F.col("overdue") >= duration_micros(
            timedelta(seconds=delay_seconds)
        )
        return F.struct(
            F.lit(delay_seconds).alias("limit_seconds"),
            F.count("*").alias("events"),
            F.count_if(is_dropped).alias("lost_events"),
            E.total(F.when(is_dropped, F.col("paid"))).alias("lost_revenue"),
        )

    losses = F.array(*map(aggregate_losses, limits_seconds)).alias("outcomes")
    return (
        with_max_event_time.withColumn("overdue", lateness_us)
        .agg(losses)
        .select(F.inline("outcomes"))
    )


def fast_clocks(
    cleaned_messages: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """List sessions with enough forward clock skew to make on-time events count as late.

    An event timestamped more than `lateness` after its arrival moves the watermark into the future.
    Unless the curation job limits clock skew, windows up to `closes_until` stay closed.
    """
    events = decode_cleaned(cleaned_messages, [])
    future_events = events.filter(
        F.col("event_ts") > add_duration("broker_ts", lateness)
    )
    return future_events.groupBy("session_id").agg(
        F.count("*").alias("early_events"),
        F.max(seconds_between("broker_ts", "event_ts")).alias("lead_seconds"),
        F.min("broker_ts").alias("first_seen"),
        add_duration(F.max("event_ts"), -lateness).alias("closes_until"),
    )
