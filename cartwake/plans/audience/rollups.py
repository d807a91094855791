"""Audience rollups built from mergeable sketches, since distinct counts are not additive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import HOUR, floor_time, utc_date
from cartwake.functions.events import labelled
from cartwake.schemas import BINARY, TIMESTAMP, LONG, TEXT, TableSpec
from cartwake.sources.tables import DatePartitionedTable
from cartwake.sources.warehouse import Warehouse

AUDIENCE_HOURS = TableSpec(
    "audience_1h",
    {
        "hour_start": TIMESTAMP,
        "country": TEXT,
        "events": LONG,
        "users": BINARY,
        "sessions": BINARY,
    },
    time_column="hour_start",
    key=("hour_start", "country"),
)
ALL_TIME_START = date(1970, 1, 1)


def write_hourly_audience(
    events: DataFrame, warehouse: Warehouse
) -> DatePartitionedTable:
    """Write HyperLogLog sketches of users and sessions per hour and country (about 1.6% error)."""
    # Hash the ids first because HLL sketches ignore empty strings.
    hashed_events = events.select(
        floor_time("event_ts", HOUR).alias("hour_start"),
        labelled("country"),
        F.xxhash64("user_id").alias("users"),
        F.xxhash64("session_id").alias("sessions"),
    )
    hourly_sketches = hashed_events.groupBy(*AUDIENCE_HOURS.key).agg(
        F.count("*").alias("events"),
        *(F.hll_sketch_agg(name).alias(name) for name in ("users", "sessions")),
    )
    table = warehouse.dated("marts", AUDIENCE_HOURS)
    table.replace_dates(hourly_sketches)
    return table


def audience_by_period(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and user and session estimates per country by day, week and all time."""
    daily_sketches = hourly_sketches.groupBy(
        utc_date("hour_start").alias("day"), "country"
    ).agg(*_rollup_aggregates())
    period_starts = {
        "day": F.col("day"),
        "week": F.date_sub("day", F.weekday("day")),
        "all": F.lit(ALL_TIME_START),
    }
    grains = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    period_sketches = (
        daily_sketches.select(F.explode(grains).alias("grain", "period_start"), "*")
        .groupBy("grain", "period_start", "country")
        .agg(*_rollup_aggregates())
    )
    estimates = {
        f"unique_{name}": F.hll_sketch_estimate(name) for name in ("users", "sessions")
    }
    return period_sketches.withColumns(estimates).drop("users", "sessions")


def _rollup_aggregates() -> list[Column]:
    sketches = (F.hll_union_agg(name).alias(name) for name in ("users", "sessions"))
    return [F.sum("events").alias("events"), *sketches]
