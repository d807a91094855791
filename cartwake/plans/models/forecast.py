"""Hourly traffic forecasts per country."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import HOUR, epoch_micros, duration_micros
from cartwake.functions.events import labelled
from cartwake.operators.selection import filter_time_range
from cartwake.scratch import materialize

_HOURS_PER_DAY = 24


def hourly_forecast(
    events: DataFrame,
    origin: datetime,
    history_hours: int = 240,
    horizon_hours: int = 72,
) -> DataFrame:
    """Return forecast and actual hourly event counts per country, starting at `origin`.

    Each forecast is the median of historical counts for that hour of day and the two adjacent
    hours. This captures daily seasonality and is robust to past spikes and outages. Hours with
    no events count as 0; countries with no history get no forecast.
    """
    origin_micros = epoch_micros(origin)
    hour_micros = duration_micros(HOUR)
    events_in_range = filter_time_range(
        events,
        "event_ts",
        origin_micros - history_hours * hour_micros,
        origin_micros + horizon_hours * hour_micros - 1,
    )
    hour_offset = F.floor(
        (F.unix_micros("event_ts") - origin_micros) / hour_micros
    ).alias("hour")
    hourly_counts = materialize(
        events_in_range.groupBy(labelled("country"), hour_offset).agg(
            F.count("*").alias("actual")
        )
    )

    is_history = F.col("hour") < 0
    all_hours = F.explode(
        F.sequence(F.lit(-history_hours).cast("long"), F.lit(horizon_hours - 1))
    )
    time_spine = (
        hourly_counts.filter(is_history)
        .select("country")
        .distinct()
        .withColumn("hour", all_hours)
    )
    series = time_spine.join(hourly_counts, ["country", "hour"], "left").fillna(
        {"actual": 0}
    )

    smoothing_hours = [
        F.pmod(F.col("hour") + offset, F.lit(_HOURS_PER_DAY)) for offset in (-1, 0, 1)
    ]
    seasonal_profile = (
        series.filter(is_history)
        .withColumn("time_of_day", F.explode(F.array(*smoothing_hours)))
        .groupBy("country", "time_of_day")
        .agg(F.median("actual").alias("forecast"))
    )
    horizon = series.filter(~is_history).withColumn("time_of_day", smoothing_hours[1])
    return horizon.join(seasonal_profile, ["country", "time_of_day"]).select(
        "country",
        F.timestamp_micros(origin_micros + F.col("hour") * hour_micros).alias(
            "hour_start"
        ),
        "actual",
        "forecast",
    )
