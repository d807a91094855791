"""Per-minute traffic anomaly detection against a rolling baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.clock import MINUTE, epoch_micros, duration_micros
from cartwake.operators.selection import filter_time_range

_BLOCK_MINUTES = 1_440


def spikes_and_drops(
    events: DataFrame,
    start: datetime,
    end: datetime,
    baseline: int = 60,
    deviations: int = 3,
) -> DataFrame:
    """Return the minutes in [`start`, `end`) with an anomalous event count.

    A count is anomalous if it is more than `deviations` standard deviations from the mean of the
    preceding `baseline` minutes. The standard deviation has a minimum of 1. Minutes without events
    count as 0, so outages are detected. The first `baseline` minutes are not evaluated.
    """
    minute_micros = duration_micros(MINUTE)
    start_minute = epoch_micros(start) // minute_micros
    end_minute = epoch_micros(end) // minute_micros
    counts = (
        filter_time_range(
            events,
            "event_ts",
            start_minute * minute_micros,
            end_minute * minute_micros - 1,
        )
        .groupBy(F.floor(F.unix_seconds("event_ts") / MINUTE.seconds).alias("id"))
        .agg(F.count("*").alias("events"))
    )
    minutes = (
        events.sparkSession.range(start_minute, end_minute)
        .join(counts, "id", "left")
        .fillna(0)
    )

    # Partition the series into blocks, replicating the preceding `baseline` minutes into each.
    own_block, last_block = (
        F.floor((F.col("id") + offset) / _BLOCK_MINUTES) for offset in (0, baseline)
    )
    baseline_window = (
        Window.partitionBy("block").orderBy("id").rowsBetween(-baseline, -1)
    )
    event_count = F.col("events").cast("decimal(14, 0)")
    rolling_sums = (
        minutes.withColumn("block", F.explode(F.sequence(own_block, last_block)))
        .withColumn("sum", F.sum("events").over(baseline_window).cast("decimal(16, 0)"))
        .withColumn("squares", F.sum(event_count * event_count).over(baseline_window))
        .filter(
            (F.col("block") == own_block) & (F.col("id") >= start_minute + baseline)
        )
    )

    # Scale by `baseline` to compare integers, so rounding cannot misclassify a borderline minute.
    scaled_diff = event_count * baseline - F.col("sum")
    scaled_variance = F.col("squares") * baseline - F.col("sum") * F.col("sum")
    is_anomaly = (
        scaled_diff * scaled_diff
        > F.greatest(scaled_variance, F.lit(baseline**2)) * deviations**2
    )
    return rolling_sums.filter(is_anomaly).select(
        F.timestamp_micros(F.col("id") * minute_micros).alias("minute"),
        "events",
        (F.col("sum").cast("double") / baseline).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline).alias("baseline_sd"),
        F.when(scaled_diff > 0, "spike").otherwise("drop").alias("direction"),
    )
