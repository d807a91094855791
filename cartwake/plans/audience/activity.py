"""Exact active user and retention counts.

Events are pre-aggregated to one row per user and day, so window partitions are bounded by the
number of days, regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import utc_date


def retention(events: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort (first active day) and day offset."""
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_activity = (
        _aggregate_user_days(events)
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(
            F.count("*").alias("active_users"), E.sum_money("revenue").alias("revenue")
        )
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohort_activity.select(
        "cohort_day",
        "day_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue",
    )


def active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Count daily, new and rolling active users for each day with events.

    Each active day counts a user towards the `days` days starting on that day, excluding those
    already covered by their previous active day. This allows aggregating by day and activity gap
    first, so only the counts are exploded across the rolling window.
    """
    previous_active_day = F.lag("day").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    counts_by_gap = (
        _aggregate_user_days(events)
        .select(
            "day",
            previous_active_day.isNull().alias("is_new"),
            F.least(F.datediff("day", previous_active_day), F.lit(days)).alias("pause"),
        )
        .groupBy("day", "is_new", "pause")
        .count()
    )
    day_offset = F.col("ahead")
    user_count = F.col("count")
    daily_totals = (
        counts_by_gap.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("day"))
        .agg(
            E.total(F.when(day_offset == 0, user_count)).alias("daily_users"),
            E.total(F.when((day_offset == 0) & F.col("is_new"), user_count)).alias(
                "new_users"
            ),
            E.total(F.when(day_offset + F.col("pause") >= days, user_count)).alias(
                "weekly_users"
            ),
        )
    )
    active_days = daily_totals.filter(F.col("daily_users") > 0)
    return active_days.withColumn(
        "stickiness", F.try_divide("daily_users", "weekly_users")
    )


def _aggregate_user_days(events: DataFrame) -> DataFrame:
    user_days = events.groupBy("user_id", utc_date("event_ts").alias("day"))
    return user_days.agg(E.revenue().alias("revenue"))
