"""Traffic source and referrer reports."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import utc_date
from cartwake.scratch import materialize
from cartwake.session import get_shuffle_partitions

_URL_HOST_PATTERN = r"(?i)^https?://([^/?#:]*)"
# 2^14 hashes per sketch: exact up to that many users, with about 0.8% relative error above it.
_SKETCH_LG_K = 14
BLOCK_SOURCES = 32


def source_results(events: DataFrame) -> DataFrame:
    """Aggregate sessions, conversions and revenue by each session's first-event day and source."""
    sessions = events.groupBy("session_id").agg(
        F.min(E.position(E.labelled("utm_source"))).alias("first"),
        F.count("*").alias("events"),
        F.bool_or(E.is_event_type(E.PURCHASE)).alias("bought"),
        E.revenue().alias("revenue"),
    )
    daily_metrics = sessions.groupBy(
        utc_date("first.event_ts").alias("day"), "first.utm_source"
    ).agg(
        F.count("*").alias("sessions"),
        F.sum("events").alias("events"),
        F.count_if("bought").alias("buying_sessions"),
        E.sum_money("revenue").alias("revenue"),
    )
    return daily_metrics.withColumn(
        "session_cvr", F.col("buying_sessions") / F.col("sessions")
    )


def referrers(events: DataFrame) -> DataFrame:
    """Count page views, sessions and users by referrer type and, for external referrers, host."""
    referrer = F.coalesce("referrer", F.lit(""))
    referrer_type = (
        F.when(referrer == "", "direct")
        .when(referrer.startswith("/"), "internal")
        .when(referrer.rlike(_URL_HOST_PATTERN), "external")
        .otherwise("other")
    )
    host = F.regexp_replace(
        F.lower(F.regexp_extract(referrer, _URL_HOST_PATTERN, 1)), r"^www\.", ""
    )
    views = events.filter(E.is_event_type(E.PAGE_VIEW)).withColumn(
        "kind", referrer_type
    )
    views = views.withColumn(
        "host", F.when(F.col("kind") == "external", host).otherwise("")
    )
    view_counts = views.groupBy("kind", "host", "session_id", "user_id").count()
    return view_counts.groupBy("kind", "host").agg(
        F.sum("count").alias("views"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def source_overlap(events: DataFrame) -> DataFrame:
    """Estimate the combined reach and audience overlap of each pair of sources.

    Each source is aggregated into one bounded-size theta sketch, which avoids a user-level join.
    The result has one row per source pair and is computed by a blocked self-join. Each block pair
    covers about `BLOCK_SOURCES` by `BLOCK_SOURCES` sources, so more sources means more blocks.
    """
    # Hash the user IDs because theta sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), _SKETCH_LG_K)
    source_sketches = (
        events.filter(F.isnotnull("utm_source")).groupBy("utm_source").agg(sketch)
    )
    audiences = materialize(source_sketches.toDF("source", "users"))
    num_blocks = max(math.ceil(audiences.count() / BLOCK_SOURCES), 1)

    def build_join_side(
        suffix: str, block_column: str, replica_column: str
    ) -> DataFrame:
        replicated = audiences.select(
            F.pmod(F.xxhash64("source"), F.lit(num_blocks))
            .cast("int")
            .alias(block_column),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                replica_column
            ),
            *(F.col(name).alias(f"{name}_{suffix}") for name in audiences.columns),
        )
        # Pin the partition count: AQE sizes partitions by input bytes and ignores join fan-out.
        return replicated.repartition(
            get_shuffle_partitions(events.sparkSession), "row", "column"
        )

    joined = build_join_side("a", "row", "column").join(
        build_join_side("b", "column", "row"), ["row", "column"]
    )
    pairs = joined.filter(F.col("source_a") < F.col("source_b"))
    reach = F.theta_sketch_estimate(F.theta_union("users_a", "users_b", _SKETCH_LG_K))
    overlap = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return pairs.select(
        "source_a",
        "source_b",
        reach.alias("reach"),
        F.least(overlap, reach).alias("shared_users"),
    )
