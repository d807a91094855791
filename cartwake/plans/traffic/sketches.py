"""Approximate traffic statistics, computed in one pass with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E

HEAVY_HITTER_DIMENSIONS = ("page", "referrer", "user_id", "session_id")

_PERCENTILES = (50, 95, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keep the count error below 0.05% of all events.
_MAX_TRACKED_VALUES = 6_000
_SKETCH_GROUPS = 128


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate page view latency percentiles per page and device, ignoring non-positive values."""
    measured_views = events.filter(
        E.is_event_type(E.PAGE_VIEW) & (F.col("latency_ms") > 0)
    )
    fractions = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("latency_ms", fractions, _QUANTILE_ACCURACY)
    return measured_views.groupBy("page", E.labelled("device")).agg(
        F.count("*").alias("views"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(_PERCENTILES)
        ),
    )


def heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = HEAVY_HITTER_DIMENSIONS,
    share: float = 0.005,
) -> DataFrame:
    """Return the values of each dimension that account for at least `share` of its non-null events.

    Counts come from frequent-items sketches, so raw IDs are never shuffled. To avoid false
    negatives, the reporting threshold is 90% of `share`. Per-task sketches are merged in two
    stages so that no single task has to read them all.
    """
    min_share = 0.9 * share
    unpivoted = events.unpivot([], list(dimensions), "dimension", "value").dropna()
    partial_sketches = (
        unpivoted.withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("dimension", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy("dimension").agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(1.1 / min_share) + 1})")
    estimates = merged.select(
        "dimension", "total", F.inline(top_k).alias("value", "events")
    )
    return estimates.filter(F.col("events") >= min_share * F.col("total")).drop("total")
