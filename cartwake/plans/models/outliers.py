"""Unsupervised anomaly detection for sessions."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import MINUTE, duration_micros, micros_between
from cartwake.scratch import materialize

# Maps each abuse type to the features whose high values indicate it.
FEATURES_BY_ABUSE_TYPE = {
    "scraping": ("events_per_minute", "pages", "views_per_action"),
    "card_testing": ("purchases", "purchases_per_minute", "purchases_without_cart"),
    "broken_tracking": ("faulty_share", "clock_error_minutes", "minutes"),
}
_FEATURES = [
    feature for features in FEATURES_BY_ABUSE_TYPE.values() for feature in features
]
_BINS_PER_DOUBLING = 8


def unusual_sessions(events: DataFrame, alarm: float = 4.5) -> DataFrame:
    """Score each session for scraping, card testing and broken tracking, without labelled data.

    Each feature scores -log10 of its empirical tail probability (the share of sessions at least as
    extreme), and an abuse type's score is the sum of its feature scores (based on ECOD, Li et al.,
    2022). `score` is the maximum of the three. When it is at or above the `alarm` threshold,
    `suspicion` holds the corresponding abuse type. Features are also returned for explainability.
    """
    sessions = materialize(_build_session_features(events))
    feature_scores = _fit_histogram_scores(sessions)
    abuse_scores = {
        f"{abuse_type}_score": sum(
            feature_scores.get(feature, F.lit(0.0)) for feature in features
        )
        for abuse_type, features in FEATURES_BY_ABUSE_TYPE.items()
    }
    scored = sessions.withColumns(abuse_scores).withColumn(
        "score", F.greatest(*abuse_scores)
    )
    top_abuse_type = F.coalesce(
        *(
            F.when(F.col(f"{name}_score") == F.col("score"), name)
            for name in FEATURES_BY_ABUSE_TYPE
        )
    )
    predicted_type = F.when(F.col("score") >= alarm, top_abuse_type).otherwise("none")
    return scored.select(
        "session_id",
        "score",
        predicted_type.alias("suspicion"),
        *abuse_scores,
        "events",
        *_FEATURES,
    )


def _build_session_features(events: DataFrame) -> DataFrame:
    duration_minutes = micros_between(
        F.min("event_ts"), F.max("event_ts")
    ) / duration_micros(MINUTE)
    num_events = F.count("*")
    num_views = E.count_event_type(E.PAGE_VIEW)
    num_purchases = E.count_event_type(E.PURCHASE)
    is_valid = F.col("latency_ms").between(1, 60_000) & (F.col("page") != "")
    is_complete = (
        F.isnotnull("device") & F.isnotnull("country") & (F.col("user_id") != "")
    )
    clock_skew = F.max(
        F.abs(micros_between("event_ts", "ingested_at"))
    ) / duration_micros(MINUTE)
    purchases_without_cart = F.greatest(
        num_purchases - E.count_event_type(E.ADD_TO_CART), F.lit(0)
    )
    return events.groupBy("session_id").agg(
        num_events.alias("events"),
        (num_events / F.greatest(duration_minutes, F.lit(1.0))).alias(
            "events_per_minute"
        ),
        F.count_distinct("page").alias("pages"),
        (num_views / (num_events - num_views + 1)).alias("views_per_action"),
        num_purchases.alias("purchases"),
        (num_purchases / F.greatest(duration_minutes, F.lit(1.0))).alias(
            "purchases_per_minute"
        ),
        purchases_without_cart.alias("purchases_without_cart"),
        # Add 1 to the denominator so that a single invalid event does not look systematic.
        ((num_events - F.count_if(is_valid & is_complete)) / (num_events + 1)).alias(
            "faulty_share"
        ),
        F.floor(clock_skew).alias("clock_error_minutes"),
        duration_minutes.alias("minutes"),
    )


def _log_bin(feature: str) -> Column:
    """Return the log-scale bin index, which limits a feature to a few hundred bins."""
    return F.floor(F.log2(F.col(feature) + 1) * _BINS_PER_DOUBLING).cast("int")


def _fit_histogram_scores(sessions: DataFrame) -> dict[str, Column]:
    binned = sessions.select(
        *(_log_bin(feature).alias(feature) for feature in _FEATURES)
    )
    bin_counts = (
        binned.unpivot([], _FEATURES, "trait", "bin").groupBy("trait", "bin").count()
    )
    histograms = defaultdict(Counter)
    for feature, bin_index, count in bin_counts.collect():
        histograms[feature][bin_index] = count

    def score_feature(feature: str, histogram: Counter) -> Column:
        tail_counts = accumulate(
            histogram[bin_index] for bin_index in range(max(histogram), -1, -1)
        )
        bin_scores = [
            math.log10(histogram.total() / tail_count) for tail_count in tail_counts
        ][::-1]
        return F.lit(bin_scores)[_log_bin(feature)]

    return {
        feature: score_feature(feature, histogram)
        for feature, histogram in histograms.items()
    }
