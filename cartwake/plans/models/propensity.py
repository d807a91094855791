"""Predict purchase propensity from a session's prefix (its first few events)."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import timestamp_literal
from cartwake.functions.pages import page_kind
from cartwake.operators.selection import top_n_per_group
from cartwake.schemas import EVENT_ORDER
from cartwake.scratch import materialize

SESSION_PREFIX_LENGTH = 3

_FEATURES = (
    "types",
    "carted",
    "last_type",
    "first_kind",
    "last_kind",
    "device",
    "utm_source",
    "speed",
)
_NUM_HASH_FEATURES = 4_096


def purchase_chances(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before `cutoff` and score the sessions that start at or after it.

    `score` is the probability of a purchase after the prefix, from a logistic regression on prefix
    features only; `purchased` is the actual outcome. Sessions shorter than the prefix are excluded.
    """
    cutoff_ts = timestamp_literal(cutoff)
    is_before_cutoff = F.col("event_ts") < cutoff_ts
    purchases = (
        events.filter(E.is_event_type(E.PURCHASE))
        .groupBy("session_id")
        .agg(
            F.max(E.position()).alias("last"),
            F.max(F.when(is_before_cutoff, E.position())).alias("known"),
        )
    )

    def is_after_prefix(purchase_column: str) -> Column:
        return F.coalesce(F.col(purchase_column) > F.col("opened"), F.lit(False))

    label = F.when(
        F.col("opened.event_ts") < cutoff_ts, is_after_prefix("known").cast("double")
    )
    purchased = F.when(F.col("started_at") >= cutoff_ts, is_after_prefix("last"))
    sessions = materialize(
        _build_prefix_features(events)
        .join(purchases, "session_id", "left")
        .select(
            "session_id", *_FEATURES, label.alias("label"), purchased.alias("purchased")
        )
    )
    # Aggregate sessions with identical features and label into one weighted training example.
    training_data = materialize(
        sessions.dropna(subset=["label"]).groupBy(*_FEATURES, "label").count()
    )
    scored = _fit_and_score(sessions.dropna(subset=["purchased"]), training_data)
    return scored.select("session_id", "purchased", "score")


def _build_prefix_features(events: DataFrame) -> DataFrame:
    prefix_events = top_n_per_group(
        events, ["session_id"], EVENT_ORDER, SESSION_PREFIX_LENGTH
    )

    def get_value_at(position: int, value: Column) -> Column:
        return F.max(F.when(F.col("place") == position, value))

    event_types = [
        get_value_at(position, F.col("event_type"))
        for position in range(1, SESSION_PREFIX_LENGTH + 1)
    ]
    return (
        prefix_events.groupBy("session_id")
        .agg(
            F.min("event_ts").alias("started_at"),
            get_value_at(SESSION_PREFIX_LENGTH, E.position()).alias("opened"),
            F.concat_ws(",", *event_types).alias("types"),
            F.bool_or(E.is_event_type(E.ADD_TO_CART)).alias("carted"),
            event_types[-1].alias("last_type"),
            get_value_at(1, page_kind("page")).alias("first_kind"),
            get_value_at(SESSION_PREFIX_LENGTH, page_kind("page")).alias("last_kind"),
            get_value_at(1, E.labelled("device")).alias("device"),
            get_value_at(1, E.labelled("utm_source")).alias("utm_source"),
            F.floor(F.log2(F.avg("latency_ms"))).cast("string").alias("speed"),
        )
        .filter(F.isnotnull("opened"))
    )


def _fit_and_score(sessions: DataFrame, training_data: DataFrame) -> DataFrame:
    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        smoothed_rate = (label_counts.get(1.0, 0) + 1) / (
            sum(label_counts.values()) + 2
        )
        return sessions.withColumn("score", F.lit(smoothed_rate))
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    # Without standardization, regularization shrinks the coefficients of rare features the most.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=max(5 / sum(label_counts.values()), 1e-4),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(training_data)).transform(
        hasher.transform(sessions)
    )
    # Round the score because its least significant digits depend on task completion order.
    return predictions.withColumn(
        "score", F.round(vector_to_array(F.col("probability"))[1], 6)
    )
