"""Attribute purchases to traffic sources.

A touch is a user's first event in a session, and takes its source from that event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.operators import chains
from cartwake.operators.ordered import (
    running_min,
    previous_non_null,
    scan_groups,
    running_sum,
)
from cartwake.schemas import EVENT_ORDER
from cartwake.scratch import materialize

# A purchase that starts a session is also a touch; its touch row sorts before its purchase row.
_TIMELINE_ORDER = (*EVENT_ORDER, "is_purchase")


def attributed_revenue(events: DataFrame) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution.

    To avoid joining touches to purchases, a forward scan divides each purchase amount by the number
    of prior touches, and a backward scan credits each touch with its share of all later purchases.
    """
    is_touch = ~F.col("is_purchase")
    source = F.col("utm_source")
    forward_scan = scan_groups(
        _build_user_timeline(events),
        ["user_id"],
        _TIMELINE_ORDER,
        touches=running_sum(is_touch.cast("long")),
        first=running_min(F.when(is_touch, E.position(source))),
        last_source=previous_non_null(source),
    )
    with_shares = forward_scan.withColumns(
        {
            "first_source": F.col("first.utm_source"),
            "share": F.try_divide(F.col("amount").cast("double"), "touches"),
        }
    )
    backward_scan = scan_groups(
        materialize(with_shares.drop("first", "touches")),
        ["user_id"],
        _TIMELINE_ORDER,
        backwards=True,
        linear=running_sum(F.col("share")),
    )
    source_by_role = F.when(is_touch, F.create_map(F.lit("touch"), source)).otherwise(
        F.create_map(F.lit("first"), "first_source", F.lit("last"), "last_source")
    )
    attributions = backward_scan.select(
        F.explode(source_by_role).alias("role", "utm_source"), "amount", "linear"
    )

    def get_attributed_amount(role: str, amount_column: str) -> Column:
        return F.when(F.col("role") == role, F.col(amount_column))

    return attributions.groupBy("utm_source").agg(
        F.count_if(F.col("role") == "touch").alias("touches"),
        E.sum_money(get_attributed_amount("first", "amount")).alias(
            "first_touch_revenue"
        ),
        E.sum_money(get_attributed_amount("last", "amount")).alias(
            "last_touch_revenue"
        ),
        E.total(get_attributed_amount("touch", "linear")).alias("linear_revenue"),
    )


def removal_effects(events: DataFrame) -> DataFrame:
    """Compute the share of conversions that would be lost if each source were removed.

    Builds a Markov chain from user journeys (the touches up to each user's first purchase). A
    source's removal effect is the share of the chain's converting paths that pass through it.
    """
    timeline = scan_groups(
        _build_user_timeline(events),
        ["user_id"],
        _TIMELINE_ORDER,
        purchases=running_sum(F.col("is_purchase").cast("long")),
        came_from=previous_non_null(F.col("utm_source")),
    )
    journeys = timeline.filter(F.col("purchases") == 0)
    user_transitions = materialize(
        journeys.groupBy("user_id", "came_from", "utm_source").count()
    )
    transition_counts = user_transitions.groupBy("came_from", "utm_source").agg(
        F.sum("count")
    )
    effects = chains.compute_visit_probabilities(
        transition_counts.toDF("source", "target", "moves")
    )
    journey_counts = user_transitions.groupBy("utm_source").agg(
        F.count_distinct("user_id").alias("journeys")
    )
    return journey_counts.join(
        effects.toDF("utm_source", "removal_effect"), "utm_source"
    )


def _build_user_timeline(events: DataFrame) -> DataFrame:
    """Union each user's touches (with `utm_source`) and purchases (with `amount`)."""
    touches = (
        events.groupBy("user_id", "session_id")
        .agg(F.min(E.position(E.labelled("utm_source"))).alias("first"))
        .select("user_id", "first.*", F.lit(False).alias("is_purchase"))
    )
    purchases = events.filter(E.is_event_type(E.PURCHASE)).select(
        "user_id", *EVENT_ORDER, "amount", F.lit(True).alias("is_purchase")
    )
    return materialize(touches.unionByName(purchases, allowMissingColumns=True))
