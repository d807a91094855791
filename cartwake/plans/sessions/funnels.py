"""Conversion funnels that depend on event order within a session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import utc_date
from cartwake.operators.skew import lookup
from cartwake.scratch import materialize


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that view, add to cart and purchase in order, by start date and first device.

    No per-session sort is needed: a session completes the funnel if any add-to-cart event falls
    between its first view and its last purchase.
    """
    session_bounds = events.groupBy("session_id").agg(
        F.min(E.position(E.labelled("device"))).alias("first"),
        F.min(_position_of(E.PAGE_VIEW)).alias("first_view"),
        F.max(_position_of(E.ADD_TO_CART)).alias("last_cart"),
        F.max(_position_of(E.PURCHASE)).alias("last_purchase"),
    )
    sessions = materialize(
        session_bounds.select(
            "session_id",
            utc_date("first.event_ts").alias("day"),
            "first.device",
            "first_view",
            "last_purchase",
            (F.col("last_cart") > F.col("first_view")).alias("carted"),
        )
    )
    cart_adds = events.filter(E.is_event_type(E.ADD_TO_CART)).select(
        "session_id", E.position().alias("cart")
    )
    candidate_sessions = sessions.filter(F.col("carted") & F.isnotnull("last_purchase"))
    completed_counts = (
        lookup(cart_adds, candidate_sessions, ["session_id"])
        .filter(F.col("cart").between(F.col("first_view"), F.col("last_purchase")))
        .groupBy("day", "device")
        .agg(F.count_distinct("session_id").alias("purchased"))
    )
    stage_counts = sessions.groupBy("day", "device").agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count_if("carted").alias("carted"),
    )
    return stage_counts.join(completed_counts, ["day", "device"], "left").fillna(
        {"purchased": 0}
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """For each page with cart adds, count sessions that view it, add it, and buy after adding."""
    page_events = events.filter(F.col("event_type").isin(E.PAGE_VIEW, E.ADD_TO_CART))
    session_pages = materialize(
        page_events.groupBy("session_id", "page").agg(
            F.bool_or(E.is_event_type(E.PAGE_VIEW)).alias("viewed"),
            F.min(_position_of(E.ADD_TO_CART)).alias("first_cart"),
        )
    )
    last_purchases = (
        events.filter(E.is_event_type(E.PURCHASE))
        .groupBy("session_id")
        .agg(F.max(E.position()).alias("last_purchase"))
    )
    cart_counts = (
        lookup(
            session_pages.filter(F.isnotnull("first_cart")),
            last_purchases,
            ["session_id"],
            "left",
        )
        .groupBy("page")
        .agg(
            F.count("*").alias("cart_sessions"),
            F.count_if(F.col("last_purchase") > F.col("first_cart")).alias(
                "buying_sessions"
            ),
        )
    )
    view_counts = session_pages.groupBy("page").agg(
        F.count_if("viewed").alias("view_sessions")
    )
    abandoned_sessions = F.col("cart_sessions") - F.col("buying_sessions")
    return view_counts.join(cart_counts, "page").withColumns(
        {
            "cart_rate": F.try_divide("cart_sessions", "view_sessions"),
            "abandon_rate": abandoned_sessions / F.col("cart_sessions"),
        }
    )


def _position_of(event_type: str) -> Column:
    return F.when(E.is_event_type(event_type), E.position())
