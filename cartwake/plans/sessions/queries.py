"""Session report entry points that read from a capture folder."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.sessions import bots, funnels, pace, summaries
from cartwake.sources import capture
from cartwake.sources.warehouse import Warehouse


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the session table and return it."""
    table = summaries.store_sessions(
        capture.events(spark, folder), Warehouse.scratch(spark)
    )
    return table.read(spark).select(*table.spec.columns)


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's visits, using a 30-minute inactivity timeout."""
    return summaries.visits(capture.events(spark, folder))


def session_sample(spark: SparkSession, folder: str, rate: float = 0.1) -> DataFrame:
    """Return all events for a deterministic sample of sessions."""
    sample = summaries.sample_sessions(capture.events(spark, folder), rate)
    return sample.select(
        "event_id", "session_id", "user_id", "event_type", "event_ts", "page", "amount"
    )


def ordered_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions that view, add to cart and purchase in that order, by day and device."""
    return funnels.ordered_funnel(capture.events(spark, folder))


def product_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return add-to-cart and cart abandonment rates per product page."""
    return funnels.product_conversion(capture.events(spark, folder))


def bot_sessions(
    spark: SparkSession, folder: str, threshold: int = bots.BURST_THRESHOLD
) -> DataFrame:
    """Return sessions with at least `threshold` events in any one-minute window."""
    return bots.bursting_sessions(capture.events(spark, folder), threshold)


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentiles of the time to a session's first purchase, by device and source."""
    return pace.purchase_delays(capture.events(spark, folder))


def load_time_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session conversion rate by the load time of the first measured page view."""
    return pace.conversion_by_speed(capture.events(spark, folder))
