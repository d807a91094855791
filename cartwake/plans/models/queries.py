"""Model queries over a capture. Predictive models train only on data before a cutoff."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.models import (
    forecast,
    outliers,
    propensity,
    recommendations,
    segments,
)
from cartwake.sources import capture

CUTOFF = capture.PERIOD_START + timedelta(days=10)


def purchase_propensity(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each holdout session's purchase probability after its third event, and the outcome."""
    return propensity.purchase_chances(capture.events(spark, folder), cutoff)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user to one of five behavioural segments."""
    return segments.behaviour_segments(capture.events(spark, folder))


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the top ten unseen product pages per user, ranked by score."""
    return recommendations.recommend_products(capture.events(spark, folder), cutoff)


def traffic_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual event counts per country for the 72 hours from `cutoff`."""
    return forecast.hourly_forecast(capture.events(spark, folder), cutoff)


def session_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each session for scraping, card testing and broken tracking."""
    return outliers.unusual_sessions(capture.events(spark, folder))
