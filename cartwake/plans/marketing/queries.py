"""Marketing report queries over a capture."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.marketing import acquisition, attribution
from cartwake.sources import capture


def source_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions, converting sessions and revenue per day and traffic source."""
    return acquisition.source_results(capture.events(spark, folder))


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views by referrer type and external host."""
    return acquisition.referrers(capture.events(spark, folder))


def source_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the combined reach and audience overlap of each pair of sources."""
    return acquisition.source_overlap(capture.events(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per source under first-touch, last-touch and linear attribution."""
    return attribution.attributed_revenue(capture.events(spark, folder))


def source_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of conversions that depend on each source."""
    return attribution.removal_effects(capture.events(spark, folder))
