"""Entry points for running audience reports on a captured dataset."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.functions.clock import MINUTE
from cartwake.plans.audience import activity, buyers, history, identity, rollups
from cartwake.sources import capture
from cartwake.sources.warehouse import Warehouse

SECOND_HISTORY_LOAD = capture.PERIOD_END - 10 * MINUTE


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention and revenue by days since first visit."""
    return activity.retention(capture.events(spark, folder))


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, new and rolling seven-day active user counts."""
    return activity.active_users(capture.events(spark, folder))


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return buyers.value_scores(capture.events(spark, folder))


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each user id to its visitor group."""
    return identity.visitor_groups(capture.events(spark, folder))


def audience_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly audience sketches and roll them up to daily, weekly and all-time estimates."""
    table = rollups.write_hourly_audience(
        capture.events(spark, folder), Warehouse.scratch(spark)
    )
    return rollups.audience_by_period(table.read(spark))


def user_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 device and country history in two loads and return the table."""
    warehouse = Warehouse.scratch(spark)
    first_load, second_load = capture.split_events_by_ingest_time(
        spark, folder, SECOND_HISTORY_LOAD
    )
    history.update_history(first_load, first_load, warehouse, "first")
    table = history.update_history(
        capture.events(spark, folder), second_load, warehouse, "second"
    )
    return table.read(spark).select(*history.USER_HISTORY.columns)
