"""Entry points for running audits on a captured dataset."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.metrics import DEVICES
from cartwake.plans.audits import consistency, messages, timeliness
from cartwake.sources import capture


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in raw payloads."""
    return messages.payload_profile(capture.messages(spark, folder, capture.RAW))


def dead_letter_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Count dead letters by day and set of rule violations."""
    return messages.dead_letter_causes(
        capture.messages(spark, folder, capture.DEAD_LETTERS)
    )


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate event ids in the cleaned topic."""
    return messages.repeated_events(capture.messages(spark, folder, capture.CLEANED))


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing offset ranges in the three captured topics."""
    return messages.find_offset_gaps(_read_topics(spark, folder))


def partition_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load and hottest key for each partition of the three captured topics."""
    return messages.compute_partition_skew(_read_topics(spark, folder))


def ingest_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly ingestion delay percentiles."""
    return timeliness.ingest_delays(capture.events(spark, folder))


def lateness_limit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate worst-case data loss in the per-minute metrics for six watermark delays."""
    return timeliness.lateness_losses(capture.messages(spark, folder, capture.CLEANED))


def fast_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions with enough forward clock skew to close one-minute windows early."""
    return timeliness.fast_clocks(capture.messages(spark, folder, capture.FAST_CLOCKS))


def snapshot_overcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much summing cumulative snapshots inflates the device and country report."""
    return consistency.compute_snapshot_overcount(
        capture.snapshots(spark, folder, DEVICES)
    )


def session_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions with conflicting user, device, country or source values."""
    return consistency.session_conflicts(capture.events(spark, folder))


def funnel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find minutes where the stored funnel does not match the event table."""
    funnel_log = capture.read_multi_writer_funnel(spark, folder)
    return consistency.reconcile_funnel(
        capture.events(spark, folder), funnel_log, ["writer_id"]
    )


def audience_estimate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the page metrics' approximate user and session counts with exact counts."""
    return consistency.audience_errors(capture.events(spark, folder))


def _read_topics(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    topics = (capture.RAW, capture.CLEANED, capture.DEAD_LETTERS)
    return {topic: capture.messages(spark, folder, topic) for topic in topics}
