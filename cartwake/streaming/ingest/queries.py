"""Queries that run an ingest job over a capture as a single backlog and return its output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import MILLISECOND, floor_time
from cartwake.operators.codec import decode_cleaned, decode_dead_letters
from cartwake.operators.metrics import DEVICES, FUNNEL, WATERMARK_DELAY, PAGES, Metric
from cartwake.schemas import EVENT
from cartwake.sources import capture
from cartwake.sources.warehouse import CLEANED_FEED, DEAD_LETTER_FEED
from cartwake.streaming.ingest import curate
from cartwake.streaming.ingest.snapshots import start_snapshot_upsert
from cartwake.streaming.ingest.totals import compute_minute_control_totals
from cartwake.streaming.runner import create_scratch_run, await_queries

RESTART_AT = capture.PERIOD_END
DELIVERY_CUTS = tuple(RESTART_AT + timedelta(minutes=offset) for offset in (-30, 0, 30))
SMALL_DELIVERY_CUTS = tuple(
    RESTART_AT + timedelta(minutes=offset) for offset in range(-50, 60, 10)
)


def curate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the curation job and return per-minute control totals for all its tables."""
    warehouse, options = create_scratch_run(spark)
    curate.run_curate(spark, capture.feed(folder, capture.CLEANED), warehouse, options)
    return compute_minute_control_totals(spark, warehouse)


def event_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the cleaned feed into an empty event table and return the table."""
    warehouse, options = create_scratch_run(spark)
    source = capture.feed(folder, capture.CLEANED)
    await_queries([curate.start_landing(spark, source, warehouse, options)])
    return warehouse.events().read(spark).select(*EVENT)


def page_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the per-minute page metrics and return their gold table."""
    return _run_gold_metric(spark, folder, PAGES)


def funnel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the per-minute funnel and return its gold table."""
    return _run_gold_metric(spark, folder, FUNNEL)


def device_country_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the per-minute device and country metrics and return their gold table."""
    return _run_gold_metric(spark, folder, DEVICES)


def raw_to_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run cleaning followed by curation and return the gold funnel table."""
    warehouse, options = create_scratch_run(spark)
    curate.run_clean_and_curate(
        spark, capture.feed(folder, capture.RAW), warehouse, options
    )
    return warehouse.gold(FUNNEL.gold).read(spark).select(*FUNNEL.gold.columns)


def device_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the device snapshots into an empty serving table and return the table."""
    warehouse, options = create_scratch_run(spark)
    snapshots = capture.read_snapshot_stream(spark, folder, DEVICES)
    await_queries([start_snapshot_upsert(snapshots, DEVICES, warehouse, options)])
    return DEVICES.snapshots.conform(warehouse.serving(DEVICES.serving).read(spark))


def _run_gold_metric(spark: SparkSession, folder: str, metric: Metric) -> DataFrame:
    warehouse, options = create_scratch_run(spark)
    sinks = {metric: curate.build_metric_sinks(warehouse, metric)}
    await_queries(
        [
            curate.start_metrics(
                spark, capture.feed(folder, capture.CLEANED), sinks, options
            )
        ]
    )
    return warehouse.gold(metric.gold).read(spark).select(*metric.gold.columns)
