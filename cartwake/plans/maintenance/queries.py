"""Maintenance jobs that each read a capture and write to an empty warehouse."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions.clock import MILLISECOND, floor_time, utc_date
from cartwake.functions.events import sum_money
from cartwake.operators.codec import decode_funnel, encode_funnel
from cartwake.operators.metrics import FUNNEL, METRICS, PAGES, get_latest_snapshots
from cartwake.operators.selection import DATE_PARTITION
from cartwake.plans.maintenance import erasure, merges
from cartwake.plans.maintenance.replay import replay_dead_letters
from cartwake.plans.maintenance.retention import archive_expired
from cartwake.scratch import materialize
from cartwake.sources import capture
from cartwake.sources.database import Database, DatabaseTable
from cartwake.sources.periods import ALL_TIME
from cartwake.sources.tables import BATCH
from cartwake.sources.warehouse import FUNNEL_FEED, Warehouse

SECOND_DATABASE_LOAD = datetime(2025, 9, 8, tzinfo=UTC)
FIRST_EXPIRY = datetime(2025, 9, 12, tzinfo=UTC)
SECOND_EXPIRY = datetime(2025, 9, 15, 6, tzinfo=UTC)

_CAPTURED_BATCH = "captured"
_CATCHUP_BATCH = "missed"


def event_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned messages into a copy of the event table and flag the new rows."""
    table = Warehouse.scratch(spark).events()
    table.append(capture.events(spark, folder), _CAPTURED_BATCH, regroup=True)
    merges.merge_events(
        capture.messages(spark, folder, capture.CLEANED), table, _CATCHUP_BATCH
    )
    is_new = F.col(BATCH) == _CATCHUP_BATCH
    return table.read(spark).select(*schemas.EVENT, is_new.alias("is_new"))


def funnel_catchup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned messages into a copy of the funnel and report each window's action."""
    warehouse = Warehouse.scratch(spark)
    serving_table = warehouse.serving(FUNNEL.serving)
    for table in (serving_table, warehouse.gold(FUNNEL.gold)):
        table.upsert(
            get_latest_snapshots(capture.snapshots(spark, folder, FUNNEL), FUNNEL),
            _CAPTURED_BATCH,
        )
    merges.catch_up_funnel(
        capture.messages(spark, folder, capture.CLEANED), warehouse, _CATCHUP_BATCH
    )
    merged = merges.with_merge_action(
        serving_table.read(spark), serving_table, _CATCHUP_BATCH
    )
    return merged.select("window_start", *FUNNEL.measures, "action")


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead letters and return the recovered events with their repair flags."""
    dead_letters = capture.messages(spark, folder, capture.DEAD_LETTERS)
    events = capture.events(spark, folder)
    recovered = replay_dead_letters(
        dead_letters, events, Warehouse.scratch(spark), _CAPTURED_BATCH
    )
    return recovered.select(*schemas.EVENT, "time_repaired", "user_repaired")


def funnel_message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored funnel snapshot as one batch and read the messages back."""
    feed = Warehouse.scratch(spark).feed(FUNNEL_FEED)
    feed.publish(
        encode_funnel(capture.snapshots(spark, folder, FUNNEL)), _CAPTURED_BATCH
    )
    published = decode_funnel(feed.read(spark))
    published = published.withColumn(
        "revenue", F.col("revenue").cast(schemas.WINDOW_MONEY)
    )
    window_bounds = {name: floor_time(name, MILLISECOND) for name in schemas.WINDOW}
    return published.withColumns(window_bounds).select(
        "msg_key", *FUNNEL.serving.columns
    )


def user_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy events and messages, excluding opted-out users, and return the erasure report."""
    feeds = (capture.RAW, capture.CLEANED, capture.DEAD_LETTERS)
    tables = {name: capture.messages(spark, folder, name) for name in feeds}
    tables[capture.STORED_EVENTS] = capture.events(spark, folder)
    users = erasure.find_opted_out_users(tables[capture.RAW])
    copies = erasure.erase_users(tables, users, Warehouse.scratch(spark))
    return erasure.build_erasure_report(tables, copies)


def event_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive expired events after each of two loads, then rerun; return both stores' totals."""
    warehouse, totals = Warehouse.scratch(spark), []
    stores = {"live": warehouse.events(), "archive": warehouse.archive()}
    loads = [*capture.split_events_by_ingest_time(spark, folder, FIRST_EXPIRY)]
    for run, now in enumerate((FIRST_EXPIRY, SECOND_EXPIRY, SECOND_EXPIRY), 1):
        if loads:
            stores["live"].append(loads.pop(0), f"load-{run}", regroup=True)
        archive_expired(spark, now=now, **stores)
        for name, table in stores.items():
            by_day = table.read(spark).groupBy(utc_date("event_ts"))
            daily_totals = by_day.agg(F.count("*"), sum_money("amount"))
            totals.append(daily_totals.select(F.lit(run), F.lit(name), "*"))
    return reduce(DataFrame.union, totals).toDF(
        "run", "store", "day", "events", "amount_sum"
    )
