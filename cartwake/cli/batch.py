"""Batch commands for warehouse backfills, repairs and maintenance."""

from argparse import ArgumentParser, Namespace
from datetime import UTC, datetime

from cartwake.catalog import MONITORS
from cartwake.cli import settings
from cartwake.cli.settings import Command
from cartwake.operators.metrics import METRICS, PAGES
from cartwake.operators.selection import filter_time_range
from cartwake.plans.audience.history import update_history
from cartwake.plans.audience.rollups import write_hourly_audience
from cartwake.plans.maintenance import backfills, erasure, export, merges
from cartwake.plans.maintenance.compaction import compact_warehouse
from cartwake.plans.maintenance.replay import replay_dead_letters
from cartwake.plans.maintenance.retention import RETENTION, archive_expired
from cartwake.plans.sessions.summaries import store_sessions
from cartwake.session import build_session
from cartwake.sources import capture
from cartwake.sources.database import Database
from cartwake.sources.warehouse import CLEANED_FEED, DEAD_LETTER_FEED, Warehouse


def store_bronze(arguments: Namespace) -> None:
    """Write every raw message, valid or not, to the bronze table as typed columns."""
    messages = arguments.source.read(build_session())
    backfills.store_bronze(messages, settings.warehouse_from_args(arguments))


def backfill_silver(arguments: Namespace) -> None:
    """Backfill silver from archived raw messages, overwriting the selected dates they cover."""
    messages = arguments.source.read(build_session())
    period = settings.period_from_args(arguments)
    backfills.backfill_silver(messages, settings.warehouse_from_args(arguments), period)


def backfill_metrics(arguments: Namespace) -> None:
    """Backfill and publish per-minute metrics from the event table, including late events."""
    warehouse = settings.warehouse_from_args(arguments)
    period = settings.period_from_args(arguments)
    backfills.restate_metrics(build_session(), warehouse, period, arguments.batch)


def compact(arguments: Namespace) -> None:
    """Compact the small files written by streaming jobs. Run roughly hourly."""
    spark = build_session()
    warehouse = settings.warehouse_from_args(arguments)
    period = settings.period_from_args(arguments)
    compact_warehouse(spark, warehouse, period)
    for monitor in MONITORS.values():
        warehouse.gold(monitor.TABLE).compact(spark, period)


def roll_up_pages(arguments: Namespace) -> None:
    """Rebuild hourly page rollups for the selected dates, for use in long-range charts."""
    warehouse = settings.warehouse_from_args(arguments)
    period = settings.period_from_args(arguments)
    minute_metrics = warehouse.serving(PAGES.serving).read(build_session(), period)
    backfills.roll_up_page_hours(minute_metrics, warehouse)


def rebuild_sessions(arguments: Namespace) -> None:
    """Rebuild the session table. Reads all events, since a session can span any date range."""
    warehouse = settings.warehouse_from_args(arguments)
    store_sessions(warehouse.all_events(build_session()), warehouse)


def rebuild_audiences(arguments: Namespace) -> None:
    """Rebuild hourly audience sketches, which can be merged to estimate longer periods."""
    warehouse = settings.warehouse_from_args(arguments)
    period = settings.period_from_args(arguments)
    write_hourly_audience(warehouse.all_events(build_session(), period), warehouse)


def merge_events(arguments: Namespace) -> None:
    """Insert events from a cleaned feed that are missing from the event table."""
    messages = arguments.source.read(build_session())
    merges.merge_events(
        messages, settings.warehouse_from_args(arguments).events(), arguments.batch
    )


def catch_up_funnel(arguments: Namespace) -> None:
    """Merge a cleaned feed of uncounted messages into the serving and gold funnel tables."""
    messages = arguments.source.read(build_session())
    merges.catch_up_funnel(
        messages, settings.warehouse_from_args(arguments), arguments.batch
    )


def replay(arguments: Namespace) -> None:
    """Repair dead letters and publish the recovered events to the cleaned feed."""
    spark = build_session()
    warehouse = settings.warehouse_from_args(arguments)
    dead_letters = arguments.source.read(spark)
    events = warehouse.events().read(spark)
    replay_dead_letters(dead_letters, events, warehouse, arguments.batch)


def load_database(arguments: Namespace) -> None:
    """Copy a warehouse's serving tables from the lake into --database."""
    database = _get_database(arguments)
    spark = build_session()
    lake = _get_warehouse(arguments)
    period = settings.period_from_args(arguments)
    metrics = {
        metric: lake.serving(metric.serving).read(spark, period) for metric in METRICS
    }
    export.load_database(database, lake.events().read(spark, period), metrics)


def set_up_database(arguments: Namespace) -> None:
    """Create the schema, tables, indexes and per-minute view in --database if they are missing."""
    export.set_up_database(build_session(), _get_database(arguments))


def archive_events(arguments: Namespace) -> None:
    """Move events older than --retention from the lake's event table to the archive."""
    lake = _get_warehouse(arguments)
    now = arguments.now or datetime.now(UTC)
    archive_expired(
        build_session(), lake.events(), lake.archive(), now, arguments.retention
    )


def erase_users(arguments: Namespace) -> None:
    """Copy a raw feed and a warehouse's events and feeds to --target, excluding selected users."""
    spark = build_session()
    warehouse = settings.warehouse_from_args(arguments)
    tables = {
        capture.RAW: arguments.source.read(spark),
        capture.CLEANED: warehouse.feed(CLEANED_FEED).read(spark),
        capture.DEAD_LETTERS: warehouse.feed(DEAD_LETTER_FEED).read(spark),
        capture.STORED_EVENTS: warehouse.all_events(spark),
    }
    opted_out_users = erasure.find_opted_out_users(tables[capture.RAW])
    users = spark.read.parquet(arguments.users) if arguments.users else opted_out_users
    copies = erasure.erase_users(
        tables, users, Warehouse(arguments.target, arguments.format)
    )
    erasure.build_erasure_report(tables, copies).groupBy("table_name").sum(
        "erased_rows"
    ).show()


def update_user_history(arguments: Namespace) -> None:
    """Update users' device and country history with events ingested from --since onwards."""
    warehouse = settings.warehouse_from_args(arguments)
    events = warehouse.all_events(build_session())
    new_events = filter_time_range(events, "ingested_at", arguments.since)
    update_history(events, new_events, warehouse, arguments.batch)


def _get_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(arguments.warehouse, arguments.format)


def _get_database(arguments: Namespace) -> Database:
    if (database := settings.warehouse_from_args(arguments).database) is None:
        raise SystemExit("this command needs --database")
    return database


def _add_batch_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch", required=True, help="names the work; each name is done once"
    )


def _add_retention_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retention", default=RETENTION, type=settings.duration, help="(7d)"
    )
    parser.add_argument(
        "--now", type=settings.moment, help="count back from here; by default now"
    )


def _add_erasure_args(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="a new folder for the copies")
    parser.add_argument(
        "--users", help="Parquet with user_id; by default, who refused consent"
    )


def _add_since_args(parser: ArgumentParser) -> None:
    parser.add_argument("--since", type=settings.moment, help="by default, ever")


_FEED_ARGS = (settings.add_source, settings.add_warehouse)
_DATE_RANGE_ARGS = (settings.add_warehouse, settings.add_dates)
COMMANDS = (
    Command(store_bronze, _FEED_ARGS),
    Command(backfill_silver, (*_FEED_ARGS, settings.add_dates)),
    Command(backfill_metrics, (*_DATE_RANGE_ARGS, _add_batch_args)),
    Command(compact, _DATE_RANGE_ARGS),
    Command(roll_up_pages, _DATE_RANGE_ARGS),
    Command(rebuild_sessions, (settings.add_warehouse,)),
    Command(rebuild_audiences, _DATE_RANGE_ARGS),
    Command(merge_events, (*_FEED_ARGS, _add_batch_args)),
    Command(catch_up_funnel, (*_FEED_ARGS, _add_batch_args)),
    Command(replay, (*_FEED_ARGS, _add_batch_args)),
    Command(load_database, _DATE_RANGE_ARGS),
    Command(set_up_database, (settings.add_warehouse,)),
    Command(archive_events, (settings.add_warehouse, _add_retention_args)),
    Command(erase_users, (*_FEED_ARGS, _add_erasure_args)),
    Command(
        update_user_history, (settings.add_warehouse, _add_since_args, _add_batch_args)
    ),
)
