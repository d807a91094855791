"""Commands that run streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from cartwake.catalog import MONITORS
from cartwake.cli import settings
from cartwake.cli.settings import Command
from cartwake.session import build_session
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.ingest.clean import run_clean
from cartwake.streaming.ingest.curate import run_clean_and_curate, run_curate
from cartwake.streaming.runner import RunOptions, await_queries


def clean(arguments: Namespace) -> None:
    """Split a raw feed into the silver table, the cleaned feed and the dead-letter feed."""
    run_clean(*_build_job_context(arguments))


def curate(arguments: Namespace) -> None:
    """Build the event table, per-minute metrics and funnel feed from a cleaned feed."""
    run_curate(*_build_job_context(arguments))


def ingest(arguments: Namespace) -> None:
    """Clean and curate a raw feed in one application."""
    run_clean_and_curate(*_build_job_context(arguments))


def monitor(arguments: Namespace) -> None:
    """Run streaming monitors. `rejects` reads a raw feed; the others read a cleaned feed."""
    job_context = _build_job_context(arguments)
    await_queries(MONITORS[name].start(*job_context) for name in arguments.names)


def _build_job_context(
    arguments: Namespace,
) -> tuple[SparkSession, Feed, Warehouse, RunOptions]:
    warehouse = settings.warehouse_from_args(arguments)
    options = settings.run_options_from_args(arguments)
    return build_session(), arguments.source, warehouse, options


def _add_monitor_args(parser: ArgumentParser) -> None:
    parser.add_argument("names", nargs="+", choices=MONITORS)


_STREAM_ARGS = (settings.add_source, settings.add_warehouse, settings.add_run_options)
COMMANDS = (
    Command(clean, _STREAM_ARGS),
    Command(curate, _STREAM_ARGS),
    Command(ingest, _STREAM_ARGS),
    Command(monitor, (_add_monitor_args, *_STREAM_ARGS)),
)
