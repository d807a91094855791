"""Reporting and ad hoc query commands."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cartwake.catalog import (
    ANALYSES,
    CHANGE_REPORTS,
    FEED_AUDITS,
    MONITORS,
    PREDICTIONS,
    QUERIES,
)
from cartwake.cli import settings
from cartwake.cli.settings import Command, make_job_selector
from cartwake.plans.dashboard.refresh import (
    DEFAULT_RANGE,
    ServingTables,
    refresh_dashboard,
)
from cartwake.session import build_session
from cartwake.sources.periods import Period


def dashboard(arguments: Namespace) -> None:
    """Compute all dashboard panels from a warehouse."""
    now = arguments.now or datetime.now(UTC)
    warehouse = settings.warehouse_from_args(arguments)
    tables = ServingTables.of(
        build_session(), warehouse, Period(now - arguments.range, now)
    )
    _write_or_show(refresh_dashboard(tables, now, arguments.range), arguments)


def sql(arguments: Namespace) -> None:
    """Run Spark SQL over a warehouse's serving tables."""
    spark = build_session()
    warehouse = settings.warehouse_from_args(arguments)
    ServingTables.of(
        spark, warehouse, settings.period_from_args(arguments)
    ).register_views()
    _write_or_show(spark.sql(arguments.statement), arguments)


def analyse(arguments: Namespace) -> None:
    """Run an analysis over a warehouse's event table."""
    events = _events(arguments, settings.period_from_args(arguments))
    _write_or_show(ANALYSES[arguments.name](events), arguments)


def changes(arguments: Namespace) -> None:
    """Detect traffic spikes and drops, or find the segments that drove a change in conversion."""
    bounds = arguments.since, arguments.until
    events = _events(arguments, Period(*bounds))
    _write_or_show(CHANGE_REPORTS[arguments.name](events, *bounds), arguments)


def predict(arguments: Namespace) -> None:
    """Predict purchases, products of interest or hourly traffic from a warehouse's events."""
    events = _events(arguments, settings.period_from_args(arguments))
    _write_or_show(PREDICTIONS[arguments.name](events, arguments.cutoff), arguments)


def audit(arguments: Namespace) -> None:
    """Audit a raw feed's payloads, or a cleaned feed's duplicates, lateness and clock skew."""
    _write_or_show(
        FEED_AUDITS[arguments.name](arguments.source.read(build_session())), arguments
    )


def read_monitor(arguments: Namespace) -> None:
    """Read the current rows of a monitor's output table."""
    table = settings.warehouse_from_args(arguments).gold(MONITORS[arguments.name].TABLE)
    _write_or_show(
        table.read(build_session(), settings.period_from_args(arguments)), arguments
    )


def query(arguments: Namespace) -> None:
    """Run a predefined query over a capture."""
    _write_or_show(
        QUERIES[arguments.name](build_session(), arguments.capture), arguments
    )


def list_queries(arguments: Namespace) -> None:
    """List the predefined queries."""
    width = max(map(len, QUERIES))
    for name, function in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(function).splitlines()[0]}")


def _events(arguments: Namespace, period: Period) -> DataFrame:
    return (
        settings.warehouse_from_args(arguments).events().read(build_session(), period)
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=60)


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", default=50, type=int, help="rows to print if there is no output"
    )


def _add_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--now", type=settings.moment, help="end of the range; by default now"
    )
    parser.add_argument(
        "--range", default=DEFAULT_RANGE, type=settings.duration, help="(15m)"
    )


def _add_statement_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "statement", help="for example: SELECT * FROM events_per_minute"
    )


def _add_time_bounds_args(parser: ArgumentParser) -> None:
    parser.add_argument("--since", required=True, type=settings.moment)
    parser.add_argument("--until", required=True, type=settings.moment)


def _add_cutoff_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff", required=True, type=settings.moment, help="learn before this"
    )


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see list-queries"
    )
    parser.add_argument(
        "capture", help="folder with Parquet copies of the feeds and tables"
    )


_TABLE_REPORT_ARGS = (settings.add_warehouse, settings.add_dates, _add_output_args)
COMMANDS = (
    Command(dashboard, (settings.add_warehouse, _add_range_args, _add_output_args)),
    Command(sql, (_add_statement_args, *_TABLE_REPORT_ARGS)),
    Command(analyse, (make_job_selector(ANALYSES), *_TABLE_REPORT_ARGS)),
    Command(
        changes,
        (
            make_job_selector(CHANGE_REPORTS),
            settings.add_warehouse,
            _add_time_bounds_args,
            _add_output_args,
        ),
    ),
    Command(
        predict, (make_job_selector(PREDICTIONS), _add_cutoff_args, *_TABLE_REPORT_ARGS)
    ),
    Command(
        audit, (make_job_selector(FEED_AUDITS), settings.add_source, _add_output_args)
    ),
    Command(read_monitor, (make_job_selector(MONITORS), *_TABLE_REPORT_ARGS)),
    Command(query, (_add_query_args, _add_output_args)),
    Command(list_queries),
)
