"""Shared CLI arguments and helpers that build configuration objects from them."""

import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta

from cartwake.functions.clock import DAY, HOUR, MINUTE, SECOND, as_utc
from cartwake.sources.database import Database
from cartwake.sources.feeds import Feed, feed_at
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import FEEDS, Warehouse
from cartwake.streaming.runner import RunOptions

# Credentials come from the environment because other users on the host can see CLI arguments.
USER_ENV_VAR = "CARTWAKE_DATABASE_USER"
PASSWORD_ENV_VAR = "CARTWAKE_DATABASE_PASSWORD"

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and arguments. The name and help text come from the handler."""

    run: Callable[[Namespace], None]
    settings: Sequence[Callable[[ArgumentParser], None]] = ()

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name in kebab case."""
        return self.run.__name__.replace("_", "-")

    @property
    def purpose(self) -> str | None:
        """The help text, taken from the handler's docstring."""
        return self.run.__doc__


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `2m`, `6h` or `1d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(
            f"expected a span such as 30s, 2m, 6h or 1d, not {text!r}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def make_job_selector(names: Iterable[str]) -> Callable[[ArgumentParser], None]:
    """Return a function that adds the positional argument for selecting a job."""
    return lambda parser: parser.add_argument("name", choices=names)


def add_source(parser: ArgumentParser) -> None:
    """Add the source feed argument."""
    parser.add_argument(
        "--source",
        required=True,
        type=feed_at,
        help="kafka://host:port/topic, or a Parquet path",
    )


def add_warehouse(parser: ArgumentParser) -> None:
    """Add the arguments that configure table and feed storage."""
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables and feeds"
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "delta")
    )
    parser.add_argument(
        "--database",
        metavar="JDBC_URL",
        help=f"keep the serving tables here; see also {USER_ENV_VAR} and {PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--schema", default=Database.schema, help="of the database (%(default)s)"
    )
    parser.add_argument(
        "--connections",
        default=Database.connections,
        type=int,
        help="per table (%(default)s)",
    )
    parser.add_argument(
        "--feed",
        action="append",
        default=[],
        type=_named_feed,
        metavar="NAME=ADDRESS",
        help=f"keep a feed outside the warehouse: {', '.join(FEEDS)}",
    )


def warehouse_from_args(arguments: Namespace) -> Warehouse:
    """Build a `Warehouse` from the arguments added by `add_warehouse`."""
    credentials = os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR)
    options = {"schema": arguments.schema, "connections": arguments.connections}
    database = (
        Database(arguments.database, *credentials, **options)
        if arguments.database
        else None
    )
    return Warehouse(
        arguments.warehouse, arguments.format, database, dict(arguments.feed)
    )


def add_dates(parser: ArgumentParser) -> None:
    """Add the event date range arguments."""
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="UTC; by default the oldest"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="UTC; by default the newest"
    )


def period_from_args(arguments: Namespace) -> Period:
    """Build a `Period` from the arguments added by `add_dates`."""
    return Period.of_dates(arguments.first_day, arguments.last_day)


def add_run_options(parser: ArgumentParser) -> None:
    """Add the arguments that configure a streaming job."""
    parser.add_argument(
        "--progress", required=True, help="shared folder to resume from"
    )
    parser.add_argument(
        "--start", type=_start, help="earliest (default), latest or a broker time"
    )
    parser.add_argument(
        "--interval",
        type=duration,
        help="keep running at this pace; else end with the backlog",
    )
    parser.add_argument(
        "--lateness", type=duration, help="how long minutes stay open (2m)"
    )
    parser.add_argument(
        "--max-lead",
        type=duration,
        help="leave events dated further ahead out of the metrics",
    )
    parser.add_argument(
        "--state-partitions", type=int, help="tasks that hold streaming state"
    )


def run_options_from_args(arguments: Namespace) -> RunOptions:
    """Build `RunOptions` from the arguments added by `add_run_options`."""
    options = {
        field.name: getattr(arguments, field.name) for field in fields(RunOptions)
    }
    return RunOptions(
        **{name: value for name, value in options.items() if value is not None}
    )


def _start(text: str) -> str | datetime:
    return text if text in ("earliest", "latest") else moment(text)


def _named_feed(text: str) -> tuple[str, Feed]:
    name, _, address = text.partition("=")
    if name not in FEEDS or not address:
        raise ArgumentTypeError(
            f"expected NAME=ADDRESS with a name among: {', '.join(FEEDS)}"
        )
    return name, feed_at(address)
