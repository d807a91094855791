"""Storage locations for the jobs' output tables and feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartwake.schemas import EVENTS, SILVER, TableSpec
from cartwake.scratch import new_scratch_dir
from cartwake.sources.database import Database, DatabaseTable
from cartwake.sources.feeds import Feed, FileFeed
from cartwake.sources.periods import ALL_TIME, Period
from cartwake.sources.tables import DatePartitionedTable, KeyedTable, LogTable

CLEANED_FEED = "cleaned"
DEAD_LETTER_FEED = "dead_letters"
FUNNEL_FEED = "funnel"
QUARANTINE_FEED = "quarantine"
FEEDS = (CLEANED_FEED, DEAD_LETTER_FEED, FUNNEL_FEED, QUARANTINE_FEED)


@dataclass(frozen=True)
class Warehouse:
    """The tables and feeds of one deployment.

    Everything is stored under `root` by default. If `database` is set, it stores the serving
    tables. `feeds` overrides individual feeds by name, for example to use Kafka.
    """

    root: str
    format: str = "parquet"
    database: Database | None = None
    feeds: Mapping[str, Feed] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse for a single run in the cluster's shared scratch directory."""
        return cls(new_scratch_dir(spark, "warehouse"))

    def feed(self, name: str) -> Feed:
        """Return the output feed with the given name."""
        return self.feeds.get(name) or FileFeed(f"{self.root}/feeds/{name}")

    def silver(self) -> LogTable:
        """Return the silver table, which holds every valid message with its original payload."""
        return self.log("silver", SILVER)

    def events(self) -> LogTable | DatabaseTable:
        """Return the event table, which has one row per event id."""
        if self.database:
            return DatabaseTable(self.database, EVENTS)
        return self.log("serving", EVENTS)

    def archive(self) -> LogTable:
        """Return the archive of events older than the event table's retention period."""
        return self.log("archive", EVENTS)

    def all_events(self, spark: SparkSession, period: Period = ALL_TIME) -> DataFrame:
        """Read live and archived events in `period`, without duplicates even during archival."""
        live = EVENTS.conform(self.events().read(spark, period))
        archived = EVENTS.conform(self.archive().read(spark, period))
        return live.unionByName(
            archived.join(live, ["event_id", "event_ts"], "left_anti")
        )

    def serving(self, spec: TableSpec) -> KeyedTable | DatabaseTable:
        """Return a keyed serving table for dashboards."""
        return (
            DatabaseTable(self.database, spec)
            if self.database
            else self.keyed("serving", spec)
        )

    def gold(self, spec: TableSpec) -> KeyedTable:
        """Return a keyed gold table in the lake, maintained by a stream."""
        return self.keyed("gold", spec)

    def corrections(self, spec: TableSpec) -> KeyedTable:
        """Return the table of backfilled gold increments, which the stream's state lacks."""
        return self.keyed("corrections", spec)

    def dated(self, layer: str, spec: TableSpec) -> DatePartitionedTable:
        """Return a table in `layer` that batch jobs overwrite by date partition."""
        return DatePartitionedTable(
            f"{self.root}/{layer}/{spec.name}", spec, self.format
        )

    def log(self, layer: str, spec: TableSpec) -> LogTable:
        """Return an append-only table in `layer`."""
        return LogTable(f"{self.root}/{layer}/{spec.name}", spec, self.format)

    def keyed(self, layer: str, spec: TableSpec) -> KeyedTable:
        """Return a keyed table in `layer`."""
        return KeyedTable(f"{self.root}/{layer}/{spec.name}", spec, self.format)
