"""Readers for a capture: a directory of Parquet copies of a shop's feeds and serving tables.

Each table is a file or directory named `<table>.parquet`. The `queries` module of every job
package runs its jobs against a capture.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import timestamp_literal
from cartwake.operators.metrics import DEVICES, FUNNEL, PAGES, Metric
from cartwake.schemas import EVENTS, LONG, to_struct_type
from cartwake.sources import files
from cartwake.sources.feeds import FileFeed

# Default reporting period for the built-in queries.
PERIOD_START = datetime(2025, 9, 1, tzinfo=UTC)
PERIOD_END = datetime(2025, 9, 15, tzinfo=UTC)

RAW = "raw_messages"
CLEANED = "cleaned_messages"
DEAD_LETTERS = "dead_letters"
# A second cleaned feed with clock skew: some producers' clocks run ahead.
FAST_CLOCKS = "fast_clock_messages"
STORED_EVENTS = "stored_events"
_SNAPSHOT_TABLES = {
    PAGES: "page_snapshots",
    FUNNEL: "funnel_snapshots",
    DEVICES: "device_snapshots",
}


def feed(capture_dir: str, name: str) -> FileFeed:
    """Return a captured feed: `RAW`, `CLEANED`, `DEAD_LETTERS` or `FAST_CLOCKS`."""
    return FileFeed(_table_path(capture_dir, name))


def messages(spark: SparkSession, capture_dir: str, name: str) -> DataFrame:
    """Read all messages from a captured feed as a batch DataFrame."""
    return feed(capture_dir, name).read(spark)


def events(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read the captured event table."""
    return spark.read.schema(to_struct_type(EVENTS.columns)).parquet(
        _table_path(capture_dir, STORED_EVENTS)
    )


def split_events_by_ingest_time(
    spark: SparkSession, capture_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the captured events into those ingested before `cutoff` and those at or after it."""
    events_df = events(spark, capture_dir)
    is_before_cutoff = F.col("ingested_at") < timestamp_literal(cutoff)
    return events_df.filter(is_before_cutoff), events_df.filter(~is_before_cutoff)


def snapshots(spark: SparkSession, capture_dir: str, metric: Metric) -> DataFrame:
    """Read a metric's captured log of cumulative snapshots."""
    reader = spark.read.schema(to_struct_type(metric.snapshots.columns))
    return reader.parquet(_table_path(capture_dir, _SNAPSHOT_TABLES[metric]))


def read_multi_writer_funnel(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read the funnel log for the captured events, with partial aggregates per `writer_id`."""
    columns = {"writer_id": LONG, **FUNNEL.snapshots.columns}
    return spark.read.schema(to_struct_type(columns)).parquet(
        _table_path(capture_dir, "stored_funnel")
    )


def read_snapshot_stream(
    spark: SparkSession, capture_dir: str, metric: Metric
) -> DataFrame:
    """Read a metric's captured snapshot log as a stream."""
    reader = spark.readStream.schema(to_struct_type(metric.snapshots.columns))
    return reader.parquet(
        files.to_literal_glob(_table_path(capture_dir, _SNAPSHOT_TABLES[metric]))
    )


def _table_path(capture_dir: str, table: str) -> str:
    return f"{capture_dir}/{table}.parquet"
