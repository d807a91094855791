"""Helpers to start checkpointed streaming queries and await their termination."""

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.clock import epoch_micros, duration_micros, add_duration
from cartwake.operators.metrics import WATERMARK_DELAY, with_watermark
from cartwake.scratch import require_shared_dir
from cartwake.session import (
    ROCKSDB_PROVIDER,
    STATE_STORE_SETTING,
    overriding,
    runs_on_one_machine,
    get_shuffle_partitions,
)
from cartwake.sources import files
from cartwake.sources.batches import make_batch_name
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.sinks import Sink

_QUERY_SETTINGS = {
    # By default Spark filters late events with the previous batch's watermark, to support chained
    # stateful operators. No query here chains them, so the current watermark can be used.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # In update mode a batch without input has no output either.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # A batch spans few hourly partitions. One open writer for each avoids sorting the rows by hour.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
# On a local file system, renames are atomic and Hadoop already writes checksums. The default
# checkpoint file manager would spawn a dozen processes for every file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# The default state store reloads all state onto the heap at every start, alongside the copies
# left by earlier runs.
_LONG_LIVED_STATE_DEFAULTS = {
    STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    # Counting the stored keys for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    Attributes:
        progress: Shared checkpoint directory for offsets and state, used to resume after a stop.
        start: Starting position of the first run: the earliest message, new messages only, or a
            broker timestamp. Keep it the same for later runs.
        interval: Trigger interval between micro-batches. If None, the job processes the
            available backlog and stops.
        lateness: Watermark delay: how far behind the latest event a window may end and still be
            updated.
        max_lead: How far an event's timestamp may be ahead of its broker timestamp and still
            count in windows, live sessions and carts. Without a limit, one clock set years ahead
            closes all of them until that time. Future-dated events are written to the event table
            regardless. Each batch reports the number excluded as the observed metric `dated_ahead`.
        state_partitions: Number of state and shuffle partitions, fixed at the first run.
            Defaults to the session's shuffle partition count.
    """

    progress: str
    start: Literal["earliest", "latest"] | datetime = "earliest"
    interval: timedelta | None = None
    lateness: timedelta = WATERMARK_DELAY
    max_lead: timedelta | None = None
    state_partitions: int | None = None

    def plausible(self, events: DataFrame) -> DataFrame:
        """Drop events future-dated beyond `max_lead`, for jobs driven by the maximum event time."""
        if self.max_lead is None:
            return events
        exceeds_max_lead = F.col("event_ts") > add_duration("broker_ts", self.max_lead)
        return events.observe(
            "lead", F.count_if(exceeds_max_lead).alias("dated_ahead")
        ).filter(~exceeds_max_lead)

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Apply the `max_lead` filter and the watermark before a windowed aggregation."""
        return with_watermark(self.plausible(events), self.lateness)


def create_scratch_run(spark: SparkSession) -> tuple[Warehouse, RunOptions]:
    """Return an empty warehouse and options with a new checkpoint directory, for a one-off run."""
    warehouse = Warehouse.scratch(spark)
    return warehouse, RunOptions(f"{warehouse.root}/progress")


def read_messages(spark: SparkSession, source: Feed, options: RunOptions) -> DataFrame:
    """Subscribe to a feed.

    "latest" is pinned to the time of the first run, so all queries that share a checkpoint
    directory start from the same message.
    """
    if options.start == "earliest":
        return source.stream(spark)
    if options.start == "latest":
        return source.stream(
            spark, files.touch(spark, f"{options.progress}/first_start")
        )
    return source.stream(spark, epoch_micros(options.start))


def start_query(
    name: str,
    stream: DataFrame,
    sink: Sink,
    options: RunOptions,
    lasting_state: bool = False,
) -> StreamingQuery:
    """Write a stream to `sink` in update mode, resuming from the checkpoint for `name`.

    If the sink fails, so does the query, and the batch is replayed on restart. A streaming
    aggregation needs a sink that consumes every batch in full, as `fan_out` does. Set
    `lasting_state` for state that never expires, to use RocksDB unless the session configures a
    state store provider.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{options.progress}/{name}"
    require_shared_dir(spark, options.progress)
    writer = (
        stream.writeStream.queryName(
            f"{name}_{zlib.crc32(checkpoint_dir.encode()):08x}"
        )
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .foreachBatch(partial(_write_batch, sink))
    )
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{duration_micros(options.interval)} microseconds"
        )
    num_partitions = options.state_partitions or _default_state_partitions(spark)
    settings = {**_QUERY_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    if runs_on_one_machine(spark) and files.is_local(spark, checkpoint_dir):
        settings |= _LOCAL_CHECKPOINT_SETTINGS
    if lasting_state:
        settings |= {
            key: spark.conf.get(key, default)
            for key, default in _LONG_LIVED_STATE_DEFAULTS.items()
        }
    with overriding(spark, settings):
        return writer.start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    `queries` may start them lazily; those already running are stopped if one fails to start.
    """
    started = []
    try:
        started.extend(queries)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            query.stop()


def _write_batch(sink: Sink, rows: DataFrame, number: int) -> None:
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    sink(rows, make_batch_name(query_id, number))


def _default_state_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the core count on a single machine.

    The cap is needed because state partitions are never coalesced.
    """
    if runs_on_one_machine(spark):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)
