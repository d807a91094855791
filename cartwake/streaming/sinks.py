"""Helpers for composing sinks.

A sink writes a named micro-batch. After a failure, the batch is replayed with the same name.
The write methods of all tables and feeds are sinks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import epoch_hour
from cartwake.session import (
    cached,
    overriding,
    run_concurrently,
    get_shuffle_partitions,
)

Sink = Callable[[DataFrame, str], None]

_MIN_ROWS_PER_TASK = 10_000
_MAX_SHUFFLED_ROWS_PER_TASK = 250_000
# Out-of-range sentinel for null timestamps. Grouping by null would cost every task a memory page.
_NO_HOUR = -(2**63)


@dataclass(eq=False)
class HourlyRowCounts:
    """Row counts for the high-volume hours of the current micro-batch."""

    time: Column | str
    busy: dict[int, int] = field(default_factory=dict)

    def count(self, df: DataFrame) -> int:
        """Return the batch's row count and record its high-volume hours, in a single pass.

        Rows with a null `time` count towards the total only.
        """
        # One row per hour, so the result collected to the driver is bounded by the time range.
        counts_df = df.groupBy(
            F.coalesce(epoch_hour(self.time), F.lit(_NO_HOUR))
        ).count()
        # AQE would first materialize the cache and then scan it again to count.
        with overriding(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            counts_by_hour = dict(counts_df.collect())
        null_count = counts_by_hour.pop(_NO_HOUR, 0)
        self.busy = {
            hour: count
            for hour, count in counts_by_hour.items()
            if count >= _MIN_ROWS_PER_TASK
        }
        return null_count + sum(counts_by_hour.values())


def with_transform(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Apply `transform` to each batch before writing it to `sink`."""
    return lambda df, batch_name: sink(transform(df), batch_name)


def sequential_sink(*sinks: Sink) -> Sink:
    """Write to several sinks sequentially."""

    def write(df: DataFrame, batch_name: str) -> None:
        for sink in sinks:
            sink(df, batch_name)

    return write


def parallel_sink(*sinks: Sink) -> Sink:
    """Write to several sinks concurrently, for outputs whose order does not matter."""

    def write(df: DataFrame, batch_name: str) -> None:
        run_concurrently(
            df.sparkSession, [partial(sink, df, batch_name) for sink in sinks]
        )

    return write


def with_hourly_repartition(
    time_column: str, sink: Sink, sizes: HourlyRowCounts
) -> Sink:
    """Shuffle each low-volume hour into a single task, for a sink partitioned by hour.

    Late events and clock skew would otherwise produce a small file per task and hour. High-volume
    hours are not shuffled, so `sizes` must count each batch first. The batch is scanned twice, so
    it should be cached.
    """

    def write(df: DataFrame, batch_name: str) -> None:
        hour = epoch_hour(time_column)
        high_volume_hours = sizes.busy
        num_tasks = max(sum(high_volume_hours.values()) // _MIN_ROWS_PER_TASK, 1)
        is_high_volume = hour.isNotNull() & hour.isin(sorted(high_volume_hours))
        low_volume_df = df.filter(~is_high_volume).repartition(
            get_shuffle_partitions(df.sparkSession), hour
        )
        sink(
            df.filter(is_high_volume).coalesce(num_tasks).union(low_volume_df),
            batch_name,
        )

    return write


def fan_out(*sinks: Sink, sizes: HourlyRowCounts | None = None) -> Sink:
    """Compute each batch once and, unless it is empty, write it to the sinks in order.

    Small batches are coalesced to avoid writing a small file per state partition. Large batches
    get more shuffle partitions, because the number of state partitions is fixed.
    `sizes` counts the batch as it is materialized, for sinks that use `with_hourly_repartition`.
    """

    def write(df: DataFrame, batch_name: str) -> None:
        with cached(df) as cached_df:
            # Unlike isEmpty(), counting evaluates every partition, which is needed to commit state.
            row_count = sizes.count(cached_df) if sizes else cached_df.count()
            if row_count == 0:
                return
            spark = df.sparkSession
            num_tasks = math.ceil(row_count / _MIN_ROWS_PER_TASK)
            shuffle_partitions = max(
                get_shuffle_partitions(spark),
                math.ceil(row_count / _MAX_SHUFFLED_ROWS_PER_TASK),
            )
            # Stateful queries disable AQE, but sinks run ordinary batch queries that can use it.
            aqe_settings = {"spark.sql.adaptive.enabled": "true"}
            with overriding(
                spark,
                {
                    **aqe_settings,
                    "spark.sql.shuffle.partitions": str(shuffle_partitions),
                },
            ):
                sequential_sink(*sinks)(cached_df.coalesce(num_tasks), batch_name)

    return write
