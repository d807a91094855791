"""Lake tables partitioned by the UTC date of their time column, and also by hour for live tables.

All writes are idempotent. Reads are filtered to the requested period and include the partition
column `event_date`; reading a table that was never written returns an empty DataFrame.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import epoch_hour, utc_date
from cartwake.operators.selection import DATE_PARTITION, get_time_bounds
from cartwake.operators.skew import prefilter_by_keys
from cartwake.schemas import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    TEXT,
    Columns,
    TableSpec,
    empty_dataframe,
    to_struct_type,
)
from cartwake.session import (
    cached,
    rebind_to_session,
    get_shuffle_partitions,
    clone_session,
)
from cartwake.sources import files
from cartwake.sources.batches import overwrite_partitions
from cartwake.sources.hours import (
    HourlyPartitions,
    PartitionWrite,
    list_date_partitions,
)
from cartwake.sources.periods import ALL_TIME, Period

BATCH, VERSION = "batch", "batch_version"
ROWS_PER_FILE = 1_000_000

_FILES_PER_TASK = 16
# Unless a task can keep all its files open, Spark sorts by partition first, which is far slower.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_FILES_PER_TASK + 1)
}


@dataclass(frozen=True)
class _LakeTable:
    path: str
    spec: TableSpec
    format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(spark, self.path)


class DatePartitionedTable(_LakeTable):
    """A table that batch jobs update by overwriting whole date partitions."""

    def read(self, spark: SparkSession, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows in `period`."""
        schema = to_struct_type({**self.spec.columns, DATE_PARTITION: DATE})
        partition_paths = list(list_date_partitions(spark, self.path, period).values())
        if not partition_paths:
            return empty_dataframe(spark, schema)
        if self.format == "delta":
            # Delta resolves the schema and files from its transaction log.
            df = spark.read.load(self.path, self.format)
        else:
            df = spark.read.load(
                partition_paths, self.format, schema, basePath=self.path
            )
        return period.select(df, self.spec.time_column)

    def replace_dates(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the date partitions present in `df`, leaving all others unchanged.

        `regroup` rebalances the rows into a few evenly sized files per date. It can be disabled
        for input that is already roughly sorted by time, such as an archive.
        """
        dated_df = self.spec.conform(df).withColumn(
            DATE_PARTITION, utc_date(self.spec.time_column)
        )
        if regroup:
            dated_df = dated_df.hint("rebalance", DATE_PARTITION)
        sorted_df = dated_df.sortWithinPartitions(DATE_PARTITION, self.spec.time_column)
        overwrite_partitions(sorted_df, self.path, self.format, [DATE_PARTITION])


class LogTable(_LakeTable):
    """A live table that commits each batch exactly once, identified by its batch id."""

    @property
    def folders(self) -> HourlyPartitions:
        """The hourly partitions that store the table's data."""
        return HourlyPartitions(self.path, self.format)

    def read(self, spark: SparkSession, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows in `period`, with their batch id and increasing batch version."""
        df = self._rows(spark, self.folders.pieces(spark, period))
        return period.select(df, self.spec.time_column)

    def holds(self, spark: SparkSession, batch: str) -> bool:
        """Return whether the batch has been fully committed."""
        return self.folders.holds(spark, batch)

    def newest_time(self, spark: SparkSession, default: int) -> int:
        """Return the maximum timestamp in epoch microseconds, reading the latest non-empty hour."""
        for hour, _ in self.folders.hours(spark):
            hour_df = self.read(spark, Period(hours=frozenset([hour])))
            _, max_ts = get_time_bounds(hour_df, self.spec.time_column)
            if max_ts is not None:
                return max_ts
        return default

    def append(self, df: DataFrame, batch: str, regroup: bool = False) -> None:
        """Append a batch. If it spans many hours, set `regroup` to rebalance into fewer files."""
        if self.holds(df.sparkSession, batch):
            return
        if regroup:
            df = df.withColumn("_hour", self._hour()).hint("rebalance", "_hour")
        version = self.folders.begin(df.sparkSession, batch)
        self.folders.finish(
            version, self._stamped(df, batch, version), self.spec.time_column
        )

    def insert_new(self, df: DataFrame, batch: str) -> None:
        """Insert the rows with new keys. Expects one row per key and scans every stored key."""
        spark = df.sparkSession
        key_cols = list(self.spec.key)
        if not self.holds(spark, batch):
            with cached(df) as incoming:
                existing = prefilter_by_keys(
                    self.read(spark).select(*key_cols), incoming, key_cols
                )
                self.append(
                    incoming.join(existing, key_cols, "left_anti"), batch, regroup=True
                )

    def replace_period(self, period: Period, df: DataFrame, batch: str) -> None:
        """Overwrite an hour-aligned period with `df`, which is evaluated twice."""
        spark = df.sparkSession
        if not self.holds(spark, batch):
            old = self.folders.pieces(spark, period)
            version = self.folders.begin(spark, batch)
            self._swap(old, self._stamped(df, batch, version), version)

    def rewrite(
        self,
        spark: SparkSession,
        period: Period,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the hourly partitions that overlap `period` by applying `transform`.

        Concurrently appended batches are neither transformed nor lost.
        """
        self._rewrite(spark, self.folders.pieces(spark, period), transform)

    def compact(
        self,
        spark: SparkSession,
        period: Period = ALL_TIME,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact small files in each hour of `period` with new batches since its last compaction.

        The rows are read once, or twice if `transform` is given, as its output must be counted.
        """
        writes = self.folders.pieces(spark, period)
        dirty_hours = {write.hour for write in writes if not write.replaces_others}
        self._rewrite(
            spark, [write for write in writes if write.hour in dirty_hours], transform
        )

    def _columns(self) -> Columns:
        return {**self.spec.columns, BATCH: TEXT, VERSION: LONG}

    def _rows(self, spark: SparkSession, writes: list[PartitionWrite]) -> DataFrame:
        return self.folders.read(spark, writes, self._columns())

    def _hour(self) -> Column:
        return epoch_hour(self.spec.time_column)

    def _stamped(self, df: DataFrame, batch: str, version: int) -> DataFrame:
        metadata_cols = {BATCH: F.lit(batch), VERSION: F.lit(version).cast("long")}
        return self.spec.conform(df).withColumns(metadata_cols)

    def _rewrite(
        self,
        spark: SparkSession,
        writes: list[PartitionWrite],
        transform: Callable | None,
    ) -> None:
        if not writes:
            return
        if transform is None:
            df, row_counts = self.folders.read_counted(spark, writes, self._columns())
        else:
            df = transform(self._rows(spark, writes))
            row_counts = None
        self._swap(writes, df, self.folders.begin(spark), row_counts)

    def _swap(
        self,
        old: list[PartitionWrite],
        df: DataFrame,
        version: int,
        row_counts: dict[int, int] | None = None,
    ) -> None:
        """Write each hour as the fewest files of about `ROWS_PER_FILE` rows, sorted by time."""
        sorted_df = self._dealt_by_file(df, row_counts).sortWithinPartitions(
            self.spec.time_column
        )
        session = clone_session(df.sparkSession, _CONCURRENT_WRITER_SETTINGS)
        self.folders.finish(
            version, rebind_to_session(session, sorted_df), self.spec.time_column, old
        )

    def _dealt_by_file(
        self, df: DataFrame, row_counts: dict[int, int] | None
    ) -> DataFrame:
        """Assign each hour's files to tasks round-robin, avoiding hash collisions of large ones."""
        spark = df.sparkSession
        hourly_df = df.withColumn("_hour", self._hour())
        # One row per hour, so the time range bounds the size of the collect and the broadcast.
        if row_counts is None:
            row_counts = dict(hourly_df.groupBy("_hour").count().collect())
        hours = sorted(row_counts, key=row_counts.get, reverse=True)
        file_counts = [math.ceil(row_counts[hour] / ROWS_PER_FILE) for hour in hours]
        *file_offsets, total_files = accumulate(file_counts, initial=0)
        columns = [
            pa.array(values, pa.int64())
            for values in (hours, file_offsets, file_counts)
        ]
        layout_df = spark.createDataFrame(
            pa.table(columns, ["_hour", "_first", "_files"])
        )
        file_number = F.col("_first") + F.pmod(F.xxhash64(*self.spec.columns), "_files")
        # When an hour needs multiple files, each is more than half full.
        max_large_files = 2 * sum(row_counts.values()) // ROWS_PER_FILE
        num_tasks = max(
            get_shuffle_partitions(spark),
            max_large_files,
            math.ceil(total_files / _FILES_PER_TASK),
        )
        # Counts may be per directory, so left join to keep rows stored in another hour's partition.
        return (
            hourly_df.join(F.broadcast(layout_df), "_hour", "left")
            .repartitionById(num_tasks, F.coalesce(file_number, F.lit(0)).cast("int"))
            .select(*df.columns)
        )


class KeyedTable(_LakeTable):
    """A live merge-on-read table with one current row per key. The key includes the time column.

    Each batch appends only changed rows, and reads select the latest version per key. Update cost
    therefore scales with the batch size rather than the table size, and a crash cannot lose data.
    """

    @property
    def versions(self) -> LogTable:
        """The log of all row versions since compaction, with a `removed` tombstone flag."""
        return LogTable(self.path, self.spec.with_columns(removed=BOOLEAN), self.format)

    def read(self, spark: SparkSession, period: Period = ALL_TIME) -> DataFrame:
        """Read the current rows in `period`."""
        latest = self._newest(self.versions.read(spark, period))
        return latest.filter(~F.col("removed")).select(
            *self.spec.columns, DATE_PARTITION
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with `df`, pruning by time."""
        spark = df.sparkSession
        period = (
            Period.around(df, self.spec.time_column) if self.exists(spark) else ALL_TIME
        )
        return self.read(spark, period).drop(DATE_PARTITION)

    def added_to(self, df: DataFrame) -> DataFrame:
        """Return `df` with the stored counts and sums for matching keys added in."""
        df = self.spec.conform(df)
        if not self.exists(df.sparkSession):
            return df
        matched = self.near(df).join(df, list(self.spec.key), "left_semi")
        agg_exprs = (
            (F.max if self.spec.columns[name] == TIMESTAMP else F.sum)(name).alias(name)
            for name in self.spec.values
        )
        return df.unionByName(matched).groupBy(*self.spec.key).agg(*agg_exprs)

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert `df`, replacing stored rows with matching keys. Expects one row per key."""
        self.versions.append(df.withColumn("removed", F.lit(False)), batch)

    def add(self, increments: DataFrame, batch: str) -> None:
        """Add counts and sums to the stored rows with the same keys, inserting new keys.

        `increments` is evaluated several times, so it should be cached.
        """
        if not self.versions.holds(increments.sparkSession, batch):
            self.upsert(self.added_to(increments), batch)

    def replace(self, old: DataFrame, new: DataFrame, batch: str) -> None:
        """Replace the stored rows in `old` with `new`, writing only the changes.

        Keys that are in `old` but not in `new` are deleted.
        """
        key_cols = list(self.spec.key)
        values = F.struct(*self.spec.values)
        before = self.spec.conform(old).select(*key_cols, values.alias("old"))
        after = self.spec.conform(new).select(*key_cols, values.alias("new"))
        changed = before.join(after, key_cols, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        changelog = changed.select(
            *key_cols,
            F.coalesce("new", "old").alias("kept"),
            F.isnull("new").alias("removed"),
        )
        self.versions.append(
            changelog.select(*key_cols, "kept.*", "removed"), batch, regroup=True
        )

    def replace_period(self, period: Period, df: DataFrame, batch: str) -> None:
        """Overwrite an hour-aligned period with `df`, which is evaluated twice."""
        self.versions.replace_period(
            period, df.withColumn("removed", F.lit(False)), batch
        )

    def compact(self, spark: SparkSession, period: Period = ALL_TIME) -> None:
        """Compact small files in each hour of `period`, keeping only the latest version per key."""
        self.versions.compact(spark, period, self._newest)

    def _newest(self, versions: DataFrame) -> DataFrame:
        key_cols = [DATE_PARTITION, *self.spec.key]
        values = F.struct(*(name for name in versions.columns if name not in key_cols))
        latest = versions.groupBy(*key_cols).agg(
            F.max_by(values, VERSION).alias("newest")
        )
        return latest.select(*key_cols, "newest.*")
