"""Partition layout of a live table: `event_date=<date>/event_hour=<hour>/write=<id>`.

Each write attempt has its own ID and directories, and becomes visible once its commit marker
exists. Readers never see a partial batch, and a crash requires no cleanup. A write that replaces
earlier ones, such as a compaction, leaves a replacement marker in each affected hour. Replaced
directories are retained, so running queries do not lose files. If two writes try to replace the
same write, the replacement markers reveal the conflict and one of them aborts.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import epoch_hour, utc_date
from cartwake.operators.selection import DATE_PARTITION
from cartwake.schemas import DATE, LONG, Columns, empty_dataframe, to_struct_type
from cartwake.session import rebind_to_session, clone_session
from cartwake.sources import files
from cartwake.sources.batches import overwrite_partitions, get_writer_id
from cartwake.sources.periods import ALL_TIME, HOURS_PER_DAY, Period

HOUR_PARTITION = "event_hour"
WRITE_PARTITION = "write"

_REPLACEMENT_MARKER_PREFIX = "_replaced_by-"
# Only Spark's DataSource V2 file readers can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
}


class ConcurrentRewriteError(RuntimeError):
    """Another job has replaced the same rows. Nothing was committed, so it is safe to retry."""


class PartitionWrite(NamedTuple):
    """The output of one `write` in the partition directory (`folder`) of one epoch `hour`."""

    hour: int
    folder: str
    write: int
    replaces_others: bool


def list_date_partitions(
    spark: SparkSession, path: str, period: Period
) -> dict[int, str]:
    """Map epoch days in `period` to their partition paths. Clock skew can produce any year."""
    prefix = f"{DATE_PARTITION}="
    days = {
        int(np.datetime64(name).astype(int)): name
        for name in files.names(spark, path, prefix)
    }
    return {
        day: f"{path}/{prefix}{name}"
        for day, name in days.items()
        if period.touches_day(day)
    }


@dataclass(frozen=True)
class HourlyPartitions:
    """The hourly partitions and commit metadata under a table's `path`."""

    path: str
    format: str = "parquet"

    def begin(self, spark: SparkSession, batch: str | None = None) -> int:
        """Allocate an ID for a write attempt. IDs increase monotonically, independent of clocks."""
        last_id, step = 0, 1
        while files.exists(spark, self._claim(last_id + step)):
            last_id, step = last_id + step, 2 * step
        while step := step // 2:
            if files.exists(spark, self._claim(last_id + step)):
                last_id += step
        write_id = last_id + 1
        while not files.create_if_absent(spark, self._claim(write_id)):
            write_id += 1
        if batch is not None:
            files.create_if_absent(spark, f"{self._attempts(batch)}/{write_id}")
        return write_id

    def finish(
        self,
        write_id: int,
        df: DataFrame,
        time_column: str,
        replaced: Iterable[PartitionWrite] = (),
    ) -> None:
        """Write `df` and commit it, atomically superseding the `replaced` partition writes."""
        spark = df.sparkSession
        partitions = {
            DATE_PARTITION: utc_date(time_column),
            HOUR_PARTITION: F.pmod(epoch_hour(time_column), F.lit(HOURS_PER_DAY)),
            WRITE_PARTITION: F.lit(write_id),
        }
        overwrite_partitions(
            df.withColumns(partitions), self.path, self.format, list(partitions)
        )
        replaced_ids_by_dir = defaultdict(set)
        for partition_write in replaced:
            replaced_ids_by_dir[partition_write.folder].add(partition_write.write)
        for hour_dir, replaced_ids in replaced_ids_by_dir.items():
            content = b"".join(
                b"%d\n" % replaced_id for replaced_id in sorted(replaced_ids)
            )
            files.write_bytes(
                spark, f"{hour_dir}/{_REPLACEMENT_MARKER_PREFIX}{write_id}", content
            )
        for hour_dir, replaced_ids in replaced_ids_by_dir.items():
            self._give_way(spark, write_id, hour_dir, replaced_ids)
        files.touch(spark, self.marker(write_id))

    def marker(self, write_id: int | str) -> str:
        """Return the path of a write's commit marker."""
        return f"{self._claim(write_id)}.done"

    def holds(self, spark: SparkSession, batch: str) -> bool:
        """Return whether any write attempt for the batch has committed."""
        attempts = files.names(spark, self._attempts(batch))
        return any(self._is_finished(spark, write_id) for write_id in attempts)

    def writers(self, spark: SparkSession, exclude: Iterable[str] = ()) -> list[str]:
        """List the streams and standalone batches with a committed write, omitting `exclude`."""

        def list_ids(directory: str, kind: str) -> set[str]:
            return set(map(unquote, files.names(spark, directory, f"{kind}-")))

        return [
            writer
            for writer in sorted(
                list_ids(f"{self.path}/_batches", "writer") - set(exclude)
            )
            if any(
                self.holds(spark, batch)
                for batch in list_ids(self._batches(writer), "batch")
            )
        ]

    def hours(
        self, spark: SparkSession, period: Period = ALL_TIME
    ) -> Iterator[tuple[int, str]]:
        """Yield (epoch hour, path) pairs in `period`, newest first. Other dates are pruned."""
        prefix = f"{HOUR_PARTITION}="
        for day, date_dir in sorted(
            list_date_partitions(spark, self.path, period).items(), reverse=True
        ):
            for hour in sorted(
                map(int, files.names(spark, date_dir, prefix)), reverse=True
            ):
                if period.touches_hour(day * HOURS_PER_DAY + hour):
                    yield day * HOURS_PER_DAY + hour, f"{date_dir}/{prefix}{hour}"

    def pieces(self, spark: SparkSession, period: Period) -> list[PartitionWrite]:
        """List the committed partition writes in `period` that have not been replaced."""
        commit_status = {}

        def check_committed(write_id: int) -> bool:
            if write_id not in commit_status:
                commit_status[write_id] = self._is_finished(spark, write_id)
            return commit_status[write_id]

        def list_active_writes(
            is_committed: Callable[[int], bool | None],
        ) -> list[PartitionWrite]:
            writes = []
            for hour, hour_dir in self.hours(spark, period):
                stored_ids, rewrite_ids = _list_write_ids(spark, hour_dir)
                for write_id in filter(is_committed, rewrite_ids):
                    replaced = dict.fromkeys(
                        _read_replacement_marker(spark, hour_dir, write_id), True
                    )
                    commit_status.update(replaced)
                    stored_ids -= replaced.keys()
                active_ids = sorted(filter(is_committed, stored_ids))
                writes += [
                    PartitionWrite(hour, hour_dir, write_id, write_id in rewrite_ids)
                    for write_id in active_ids
                ]
            return writes

        # A write that commits during a listing may be only partially listed. The first pass
        # snapshots which writes are committed, and the second finds all of their partitions.
        list_active_writes(check_committed)
        return list_active_writes(commit_status.get)

    def read(
        self, spark: SparkSession, writes: list[PartitionWrite], columns: Columns
    ) -> DataFrame:
        """Read the given partition writes, including the date partition column."""
        schema = to_struct_type({**columns, DATE_PARTITION: DATE})
        if not writes:
            return empty_dataframe(spark, schema)
        if self.format == "delta":
            # Delta gets the schema and files from its transaction log, and prunes by this filter.
            partition_keys = [f"{w.hour}/{w.write}" for w in writes]
            df = spark.read.load(self.path, self.format)
            df = df.filter(
                F.concat_ws("/", _partition_epoch_hour(), WRITE_PARTITION).isin(
                    partition_keys
                )
            )
        else:
            paths = [f"{w.folder}/{WRITE_PARTITION}={w.write}" for w in writes]
            df = spark.read.load(paths, self.format, schema, basePath=self.path)
        return df.select(*schema.names)

    def read_counted(
        self, spark: SparkSession, writes: list[PartitionWrite], columns: Columns
    ) -> tuple[DataFrame, dict[int, int]]:
        """Like `read`, but also return per-hour row counts, computed from file metadata."""
        partition_columns = {
            DATE_PARTITION: DATE,
            HOUR_PARTITION: LONG,
            WRITE_PARTITION: LONG,
        }
        df = self.read(
            clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            writes,
            {**columns, **partition_columns},
        )
        # Pushdown requires grouping by all partition columns, giving one row per partition write.
        counts_df = (
            df.groupBy(*partition_columns)
            .count()
            .select(_partition_epoch_hour(), "count")
        )
        counts_by_hour = Counter()
        for hour, count in counts_df.collect():
            counts_by_hour[hour] += count
        return (
            rebind_to_session(spark, df.drop(HOUR_PARTITION, WRITE_PARTITION)),
            counts_by_hour,
        )

    def _give_way(
        self, spark: SparkSession, write_id: int, hour_dir: str, replaced_ids: set[int]
    ) -> None:
        """Raise if a committed or newer write also replaces any of this hour's `replaced_ids`.

        If both committed, rows would be duplicated and deleted rows would reappear. An older
        uncommitted write has either crashed or will see this write's replacement marker.
        """
        _, rewrite_ids = _list_write_ids(spark, hour_dir)
        for other_id in rewrite_ids - replaced_ids - {write_id}:
            has_priority = other_id > write_id or self._is_finished(spark, other_id)
            if has_priority and replaced_ids & _read_replacement_marker(
                spark, hour_dir, other_id
            ):
                raise ConcurrentRewriteError(
                    f"another job has rewritten {hour_dir}; run this one again"
                )

    def _is_finished(self, spark: SparkSession, write_id: int | str) -> bool:
        return files.exists(spark, self.marker(write_id))

    def _claim(self, write_id: int | str) -> str:
        return f"{self.path}/_writes/{write_id}"

    def _batches(self, writer: str) -> str:
        return f"{self.path}/_batches/writer-{quote(writer, safe='')}"

    def _attempts(self, batch: str) -> str:
        return f"{self._batches(get_writer_id(batch))}/batch-{quote(batch, safe='')}"


def _partition_epoch_hour() -> Column:
    return F.unix_date(DATE_PARTITION).cast("long") * HOURS_PER_DAY + F.col(
        HOUR_PARTITION
    )


def _read_replacement_marker(
    spark: SparkSession, hour_dir: str, write_id: int
) -> set[int]:
    return set(
        map(
            int,
            files.read_bytes(
                spark, f"{hour_dir}/{_REPLACEMENT_MARKER_PREFIX}{write_id}"
            ).split(),
        )
    )


def _list_write_ids(spark: SparkSession, hour_dir: str) -> tuple[set[int], ...]:
    """Return the IDs of writes with data in `hour_dir`, and of those with a replacement marker."""
    names = files.names(spark, hour_dir)
    return tuple(
        {int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)}
        for prefix in (f"{WRITE_PARTITION}=", _REPLACEMENT_MARKER_PREFIX)
    )
