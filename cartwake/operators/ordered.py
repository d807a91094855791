"""Skew-tolerant running aggregates over ordered groups.

A standard window sorts a whole group in one task, and one kiosk session can hold a third of all
events. This module splits hot groups into chunks at sampled boundaries and runs the window per
chunk. Each chunk starts with seed rows that summarise the preceding chunks, so results match the
standard window exactly. Seeds come from a map-side aggregate; the rows are shuffled once.

Without hot keys, a standard window is used. The input is read up to four times, so it should be
a scan or materialized. `order` should uniquely identify a row, since ties stay in the same chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwake.operators.selection import top_n_per_group
from cartwake.operators.skew import SAMPLE_COUNT_COL, find_hot_keys

_GLOBAL_KEY_COL = "_everything"
_BOUNDARIES_COL = "_cuts"
_CHUNK_COL = "_piece"
_POSITION_COL = "_position"
_SEED_COL = "_seed"
_VALUE_COL = "_value"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed in chunks.

    `scan` computes it over an ordered window. `summarise` reduces a chunk's values and positions
    to a partial aggregate. `carry` converts partial aggregates to seeds, and defaults to `scan`.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    scan: Callable[[Column, WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column] | None = None


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, starting at 0."""
    return RunningAggregate(
        value,
        lambda values, _: F.sum(values),
        lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows(window)), F.lit(0)
        ),
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(
        value,
        lambda values, _: F.min(values),
        lambda values, window: F.min(values).over(_preceding_rows(window)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(
        value,
        lambda values, _: F.max(values),
        lambda values, window: F.max(values).over(_preceding_rows(window)),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the last non-null value in the preceding rows. Forward scans only."""
    return RunningAggregate(
        value,
        lambda values, positions: F.max_by(
            values, F.when(values.isNotNull(), positions)
        ),
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


def group_total(value: Column) -> RunningAggregate:
    """Define a sum of an integer column over the entire group."""

    def sum_over_partition(values: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(values).over(unbounded_window)

    return RunningAggregate(
        F.coalesce(value, F.lit(0)),
        lambda values, _: F.sum(values),
        sum_over_partition,
        lambda values, window: sum_over_partition(values, window) - values,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    backwards: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed over each group sorted by `order`.

    If `keys` is empty, all rows form one group. Preceding rows never include the current row.
    """
    chunks = _ChunkedGroups(df, keys, order, backwards)
    values = {name: agg.value for name, agg in aggregates.items()}
    partial_aggs, seeds, results = [], {}, {}
    for name, agg in aggregates.items():
        partial_aggs.append(agg.summarise(F.col(name), chunks.position).alias(name))
        seeds[name] = (agg.carry or agg.scan)(F.col(name), chunks.across)
        results[name] = agg.scan(F.col(name), chunks.within)

    def build_seeds(hot_rows: DataFrame) -> DataFrame:
        chunk_summaries = hot_rows.groupBy(*chunks.keys).agg(*partial_aggs)
        return chunk_summaries.withColumns({**seeds, _SEED_COL: F.lit(1)})

    return chunks.unseeded(chunks.seeded(values, build_seeds).withColumns(results))


def with_recent_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, n: int
) -> DataFrame:
    """Add `recent`: the last `n` non-null values in the group's preceding rows, oldest first."""
    chunks = _ChunkedGroups(df, keys, order, backwards=False)

    def collect_lags(window: WindowSpec) -> Column:
        lags = (
            F.expr(f"lag({_VALUE_COL}, {offset}) IGNORE NULLS")
            for offset in range(n, 0, -1)
        )
        return F.array(*(lag.over(window) for lag in lags))

    def build_seeds(hot_rows: DataFrame) -> DataFrame:
        # Sort nulls last instead of dropping them, since an all-null chunk still needs seed rows.
        latest_first = [F.isnull(_VALUE_COL), *map(F.desc, order)]
        tails = top_n_per_group(hot_rows, chunks.keys, latest_first, n)
        lagged = tails.withColumn("recent", collect_lags(chunks.across.orderBy(*order)))
        heads = top_n_per_group(lagged, chunks.keys, order, 1)
        seeds = heads.select(
            *chunks.keys, F.posexplode("recent").alias(_SEED_COL, _VALUE_COL)
        )
        return seeds.withColumn(_SEED_COL, n - F.col(_SEED_COL))

    seeded = chunks.seeded({_VALUE_COL: value}, build_seeds).withColumn(
        "recent", collect_lags(chunks.within)
    )
    return (
        chunks.unseeded(seeded)
        .withColumn("recent", F.array_compact("recent"))
        .drop(_VALUE_COL)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class _ChunkedGroups:
    """Ordered groups split into chunks. A group that is not hot is a single chunk."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str], backwards: bool
    ) -> None:
        if not keys:
            # Always 0. A literal key would stop the optimizer from using a hash join below.
            df = df.withColumn(_GLOBAL_KEY_COL, F.pmod(F.hash(order[0]), F.lit(1)))
        self._rows = df
        self._group = list(keys) or [_GLOBAL_KEY_COL]
        self.keys = [*self._group, _CHUNK_COL]
        self.position = F.struct(*order)
        boundaries = F.sort_array(F.collect_set(self.position)).alias(_BOUNDARIES_COL)
        self._cuts = find_hot_keys(df, self._group, boundaries)

        direction = F.desc if backwards else F.asc
        self.across = Window.partitionBy(*self._group).orderBy(direction(_CHUNK_COL))
        self.within = Window.partitionBy(*self.keys).orderBy(
            F.desc(_SEED_COL), *map(direction, order)
        )

    def seeded(
        self, values: dict[str, Column], build_seeds: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add the `values` columns to all rows, then append seed rows for the hot groups.

        `build_seeds` must number each seed row by its offset before the start of its chunk.
        """
        values = {**values, _SEED_COL: F.lit(0)}
        if self._cuts is None:
            return self._rows.withColumns({**values, _CHUNK_COL: F.lit(0)})
        search_steps = max(
            row[0] for row in self._cuts.select(SAMPLE_COUNT_COL).collect()
        ).bit_length()
        seeds = build_seeds(self._numbered("inner", search_steps).withColumns(values))
        df = self._numbered("left", search_steps).withColumns(values)
        return df.unionByName(seeds, allowMissingColumns=True)

    def unseeded(self, df: DataFrame) -> DataFrame:
        """Drop the seed rows and temporary columns."""
        return df.filter(F.col(_SEED_COL) == 0).drop(
            _SEED_COL, _CHUNK_COL, _GLOBAL_KEY_COL
        )

    def _numbered(self, how: str, search_steps: int) -> DataFrame:
        """Assign each row a chunk index using a binary search unrolled into projections.

        The index is the number of boundaries at or before the row.
        """
        df = self._rows.join(F.broadcast(self._cuts), self._group, how)
        df = df.withColumns({_CHUNK_COL: F.lit(0), _POSITION_COL: self.position})
        chunk_index = F.col(_CHUNK_COL)
        for bit in reversed(range(search_steps)):
            reached_boundary = F.get(
                _BOUNDARIES_COL, chunk_index + (2**bit - 1)
            ) <= F.col(_POSITION_COL)
            df = df.withColumn(
                _CHUNK_COL, chunk_index + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return df.drop(_BOUNDARIES_COL, _POSITION_COL, SAMPLE_COUNT_COL)
