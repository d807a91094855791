"""Absorbing Markov chains estimated from the transition counts of complete journeys.

A chain is given as rows of `source`, `target` and `moves` (the transition count). A null source is
the start state and a null target is the success state. A visit with no outgoing transition ends in
failure.

Let N be the fundamental matrix of expected visits between states. A walk from the start reaches
state s with probability N[start, s] / N[s, s], and succeeds from there with probability
N[s, success]. Computing N = (I - Q)^-1, where Q is the transition matrix, therefore covers all
states at once. The inverse is computed exactly by block Gauss-Jordan elimination over square tiles,
so no task holds more than four tiles at a time and the number of passes is independent of walk
length.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.ordered import scan_groups, running_sum
from cartwake.scratch import materialize_as_parquet, materialize
from cartwake.shipping import ship_library

TILE_SIZE = 256

_START, _SUCCESS, _FIRST_STATE = range(3)
_TILE_SCHEMA = "row long, column long, values array<double>"


def compute_visit_probabilities(
    chain: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the `share` of successful walks that visit each `state`, or 0 if none succeed."""
    chain = materialize_as_parquet(chain)
    names = materialize_as_parquet(
        chain.select(F.col("target").alias("state")).dropna().distinct()
    )
    indexed = scan_groups(names, [], ["state"], number=running_sum(F.lit(1)))
    states = materialize_as_parquet(
        indexed.withColumn("number", F.col("number") + _FIRST_STATE)
    )
    grid_size = math.ceil((states.count() + _FIRST_STATE) / tile_size)
    fundamental = _invert_matrix(
        _identity_minus_transitions(chain, states, grid_size * tile_size),
        grid_size,
        tile_size,
    )

    def select_entries(
        tile_filter: Column, cell_filter: Column, key: str, alias: str
    ) -> DataFrame:
        cells = _tiles_to_cells(fundamental.filter(tile_filter), tile_size).filter(
            cell_filter
        )
        return cells.select(key, "value").toDF("number", alias)

    row, column, source, target = map(F.col, ("row", "column", "source", "target"))
    from_start = select_entries(
        row == _START // tile_size, source == _START, "target", "arrivals"
    )
    diagonal = select_entries(row == column, source == target, "source", "returns")
    to_success = select_entries(
        column == _SUCCESS // tile_size, target == _SUCCESS, "source", "onward"
    )
    p_success = (
        from_start.filter(F.col("number") == _SUCCESS).agg(F.sum("arrivals")).first()[0]
    )
    share = F.try_divide(
        F.col("arrivals") / F.col("returns") * F.col("onward"), F.lit(p_success)
    )
    for entries in (from_start, diagonal, to_success):
        states = states.join(entries, "number", "left")
    return states.select(
        "state", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias("share")
    )


def _identity_minus_transitions(
    chain: DataFrame, states: DataFrame, size: int
) -> DataFrame:
    """Build I - Q as `source`, `target` and `value` rows. Rows for the same cell are additive."""
    for endpoint, sentinel in (("source", _START), ("target", _SUCCESS)):
        indexed = chain.join(states.toDF(endpoint, "number"), endpoint, "left")
        chain = indexed.withColumn(
            endpoint, F.coalesce("number", F.lit(sentinel))
        ).drop("number")
    counts = materialize_as_parquet(chain)
    starts = counts.filter(F.col("source") == _START).select("source", "moves")
    visits = (
        starts.union(counts.select("target", "moves"))
        .groupBy("source")
        .agg(F.sum("moves"))
    )
    negated_transitions = counts.join(visits.toDF("source", "visits"), "source").select(
        "source", "target", (-F.col("moves") / F.col("visits")).alias("value")
    )
    return negated_transitions.union(
        chain.sparkSession.range(size).select("id", "id", F.lit(1.0))
    )


def _invert_matrix(cells: DataFrame, grid_size: int, tile_size: int) -> DataFrame:
    """Return the inverse as a `grid_size` by `grid_size` grid of tiles.

    Each tile has a `row`, `column` and `values`. Omitted tiles are all zeros.
    """
    ship_library(cells.sparkSession)
    tiled_cells = cells.select(
        F.floor(F.col("source") / tile_size).alias("row"),
        F.floor(F.col("target") / tile_size).alias("column"),
        (F.col("source") % tile_size * tile_size + F.col("target") % tile_size).alias(
            "place"
        ),
        "value",
    )
    tiles = tiled_cells.groupBy("row", "column").applyInArrow(
        lambda group: _build_dense_tile(tile_size, group), _TILE_SCHEMA
    )
    for pivot in range(grid_size):
        tiles = materialize(_apply_pivot_step(tiles, pivot, grid_size, tile_size))
    return tiles


def _apply_pivot_step(
    tiles: DataFrame, pivot: int, grid_size: int, tile_size: int
) -> DataFrame:
    """Run one step of block Gauss-Jordan elimination.

    Each tile in the pivot row is replicated down its column, and each tile in the pivot column
    across its row, so that every group has the tiles it needs for its update.
    """
    for axis in ("row", "column"):
        targets = F.when(
            F.col(axis) == pivot, F.sequence(F.lit(0), F.lit(grid_size - 1))
        )
        tiles = tiles.withColumn(
            f"to_{axis}", F.explode(targets.otherwise(F.array(axis)))
        )
    groups = tiles.groupBy("to_row", "to_column")
    return groups.applyInArrow(
        lambda group: _eliminate_tile(tile_size, pivot, group), _TILE_SCHEMA
    )


def _build_dense_tile(tile_size: int, cells: pa.Table) -> pa.Table:
    values = np.bincount(
        cells["place"].to_numpy(), cells["value"].to_numpy(), tile_size * tile_size
    )
    return pa.table(
        {"row": cells["row"][:1], "column": cells["column"][:1], "values": [values]}
    )


def _eliminate_tile(tile_size: int, pivot: int, group: pa.Table) -> pa.Table:
    """Update one tile using the pivot tile and the matching tiles in the pivot row and column."""
    coords = zip(group["row"].to_pylist(), group["column"].to_pylist(), strict=True)
    matrices = (
        values.values.to_numpy().reshape(tile_size, tile_size)
        for values in group["values"]
    )
    tiles = dict(zip(coords, matrices, strict=True))
    row = group["to_row"][0].as_py()
    column = group["to_column"][0].as_py()
    result = tiles.get((row, column))
    if (row, pivot) in tiles and (pivot, column) in tiles:
        update = np.linalg.inv(tiles[pivot, pivot])
        if row != pivot:
            update = -tiles[row, pivot] @ update
        if column != pivot:
            update = update @ tiles[pivot, column]
        result = update if result is None or pivot in (row, column) else result + update
    if result is None:
        return pa.table({})
    return pa.table({"row": [row], "column": [column], "values": [result.ravel()]})


def _tiles_to_cells(tiles: DataFrame, tile_size: int) -> DataFrame:
    return tiles.select(
        "row", "column", F.posexplode("values").alias("place", "value")
    ).select(
        (F.col("row") * tile_size + F.floor(F.col("place") / tile_size)).alias(
            "source"
        ),
        (F.col("column") * tile_size + F.col("place") % tile_size).alias("target"),
        "value",
    )
