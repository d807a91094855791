"""Distributed top-k search over tiles, each pairing a block of queries with a shard of rows.

Rows are searched in waves, each several times larger than all previous waves combined. After each
wave, shard results are merged and each query's k-th best hit becomes its threshold (`bar`) for the
next. A tile search can prune against it from the first row and emits only hits that beat it. Hits
per query therefore scale with the number of waves (logarithmic in the row count), not of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartwake.functions.draws import uniform
from cartwake.operators.selection import top_n_per_group
from cartwake.scratch import materialize_as_parquet
from cartwake.session import get_shuffle_partitions
from cartwake.shipping import ship_library

_WAVE_GROWTH = 8
# Maximum factor by which shards may shrink to increase parallelism.
_MAX_SHRINK_FACTOR = 16


@dataclass(frozen=True)
class TilingConfig:
    """Approximate limits on the data a task holds in memory. They do not affect exact results.

    A block has up to `block_queries` queries and a shard up to `shard_rows` rows. Either is made
    smaller if it would otherwise hold more than `values` vector components or terms.
    """

    block_queries: int = 65_536
    shard_rows: int = 65_536
    values: int = 1 << 22

    def waves(self, num_rows: int) -> Iterator[tuple[float, float]]:
        """Yield the cumulative fraction of rows searched before and after each wave."""
        start = 0.0
        end = self.shard_rows / 4 / max(num_rows, 1)
        while start < 1:
            yield start, min(end, 1.0)
            start, end = end, end * _WAVE_GROWTH

    def blocks(self, num_queries: int, num_values: int) -> int:
        """Return the number of query blocks needed to stay within the size limits."""
        return math.ceil(
            max(num_queries / self.block_queries, num_values / self.values, 1)
        )

    def shards(self, num_rows: float, num_values: float, target_shards: float) -> int:
        """Return `target_shards`, clamped so that shards are neither too large nor too small."""
        min_shards = max(num_rows / self.shard_rows, num_values / self.values)
        return math.ceil(
            max(min_shards, min(target_shards, min_shards * _MAX_SHRINK_FACTOR), 1)
        )


@dataclass(frozen=True)
class SearchSpec:
    """Specification of a top-`k` search over the array column named by `content`.

    `in_tile` takes a block and a shard sorted by id, and yields the ids and scores of each query's
    top rows. It may omit rows worse than the query's `bar` threshold, a struct of `score` and `id`
    that is null until `k` rows have been found.
    """

    in_tile: Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]
    k: int
    content: str
    score_type: str
    greatest_first: bool

    def hits(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return the shard's top-`k` candidates for each query in the block."""
        if not block.num_rows or not shard.num_rows:
            return pa.table({})
        results = zip(
            self.in_tile(block, shard.sort_by("id")),
            block["bar"].to_pylist(),
            strict=True,
        )
        ids, scores = zip(
            *(self._beating(*top_hits, kth_hit) for top_hits, kth_hit in results),
            strict=True,
        )
        query_ids = np.repeat(block["id"].to_numpy(), list(map(len, ids)))
        return pa.table(
            {
                "query_id": query_ids,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def merge(self, hits: DataFrame) -> DataFrame:
        """Keep each query's top `k` hits and add a 1-based `rank`. Ties go to the smaller id."""
        score_order = F.desc("score") if self.greatest_first else F.asc("score")
        top_hits = top_n_per_group(hits, ["query_id"], [score_order, "id"], self.k)
        return top_hits.select("query_id", F.col("place").alias("rank"), "id", "score")

    def _beating(
        self, ids: np.ndarray, scores: np.ndarray, kth_hit: dict | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if kth_hit is None:
            return ids, scores
        is_better = (
            scores > kth_hit["score"]
            if self.greatest_first
            else scores < kth_hit["score"]
        )
        is_better |= (scores == kth_hit["score"]) & (ids < kth_hit["id"])
        return ids[is_better], scores[is_better]


def search_in_waves(
    queries: DataFrame, rows: DataFrame, spec: SearchSpec, tiling: TilingConfig
) -> DataFrame:
    """Run every query against all rows. Both inputs must be materialized and have a unique `id`.

    Returns `query_id`, `rank`, `id` and `score`. Waves and tiles are hash-partitioned by id, so
    they stay balanced however similar the rows are. Nothing is broadcast, so `queries` can be as
    large as `rows`.
    """
    ship_library(rows.sparkSession)
    num_blocks = tiling.blocks(*_count_rows_and_values(queries, spec.content))
    target_shards = get_shuffle_partitions(rows.sparkSession) / num_blocks
    num_rows, num_values = _count_rows_and_values(rows, spec.content)

    wave_key = uniform(0, "wave", "id")
    top_hits = None
    for start, end in tiling.waves(num_rows):
        wave = rows.filter((wave_key >= start) & ((wave_key < end) | F.lit(end == 1)))
        num_shards = tiling.shards(
            num_rows * (end - start), num_values * (end - start), target_shards
        )
        if top_hits is None:
            null_threshold = F.lit(None).cast(
                f"struct<score: {spec.score_type}, id: long>"
            )
            hits = _search_tiles(
                queries.withColumn("bar", null_threshold),
                num_blocks,
                wave,
                num_shards,
                spec,
            )
        else:
            top_hits = materialize_as_parquet(top_hits)
            hits = _search_tiles(
                _with_score_thresholds(queries, top_hits, spec.k),
                num_blocks,
                wave,
                num_shards,
                spec,
            )
            hits = hits.union(top_hits.drop("rank"))
        top_hits = spec.merge(hits)
    return top_hits


def _count_rows_and_values(df: DataFrame, array_col: str) -> tuple[int, int]:
    num_rows, num_values = df.agg(F.count("*"), F.sum(F.size(array_col))).first()
    return num_rows, num_values or 0


def _with_score_thresholds(
    queries: DataFrame, top_hits: DataFrame, k: int
) -> DataFrame:
    kth_hits = top_hits.filter(F.col("rank") == k).select(
        "query_id", F.struct("score", "id")
    )
    return materialize_as_parquet(
        queries.join(kth_hits.toDF("id", "bar"), "id", "left")
    )


def _search_tiles(
    queries: DataFrame,
    num_blocks: int,
    rows: DataFrame,
    num_shards: int,
    spec: SearchSpec,
) -> DataFrame:
    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        input_cols = (F.col(name).alias(name) for name in df.columns)
        tiled = df.select(block.alias("block"), shard.alias("shard"), *input_cols)
        # Tiles are small but compute-heavy, so partition them round-robin, not by hash or size.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partition_id = (
            (F.col("block").cast("long") * num_shards + F.col("shard")) % num_partitions
        ).cast("int")
        repartitioned = tiled.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )
        return repartitioned.groupBy("task", "block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return spec.hits(block, shard)

    grouped_queries = group_by_tile(
        queries, hash_to_bucket(num_blocks), explode_buckets(num_shards)
    )
    tiles = grouped_queries.cogroup(
        group_by_tile(rows, explode_buckets(num_blocks), hash_to_bucket(num_shards))
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, id long, score {spec.score_type}"
    )
