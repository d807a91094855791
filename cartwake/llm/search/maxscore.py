"""Exact top-k search with MaxScore (Turtle and Flood, 1995).

Each query term has an upper bound on its score contribution. Terms whose combined bounds cannot
put a row in the current top k are non-essential: a candidate must match at least one other term.
Only the posting lists of essential terms are traversed. The rest are probed for the remaining
candidates in descending bound order. Weights may be negative, so bounds cover both signs.

Each shard is searched in segments of increasing size, with per-segment bounds, so the threshold is
already high by the time most rows are scanned. Results from all shards are merged after each wave,
and later shards start from the resulting threshold. Queries are vectorized in batches of a few
dozen, but each keeps its own terms and threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.search.tiles import SearchSpec, TilingConfig, search_in_waves
from cartwake.scratch import materialize_as_parquet

_FIRST_SEGMENT, _LARGEST_SEGMENT = 128, 4096
_QUERIES_AT_ONCE, _CLAUSES_AT_ONCE = 64, 1 << 18
# Integer addition and multiplication in float64 are exact up to twice this value.
_EXACT_DOUBLE_LIMIT = 2**52


class Segment:
    """An inverted index over rows of `id`, `terms` and `weights`.

    Terms are dictionary-encoded, with one extra id for out-of-vocabulary terms. Common terms (in
    at least half the rows) have dense postings with one weight per row. Rare terms have sparse
    postings, stored contiguously and sorted by term and row. Each term's minimum and maximum
    weight include 0, to cover rows without the term.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        term_lists = rows["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        self._names = encoded.dictionary
        terms = encoded.indices.to_numpy().astype(np.int64)
        row_idx = pc.list_parent_indices(term_lists).to_numpy()
        weights = pc.list_flatten(rows["weights"]).to_numpy()

        self._least, self._greatest = np.zeros((2, len(self._names) + 1), np.int64)
        np.minimum.at(self._least, terms, weights)
        np.maximum.at(self._greatest, terms, weights)

        is_common = np.append(2 * np.bincount(terms) >= len(self.ids), True)
        self._slots = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._common = np.zeros((is_common.sum(), len(self.ids)), np.int64)
        is_rare = ~is_common[terms]
        self._common[self._slots[terms[~is_rare]], row_idx[~is_rare]] = weights[
            ~is_rare
        ]
        keys = terms[is_rare] * len(self.ids) + row_idx[is_rare]
        order = np.argsort(keys)
        self._rare_keys = keys[order]
        self._rare_weights = weights[is_rare][order]

    def beating(
        self, queries: pa.RecordBatch, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and score of every hit above its query's threshold."""
        terms, weights, bounds = self._clauses(queries)
        thresholds = thresholds.astype(weights.dtype)
        all_query_idx = np.arange(len(queries))
        cumulative_bounds = bounds.cumsum(axis=1)
        is_non_essential = cumulative_bounds <= thresholds[:, None]

        scores = self.traverse(terms, np.where(is_non_essential, 0, weights))
        cutoffs = thresholds - np.where(is_non_essential, bounds, 0).sum(axis=1)
        query_idx, row_idx = np.nonzero(scores > cutoffs[:, None])
        scores = scores[query_idx, row_idx]
        num_unprobed = is_non_essential.sum(axis=1)
        while num_unprobed.any() and len(row_idx):
            clause_idx = all_query_idx, (num_unprobed - 1).clip(min=0)
            weight = np.where(num_unprobed > 0, weights[clause_idx], 0)
            scores += weight[query_idx] * self.probe(
                terms[clause_idx][query_idx], row_idx
            )
            cutoffs = thresholds - (cumulative_bounds[clause_idx] - bounds[clause_idx])
            competitive = np.flatnonzero(scores > cutoffs[query_idx])
            query_idx = query_idx[competitive]
            row_idx = row_idx[competitive]
            scores = scores[competitive]
            num_unprobed = clause_idx[1]
        int_scores = scores if scores.dtype == object else scores.astype(np.int64)
        return query_idx, self.ids[row_idx], int_scores

    def traverse(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Accumulate query-by-row scores from the posting lists of terms with a nonzero weight."""
        slots = self._slots[terms]
        num_rows = len(self.ids)
        common_idx = np.nonzero((weights != 0) & (slots >= 0))
        used_slots, col_idx = np.unique(slots[common_idx], return_inverse=True)
        query_matrix = np.zeros((len(terms), len(used_slots)), weights.dtype)
        query_matrix[common_idx[0], col_idx] = weights[common_idx]
        scores = query_matrix @ self._common[used_slots].astype(weights.dtype)

        rare_idx = np.nonzero((weights != 0) & (slots < 0))
        starts, ends = np.searchsorted(
            self._rare_keys, np.add.outer([0, 1], terms[rare_idx]) * num_rows
        )
        for query_idx, weight, start, end in zip(
            rare_idx[0], weights[rare_idx], starts, ends, strict=True
        ):
            postings = self._rare_weights[start:end].astype(weights.dtype)
            scores[query_idx, self._rare_keys[start:end] % num_rows] += (
                weight * postings
            )
        return scores

    def probe(self, terms: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Look up the weight of each (term, row index) pair."""
        slots = self._slots[terms]
        weights = self._common.ravel()[slots * len(self.ids) + row_idx]
        rare_idx = np.flatnonzero(slots < 0)
        keys = terms[rare_idx] * len(self.ids) + row_idx[rare_idx]
        positions = np.searchsorted(self._rare_keys, keys).clip(
            max=len(self._rare_keys) - 1
        )
        weights[rare_idx] = np.where(
            self._rare_keys[positions] == keys, self._rare_weights[positions], 0
        )
        return weights

    def _clauses(self, queries: pa.RecordBatch) -> list[np.ndarray]:
        """Build term, weight and bound matrices, one row per query, in ascending bound order.

        Short queries are padded with zero weights. Weights and bounds fall back to Python
        integers if a score could be too large to represent exactly in float64.
        """
        lengths = pc.list_value_length(queries["terms"]).to_numpy()
        has_term = np.arange(lengths.max()) < lengths[:, None]
        terms, weights = np.full(has_term.shape, len(self._names)), np.zeros(
            has_term.shape, np.int64
        )
        term_ids = pc.index_in(queries["terms"].flatten(), self._names)
        terms[has_term] = term_ids.fill_null(len(self._names)).to_numpy()
        weights[has_term] = queries["weights"].flatten().to_numpy()

        min_weights = self._least[terms]
        max_weights = self._greatest[terms]
        magnitudes = np.abs(weights * (max_weights.astype(float) - min_weights)).sum(
            axis=1
        )
        weights = weights.astype(
            float if magnitudes.max() < _EXACT_DOUBLE_LIMIT else object
        )
        bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = np.argsort(bounds, axis=1)
        return [
            np.take_along_axis(matrix, order, axis=1)
            for matrix in (terms, weights, bounds)
        ]


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find the exact top `k` rows by inner product for each query.

    Rows and queries have an integer `id` and a `terms` map from strings or numbers to integer
    weights. Returns `query_id`, `rank`, `id` and `score`. Ties go to the smaller id. Self-matches
    (same id) are excluded, and if fewer than `k` other rows exist, all are returned.

    A row that shares no term with a query scores 0, and null weights are treated as 0. Rows and
    queries with a null id or map are dropped. Ids are deduplicated by keeping the map whose
    entries sort highest. Raises an error if a result's score overflows 64 bits. Other columns
    are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spec = SearchSpec(
        partial(_search_shard, k), k, "terms", "long", greatest_first=True
    )
    return search_in_waves(
        _to_term_arrays(queries), _to_term_arrays(rows), spec, tiling
    )


def _to_term_arrays(df: DataFrame) -> DataFrame:
    entries = F.filter(F.map_entries("terms"), lambda entry: entry["value"] != 0)
    valid_rows = df.filter(F.isnotnull("id") & F.isnotnull("terms"))
    deduplicated = valid_rows.groupBy("id").agg(F.max(entries).alias("entries"))
    return materialize_as_parquet(
        deduplicated.select(
            F.col("id").cast("long"),
            F.col("entries.key").alias("terms"),
            F.col("entries.value").cast("array<long>").alias("weights"),
        )
    )


def _search_shard(
    k: int, block: pa.Table, shard: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    segments, start = [], 0
    while start < shard.num_rows:
        size = min(max(2 * start, _FIRST_SEGMENT), _LARGEST_SEGMENT)
        segments.append(Segment(shard.slice(start, size)))
        start += size
    max_terms = max(pc.max(pc.list_value_length(block["terms"])).as_py(), 1)
    for queries in block.to_batches(
        min(_QUERIES_AT_ONCE, math.ceil(_CLAUSES_AT_ONCE / max_terms))
    ):
        yield from _search_segments(queries, segments, k)


def _search_segments(
    queries: pa.RecordBatch, segments: list[Segment], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the ids and scores of each query's top `k` rows across the segments.

    Rows are scanned in id order, so a later row must strictly exceed the k-th best score. The
    threshold from earlier waves (`bar`) is lowered by 1, since a tied row may have a smaller id.
    """
    initial_thresholds = (
        kth_hit["score"] - 1 if kth_hit else -math.inf
        for kth_hit in queries["bar"].to_pylist()
    )
    thresholds = np.fromiter(initial_thresholds, object)
    query_ids = queries["id"].to_numpy()
    query_idx = ids = scores = np.zeros(0, np.int64)
    for segment in segments:
        hit_arrays = zip(
            (query_idx, ids, scores), segment.beating(queries, thresholds), strict=True
        )
        query_idx, ids, scores = map(np.concatenate, hit_arrays)
        order = np.flatnonzero(ids != query_ids[query_idx])
        for sort_key in (-scores, query_idx):
            order = order[np.argsort(sort_key[order], kind="stable")]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k]
        top_k_idx = order[ranks <= k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_k_idx]
        ids = ids[top_k_idx]
        scores = scores[top_k_idx]
    offsets = np.searchsorted(query_idx, range(1, len(queries)))
    return zip(
        np.split(ids, offsets), np.split(scores.astype(np.int64), offsets), strict=True
    )
