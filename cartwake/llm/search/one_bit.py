"""Approximate nearest neighbour search with one-bit quantization (RaBitQ: Gao and Long, 2024).

Each vector is centred, normalized and randomly rotated, and only its sign bits are kept. Together
with two scalars per vector, these bits give an unbiased inner product estimate and an error bound.
Exact distances are computed only for candidates that the bound cannot prune.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.search.tiles import SearchSpec, TilingConfig, search_in_waves
from cartwake.llm.search.vectors import as_matrix, filter_valid_vectors
from cartwake.llm.workers import to_list_array, make_arrow_udf
from cartwake.scratch import materialize_as_parquet

_QUERY_BATCH_SIZE = 64
# Score a shortlist of this many times k vectors first, to upper-bound the k-th nearest distance.
_OVERSAMPLING_FACTOR = 4
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer with a centroid (`centre`) and a `rotation` to one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit residual and its distance from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(radii > 0, radii, 1)[:, None] @ self.rotation, radii

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Encode each vector as packed sign bits, a radius and its cosine with the sign vector."""
        directions, radii = self.directions(as_matrix(vectors))
        codes = np.packbits(directions > 0, axis=1).view(np.int64)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        fields = {
            "code": to_list_array(codes.ravel(), np.full(len(codes), codes.shape[1])),
            "radius": pa.array(radii),
            "alignment": pa.array(np.where(radii > 0, alignments.clip(max=1), 1)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def lower_bounds(
        self, queries: np.ndarray, encoded: pa.Table, confidence: float
    ) -> Iterator[np.ndarray]:
        """For each query, yield lower bounds on its squared distances to the encoded vectors."""
        num_bits = self.rotation.shape[1]
        signs = (
            np.unpackbits(as_matrix(encoded["code"]).view(np.uint8), axis=1).view(
                np.int8
            )
            * 2
            - 1
        )
        signs = signs.astype(np.float32)
        radii = encoded["radius"].to_numpy()
        alignments = encoded["alignment"].to_numpy()
        corrections = 1 / (alignments * math.sqrt(num_bits))
        error_bounds = confidence * np.sqrt((1 / alignments**2 - 1) / (num_bits - 1))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            directions, query_radii = self.directions(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            products = directions.astype(np.float32) @ signs.T
            for product, query_radius in zip(products, query_radii, strict=True):
                max_cosines = product * corrections + error_bounds
                squared_radii_sum = (radii**2 + query_radius**2) * (
                    1 - _ROUNDING_TOLERANCE
                )
                yield squared_radii_sum - 2 * query_radius * radii * max_cosines


@dataclass(frozen=True)
class OneBitIndex:
    """A quantizer and its materialized `rows` of `id`, `vector`, `code`, `radius`, `alignment`."""

    quantizer: Quantizer
    rows: DataFrame


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> OneBitIndex:
    """Build a one-bit index from rows of `id` and `vector`.

    Codes have one bit per dimension, but at least `min_bits`, since more bits tighten the bounds.
    Drops rows rejected by `filter_valid_vectors`, zero vectors, and vectors whose dimension
    differs from the most common one. Empty input gives an empty index.
    """
    valid_vectors = materialize_as_parquet(_filter_nonzero_vectors(vectors))
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    means = (
        valid_vectors.select(F.posexplode("vector")).groupBy("pos").avg("col").collect()
    )

    num_bits = 64 * math.ceil(max(dimensions, min_bits, 1) / 64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dimensions))
    )
    quantizer = Quantizer(np.array([mean for _, mean in sorted(means)]), rotation.T)
    encode_udf = make_arrow_udf(
        vectors.sparkSession,
        quantizer.encode,
        "code array<long>, radius double, alignment double",
    )
    encoded = valid_vectors.withColumn("coded", encode_udf("vector")).select(
        "id", "vector", "coded.*"
    )
    return OneBitIndex(quantizer, materialize_as_parquet(encoded))


def nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 3.0,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find the `k` nearest indexed rows for each (`id`, `vector`) query.

    Returns `query_id`, `rank`, `id` and `score` (the exact Euclidean distance). Ties go to the
    smaller id. Self-matches (same id) are excluded, and if fewer than `k` other rows exist, all
    are returned. Queries that fail the index's validation return no results, as do all queries
    against an empty index. Other columns are ignored.

    A true neighbour is missed only if its estimate is off by more than `confidence` standard
    errors. At the default, the miss rate is at most about 0.1%.
    """
    return _search(
        index, queries, partial(_rerank, index.quantizer, k, confidence), k, tiling
    )


def measure_recall(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 3.0,
    tiling: TilingConfig = TilingConfig(),
) -> float:
    """Return the recall@k of `nearest_neighbours`, or 1 if there are no true neighbours.

    The ground truth is computed by brute force, so pass a representative sample of queries.
    """
    retrieved = nearest_neighbours(index, queries, k, confidence, tiling).select(
        "query_id", "id"
    )
    ground_truth = materialize_as_parquet(
        _search(index, queries, partial(_brute_force_search, k), k, tiling)
    )
    missed = ground_truth.join(retrieved, ["query_id", "id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _search(
    index: OneBitIndex,
    queries: DataFrame,
    search_fn: Callable,
    k: int,
    tiling: TilingConfig,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = materialize_as_parquet(
        _filter_nonzero_vectors(queries).filter(
            F.size("vector") == len(index.quantizer.centre)
        )
    )
    spec = SearchSpec(search_fn, k, "vector", "double", greatest_first=False)
    return search_in_waves(valid_queries, index.rows, spec, tiling)


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.filter(F.exists("vector", lambda component: component != 0))
    )


def _rerank(
    quantizer: Quantizer, k: int, confidence: float, block: pa.Table, shard: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Prune candidates by their lower bounds, then rerank the rest by exact distance.

    Bounds are checked against both the query's threshold (`bar`) and a cutoff derived from an
    oversampled shortlist of the shard.
    """
    ids = shard["id"].to_numpy()
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"]).astype(np.float64)
    all_bounds = quantizer.lower_bounds(queries, shard, confidence)
    query_rows = block.select(["id", "bar"]).to_pylist()
    for row, query, bounds in zip(query_rows, queries, all_bounds, strict=True):
        max_distance = row["bar"]["score"] if row["bar"] else math.inf
        candidates = np.flatnonzero(
            ~(bounds > max_distance * max_distance) & (ids != row["id"])
        )
        if len(candidates) > _OVERSAMPLING_FACTOR * k:
            shortlist = candidates[
                np.argpartition(bounds[candidates], _OVERSAMPLING_FACTOR * k)[
                    : _OVERSAMPLING_FACTOR * k
                ]
            ]
            kth_squared_distance = (
                np.sort(np.linalg.norm(vectors[shortlist] - query, axis=1))[k - 1] ** 2
            )
            candidates = candidates[
                bounds[candidates] <= max(kth_squared_distance, bounds[shortlist].max())
            ]
        yield _exact_top_k(query, ids[candidates], vectors[candidates], k)


def _brute_force_search(
    k: int, block: pa.Table, shard: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["id"].to_numpy()
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"]).astype(np.float64)
    for query_id, query in zip(block["id"].to_pylist(), queries, strict=True):
        is_candidate = ids != query_id
        yield _exact_top_k(query, ids[is_candidate], vectors[is_candidate], k)


def _exact_top_k(
    query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.linalg.norm(vectors - query, axis=1)
    top_k_idx = np.argsort(distances, kind="stable")[:k]
    return ids[top_k_idx], distances[top_k_idx]
