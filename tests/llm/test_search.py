import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cartwake.llm import queries
from cartwake.llm.corpus import table
from cartwake.llm.search.maxscore import Segment, search_top_k
from cartwake.llm.search.one_bit import build_index, measure_recall, nearest_neighbours
from cartwake.llm.search.tiles import SearchSpec, TilingConfig, search_in_waves
from tests.llm.rows import with_clashing_columns
from tests.support.plans import get_physical_plan

VECTOR_SCHEMA = "id long, vector array<float>"
TERM_SCHEMA = "id long, terms map<string, long>"
NAN, INFINITY = float("nan"), float("inf")
WEIGHTS = st.integers(-9, 9) | st.integers(-40, 40) | st.integers(-(2**63), 2**63 - 1)
WEIGHTED_TERMS = st.one_of(
    st.dictionaries(st.integers(0, 7), weights)
    for weights in (st.integers(-4, 4), WEIGHTS)
)


def reference_top_k(query_id, ids, costs, k):
    """Return (query_id, rank, id, cost) for the `k` lowest-cost ids, excluding the query itself."""
    top_indices = [i for i in np.lexsort((ids, costs)) if ids[i] != query_id][:k]
    return [(query_id, rank, ids[i], costs[i]) for rank, i in enumerate(top_indices, 1)]


@pytest.fixture(scope="module")
def embeddings(spark, large_capture):
    arrow_table = table(spark, large_capture, "embeddings").orderBy("vec_id").toArrow()
    return arrow_table["vec_id"].to_numpy(), np.array(
        arrow_table["embedding"].to_pylist()
    )


def test_neighbours_have_high_recall_and_exact_distances(
    spark, large_capture, embeddings
):
    ids, vectors = embeddings
    query_ids = ids[ids % 100 == 0]
    distances = {
        q: np.linalg.norm(vectors - vectors[ids == q], axis=1) for q in query_ids
    }
    ground_truth = {
        (q, row[2])
        for q, costs in distances.items()
        for row in reference_top_k(q, ids, costs, 10)
    }
    result = queries.embedding_neighbours(spark, large_capture).collect()
    assert len(result) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.99 * len(ground_truth)
    exact_distances = [distances[row.query_id][ids == row.vec_id][0] for row in result]
    assert [row.score for row in result] == pytest.approx(exact_distances, rel=1e-12)


def test_lower_bounds_hold_with_high_probability_and_prune_most_vectors(spark):
    vectors = np.random.default_rng(6).normal(3, 1, (3000, 48)).astype(np.float32)
    index = build_index(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    quantized = index.rows.orderBy("id").toArrow()
    bounds = np.array(list(index.quantizer.lower_bounds(vectors[:20], quantized, 3.0)))
    squared_distances = ((vectors[:20, None] - vectors) ** 2).sum(axis=2)
    assert len(quantized["code"][0]) * 64 == 256
    assert (bounds <= squared_distances).mean() > 0.998
    assert (bounds <= np.sort(squared_distances)[:, 10:11]).mean() < 0.1


def test_duplicate_vector_ties_are_broken_by_id_across_tiles(spark):
    vectors = np.random.default_rng(7).normal(size=(600, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    query_df = df.filter("id % 30 = 0")
    result = nearest_neighbours(
        build_index(df), query_df, k=3, tiling=TilingConfig(8, 150)
    )
    costs = np.linalg.norm(vectors - vectors[0], axis=1)
    expected = [
        row
        for q in range(0, 600, 30)
        for row in reference_top_k(q, np.arange(600), costs, 3)
    ]
    assert sorted(result.collect()) == expected
    assert "Broadcast" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_recall_stays_high_across_waves_and_drops_without_error_bounds(spark):
    vectors = np.random.default_rng(9).normal(size=(3000, 64)).astype(np.float32)
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, min_bits=64)
    query_df = df.filter("id % 100 = 0")
    assert measure_recall(index, query_df, tiling=TilingConfig(shard_rows=800)) >= 0.99
    assert measure_recall(index, query_df, confidence=0.0) < 0.9


def test_waves_cover_all_rows_and_grow_geometrically():
    waves = list(TilingConfig().waves(10**11))
    assert len(waves) == 9
    assert [0, *(end for _, end in waves)] == [*(start for start, _ in waves), 1]
    assert list(TilingConfig().waves(0)) == [(0, 1)]


def test_wide_rows_reduce_rows_per_tile():
    tiling = TilingConfig(1000, 1000, values=10_000)
    assert (tiling.blocks(2000, 2000), tiling.blocks(2000, 2000 * 100)) == (2, 20)
    assert [
        tiling.shards(2000, 2000 * 100, requested) for requested in (1, 50, 10**6)
    ] == [20, 50, 320]


def test_tiles_are_distributed_evenly_across_partitions(spark):
    def search_tile(block, shard):
        return [
            (shard["id"].to_numpy()[:1], np.array([TaskContext.get().partitionId()]))
        ]

    df = spark.range(1000).withColumn("terms", F.array("id"))
    spec = SearchSpec(search_tile, 100, "terms", "long", True)
    result = search_in_waves(df.filter("id = 0"), df, spec, TilingConfig(values=64))
    assert sorted(row.score for row in result.collect()) == sorted([*range(8)] * 2)


def test_tile_returns_only_hits_ranked_above_threshold():
    def search_tile(block, shard):
        return [(shard["id"].to_numpy(), np.array([7, 5, 5, 4]))] * block.num_rows

    block = pa.table({"id": [10, 11], "bar": [{"score": 5, "id": 3}, None]})
    hits = SearchSpec(search_tile, 4, "terms", "long", True).hits(
        block, pa.table({"id": [1, 2, 4, 5]})
    )
    assert hits["query_id"].to_pylist() == [10, 10, 11, 11, 11, 11]
    assert hits["id"].to_pylist() == [1, 2, 1, 2, 4, 5]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [NAN, 1.0],
        [-INFINITY, 1.0],
        [None, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [0.0, 1.0]),
        (10, [0.0, 0.5]),
        (11, [3.0, 5.0]),
        (11, [3.0, 5.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [0.0, 1.0])], VECTOR_SCHEMA
    )
    df = with_clashing_columns(df)
    result = nearest_neighbours(build_index(df), df)
    assert sorted(result.collect()) == [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    rows = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(rows), rows).collect() == []


def test_top_scores_of_dense_vectors_match_brute_force(
    spark, large_capture, embeddings
):
    ids, vectors = embeddings
    weights = np.floor(64 * vectors).astype(np.int64)
    top_hits = (
        reference_top_k(q, ids, -weights @ weights[ids == q][0], 20)
        for q in ids[ids % 20 == 0]
    )
    expected = [(*row[:3], -row[3]) for rows in top_hits for row in rows]
    assert (
        sorted(queries.embedding_top_scores(spark, large_capture).collect()) == expected
    )


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(25, 700)])
def test_top_scores_of_sparse_signed_terms_match_brute_force(spark, tiling):
    rng = random.Random(8)

    def random_terms():
        names = (f"t{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 9)))
        return {name: rng.randint(-3, 4) for name in names}

    term_maps = [random_terms() for _ in range(2000)]
    df = spark.createDataFrame(enumerate(term_maps), TERM_SCHEMA)
    expected = []
    for q in range(0, 2000, 20):
        costs = [
            -sum(weight * doc.get(t, 0) for t, weight in term_maps[q].items())
            for doc in term_maps
        ]
        expected += [
            (*row[:3], -row[3]) for row in reference_top_k(q, np.arange(2000), costs, 5)
        ]
    assert (
        sorted(search_top_k(df, df.filter("id % 20 = 0"), 5, tiling).collect())
        == expected
    )


def test_non_essential_terms_are_probed_only_for_competitive_rows(monkeypatch):
    rows = [
        {"id": doc_id, "terms": ["common"], "weights": [1]} for doc_id in range(100)
    ]
    rows[7] |= {"terms": ["common", "rare"], "weights": [1, 10]}
    rows[9] |= {"terms": ["common", "rare"], "weights": [1, 2]}
    probed, original_probe = [], Segment.probe

    def probe_spy(segment, terms, row_indices):
        probed.extend(row_indices)
        return original_probe(segment, terms, row_indices)

    monkeypatch.setattr(Segment, "probe", probe_spy)
    query_batch = pa.record_batch({"terms": [["common", "rare"]], "weights": [[1, 1]]})
    _, ids, scores = Segment(pa.Table.from_pylist(rows)).beating(
        query_batch, np.array([5])
    )
    assert (ids.tolist(), scores.tolist(), probed) == ([7], [11], [7])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(WEIGHTED_TERMS, min_size=1, max_size=12),
    st.lists(
        st.tuples(WEIGHTED_TERMS, WEIGHTS | st.just(-INFINITY)), min_size=1, max_size=4
    ),
)
def test_segment_returns_exactly_the_rows_above_each_threshold(term_maps, query_cases):
    def to_columns(term_maps):
        terms = pa.array([list(terms) for terms in term_maps], pa.list_(pa.int64()))
        weights = pa.array([list(terms.values()) for terms in term_maps], terms.type)
        return {"id": range(len(term_maps)), "terms": terms, "weights": weights}

    query_maps, thresholds = zip(*query_cases, strict=True)
    segment = Segment(pa.table(to_columns(term_maps)))
    result = segment.beating(
        pa.record_batch(to_columns(query_maps)), np.array(thresholds, object)
    )
    scored = (
        (
            query_index,
            doc_id,
            sum(weight * terms.get(term, 0) for term, weight in query.items()),
        )
        for query_index, query in enumerate(query_maps)
        for doc_id, terms in enumerate(term_maps)
    )
    expected = [hit for hit in scored if hit[2] > thresholds[hit[0]]]
    assert list(zip(*(column.tolist() for column in result), strict=True)) == expected


def test_top_k_handles_nulls_duplicate_ids_and_empty_inputs(spark):
    edge_cases = [
        (1, {"a": 2}),
        (1, {"a": 1}),
        (2, {}),
        (3, {"a": None}),
        (4, None),
        (None, {"a": 9}),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*edge_cases, (5, {"a": -1})], TERM_SCHEMA)
    )
    result = search_top_k(df, df.filter("id = 1"))
    assert sorted(result.collect()) == [(1, 1, 2, 0), (1, 2, 3, 0), (1, 3, 5, -2)]
    assert search_top_k(df.filter("id = 2"), df.filter("id = 3")).collect() == [
        (3, 1, 2, 0)
    ]
    assert search_top_k(df.limit(0), df).collect() == []
    assert search_top_k(df, df.limit(0)).collect() == []


def test_large_weights_score_exactly_and_overflow_raises(spark):
    df = spark.createDataFrame(
        [(1, {"a": 2**40 + 1}), (2, {"a": 2**20 + 1})], TERM_SCHEMA
    )
    assert (
        search_top_k(df, df).select("score").collect()
        == [((2**40 + 1) * (2**20 + 1),)] * 2
    )
    with pytest.raises(PythonException, match="OverflowError"):
        search_top_k(df, df.withColumn("id", -df.id)).collect()
