from collections import defaultdict
from itertools import pairwise

import pytest

from cartwake.operators import graphs
from cartwake.schemas import LONG, TEXT
from tests.support.plans import even_shuffles
from tests.support.rows import make_df, values
from tests.support.walks import compute_pagerank

EDGE_COLUMNS = {"source": TEXT, "target": TEXT, "weight": LONG}


def make_nodes_df(spark, nodes):
    return make_df(spark, [(node,) for node in nodes], {"node": TEXT})


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param({}, id="no links"),
        pytest.param(
            {
                ("", "a"): 9,
                ("", "b"): 1,
                ("", "c"): 2,
                ("a", ""): 1,
                ("a", "b"): 3,
                ("b", ""): 1,
            },
            id="a hub, a dead end and an island",
        ),
    ],
)
def test_page_rank_matches_exact_solution(spark, weights):
    nodes = ["", "a", "b", "c", "island"]
    edges = make_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_COLUMNS
    )
    scores = dict(values(graphs.page_rank(make_nodes_df(spark, nodes), edges)))
    assert scores == pytest.approx(compute_pagerank(nodes, weights), rel=1e-7)


def test_splitting_hub_edges_does_not_change_results(spark, split_small_groups):
    spokes = [f"p{i}" for i in range(60)]
    weights = {("hub", spoke): len(spoke) for spoke in spokes} | {("p0", "hub"): 1}
    nodes = make_nodes_df(spark, ["hub", *spokes])
    edges = make_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_COLUMNS
    )
    scores = dict(values(graphs.page_rank(nodes, edges)))
    assert scores == pytest.approx(
        compute_pagerank(["hub", *spokes], weights), rel=1e-7
    )
    assert values(graphs.hop_counts(nodes, edges, "p0"), "hops") == [0, 1, *[2] * 59]


def test_hop_counts_follow_shortest_directed_paths(spark):
    chain = [f"p{depth}" for depth in range(30)]
    edges = [
        *pairwise(chain),
        ("p0", "side"),
        ("p7", "side"),
        ("p9", "p0"),
        ("upstream", "p0"),
    ]
    nodes = make_nodes_df(spark, [*chain, "side", "upstream"])
    hops = graphs.hop_counts(
        nodes, make_df(spark, [(*edge, 1) for edge in edges], EDGE_COLUMNS), "p0"
    )
    chain_hops = {node: depth for depth, node in enumerate(chain)}
    assert dict(values(hops)) == {**chain_hops, "side": 1, "upstream": None}


def test_hop_counts_are_null_when_origin_is_not_in_graph(spark):
    hops = graphs.hop_counts(
        make_nodes_df(spark, "ab"), make_df(spark, [("a", "b", 1)], EDGE_COLUMNS), "/"
    )
    assert values(hops) == [("a", None), ("b", None)]


def test_connected_components_handles_long_chain_and_star(spark):
    chain = [f"c{n}" for n in range(200)]
    star = [f"s{n}" for n in range(50)]
    edges = [*pairwise(chain), *((leaf, "s0") for leaf in star), ("x", "y"), ("y", "x")]
    labelled = graphs.connected_components(
        make_df(spark, edges, {"source": TEXT, "target": TEXT})
    )
    components = defaultdict(list)
    for node, label in values(labelled):
        components[label].append(node)
    assert sorted(components.values()) == [sorted(chain), sorted(star), ["x", "y"]]
    assert all(label in members for label, members in components.items())


def test_hub_edge_contraction_is_balanced_across_tasks(spark):
    edges = spark.range(1, 3001).selectExpr(
        "id AS source", "if(id % 3 = 0, -id, 0) AS target"
    )
    with even_shuffles(spark):
        sizes = (
            graphs.connected_components(edges).groupBy("component").count().collect()
        )
    assert sorted(size for _, size in sizes) == [2] * 1000 + [2001]
