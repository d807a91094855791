"""Graph algorithms implemented with joins and aggregations.

Nodes have a `node` column; edges have `source` and `target` columns. Adjacency lists are never
collected into one row, and iterations truncate lineage by writing to shared scratch storage.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.skew import SaltedJoin, lookup
from cartwake.scratch import materialize_as_parquet, materialize
from cartwake.session import rebind_to_session, get_shuffle_partitions, clone_session

_LINKS_PER_TASK = 50_000
_STEPS_PER_PLAN = 12
_RELABELLED_COL = "_relabelled"


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank `score` of each node. Scores sum to 1.

    With probability `damping` the random walk follows an edge in proportion to its `weight`;
    otherwise, and from dangling nodes, it teleports to a random node. At each checkpoint, scores
    are rescaled so teleports contribute exactly 1 per node, which avoids a global sum in the
    iterations between checkpoints. Stops once no score's relative change exceeds `tolerance`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("chance")
    )
    teleport_prob = F.when(F.isnull("total"), 1.0).otherwise(1 - damping)
    self_loops = (
        _self_loops(nodes)
        .join(out_weights, "source", "left")
        .withColumn("jump_chance", teleport_prob)
    )

    score = F.col("score")
    step_aggs = {
        "score": 1 + F.coalesce(F.sum(score * F.col("chance")), F.lit(0.0)),
        "before": F.max(F.when(F.isnotnull("jump_chance"), score)),
        "jumping": F.max("jump_chance"),
    }
    iteration_stats = [
        F.max(F.abs(1 - F.col("before") / score)),
        F.avg(score * F.col("jumping")),
    ]
    state = nodes.withColumn("score", F.lit(1.0))
    teleport_mass = 1 - damping
    with _graph_stepper(
        transitions.unionByName(self_loops.drop("total"), allowMissingColumns=True)
    ) as propagate:
        while True:
            state = propagate(
                state.select("node", (score / teleport_mass).alias("score")), step_aggs
            )
            max_change, teleport_mass, total = state.agg(
                *iteration_stats, F.sum(score)
            ).first()
            if max_change is None or max_change <= tolerance:
                return state.select("node", (score / total).alias("score"))


def hop_counts(nodes: DataFrame, edges: DataFrame, origin: str) -> DataFrame:
    """Add `hops`, the shortest path length from `origin` to each node, or null if unreachable."""
    step_aggs = {
        "hops": F.min(F.col("hops") + (F.col("source") != F.col("target")).cast("int"))
    }
    visited = nodes.filter(F.col("node") == origin).withColumn("hops", F.lit(0))
    with _graph_stepper(
        edges.select("source", "target").union(_self_loops(nodes))
    ) as propagate:
        for depth in count(_STEPS_PER_PLAN, _STEPS_PER_PLAN):
            visited = propagate(visited, step_aggs)
            if visited.filter(F.col("hops") == depth).isEmpty():
                break
    return nodes.join(visited, "node", "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, identified by a member node.

    Each iteration merges every node into its minimum-hash neighbour and relabels the remaining
    edges. A new hash seed shrinks any graph, even a long chain, by a constant factor (randomised
    contraction: Bögeholz, Brand and Todor, 2020). Using each seed twice collapses any star graph.
    """
    contractions = []
    for iteration in count():
        edges = materialize_as_parquet(_to_undirected(edges))
        if contractions and edges.isEmpty():
            break
        representatives = materialize(_min_hash_neighbours(edges, seed=iteration // 2))
        salted_join = SaltedJoin(
            edges.select(F.col("source").alias(_RELABELLED_COL)), [_RELABELLED_COL]
        )
        edges = _relabel(edges, ["source", "target"], representatives, salted_join)
        contractions.append((representatives, salted_join))

    labels, _ = contractions.pop()
    for representatives, salted_join in reversed(contractions):
        labels = _relabel(representatives, ["component"], labels, salted_join)
    return labels


@contextmanager
def _graph_stepper(
    moves: DataFrame,
) -> Iterator[Callable[[DataFrame, dict[str, Column]], DataFrame]]:
    """Yield a function that propagates node state along the edges in `moves` for several steps.

    Each step joins the state to the outgoing edges and aggregates by target. The edges are
    partitioned and cached once, with high-degree nodes salted, so only the state is shuffled.
    """
    moves = materialize_as_parquet(moves)
    caller_session = moves.sparkSession
    graph_session = _fixed_shuffle_session(moves.sparkSession, moves.count())
    moves = rebind_to_session(graph_session, moves)
    salted_join = SaltedJoin(moves, ["source"])
    cached_edges = salted_join.spread(moves).repartition(*salted_join.keys).persist()

    def propagate(state: DataFrame, step_aggs: dict[str, Column]) -> DataFrame:
        aggregates = [expr.alias(name) for name, expr in step_aggs.items()]
        state = rebind_to_session(graph_session, state).withColumnRenamed(
            "node", "source"
        )
        for _ in range(_STEPS_PER_PLAN):
            outgoing = (
                salted_join.copied(state)
                .hint("shuffle_hash")
                .join(cached_edges, salted_join.keys)
            )
            state = outgoing.groupBy(F.col("target").alias("source")).agg(*aggregates)
        return rebind_to_session(
            caller_session, materialize(state.withColumnRenamed("source", "node"))
        )

    try:
        yield propagate
    finally:
        cached_edges.unpersist()


def _fixed_shuffle_session(spark: SparkSession, num_edges: int) -> SparkSession:
    """Clone the session with shuffle partitions sized from the edge count.

    Adaptive execution is disabled because replanning each step costs more than running it.
    """
    num_partitions = min(
        max(math.ceil(num_edges / _LINKS_PER_TASK), 1), get_shuffle_partitions(spark)
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Lets all steps share one compiled class.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return clone_session(spark, settings)


def _self_loops(nodes: DataFrame) -> DataFrame:
    """Build self-loops so that nodes without incoming edges stay in the state."""
    return nodes.select(F.col("node").alias("source"), F.col("node").alias("target"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge))
    ).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(str(seed)), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    min_hash_node = F.min(F.least(*hashed_endpoints))["node"]
    return edges.groupBy(F.col("source").alias("node")).agg(
        min_hash_node.alias("component")
    )


def _relabel(
    df: DataFrame, columns: list[str], labels: DataFrame, salted_join: SaltedJoin
) -> DataFrame:
    """Replace the node IDs in `columns` with their labels, leaving unlabelled nodes unchanged.

    The original IDs are kept until all joins finish so a hot key's rows hash to different salts.
    """
    joined, replacements = df, {}
    for column in columns:
        label_lookup = labels.toDF(_RELABELLED_COL, f"_{column}")
        joined = salted_join.join(
            joined.withColumn(_RELABELLED_COL, F.col(column)), label_lookup, "left"
        )
        replacements[column] = F.coalesce(f"_{column}", column)
    return joined.withColumns(replacements).select(*df.columns)
