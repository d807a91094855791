"""Build connected components from LSH buckets without enumerating all pairs in a bucket.

Each bucket member is first compared with the bucket's hub (its most central node), which connects
a cluster of near duplicates in linear time. This resolves most buckets: their non-hub members are
now in one component, so additional edges would have no effect. Members of unresolved buckets go
through exact filters that keep the cross-component pairs that can still meet the threshold. The
resulting components equal or contain those from verifying every pair in every bucket.

Joins on a bucket, hub or component are salted, so a cluster of any size is spread across tasks.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.dedup.filters import (
    find_candidate_pairs,
    reach,
    spans_components,
    with_parity_bitmap,
)
from cartwake.operators.graphs import connected_components
from cartwake.operators.skew import SaltedJoin, lookup, prefilter_by_keys, stored_lookup
from cartwake.scratch import materialize_as_parquet


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Explode (`node`, `bands`) rows into (`band`, `node`) rows for buckets with multiple nodes.

    A node's `centrality` is the total size of its shared buckets. It is highest for the text that
    is most similar to the others.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_buckets = node_bands.groupBy("band").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize_as_parquet(
        stored_lookup(node_bands, shared_buckets, ["band"]).select(
            "band", "node", centrality
        )
    )


def assign_components(
    bucket_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign a `component` label to each node in `sets`, a table of `node` and `shingles`."""
    hub = F.max(F.struct("centrality", "node"))["node"].alias("other")
    hubs = bucket_members.groupBy("band").agg(hub)
    bucket_join = SaltedJoin(bucket_members, ["band"], stored=True)
    hub_pairs = materialize_as_parquet(
        bucket_join.join(bucket_members, hubs).filter(F.col("node") != F.col("other"))
    )
    edges = _verified(hub_pairs.select("node", "other"), sets, threshold)
    labels = _merge_components(
        sets.select("node", F.col("node").alias("component")), edges, "node", "other"
    )

    labelled_pairs = hub_pairs.join(labels, "node")
    unresolved_buckets = (
        labelled_pairs.groupBy("band").agg(spans_components()).filter("spans")
    )
    unresolved_nodes = materialize_as_parquet(
        labels.join(
            bucket_join.join(hub_pairs, unresolved_buckets, "left_semi"),
            "node",
            "left_semi",
        )
    )
    unresolved_sets = materialize_as_parquet(
        with_parity_bitmap(
            prefilter_by_keys(sets, unresolved_nodes, ["node"]).join(
                unresolved_nodes, "node"
            )
        )
    )
    edges = _verified(
        find_candidate_pairs(unresolved_sets, threshold),
        unresolved_sets.select("node", "shingles"),
        threshold,
    )
    return _merge_components(labels, edges, "component", "other_component")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets `threshold`."""
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    pairs = materialize_as_parquet(pairs.distinct())
    pairs_with_shingles = SaltedJoin(pairs, ["other"]).join(
        lookup(pairs, sets, ["node"]), other_sets
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_similar = reach(overlap, F.size("shingles"), threshold) >= F.size(
        "other_shingles"
    )
    return materialize_as_parquet(
        pairs_with_shingles.filter(is_similar).select(*pairs.columns)
    )


def _merge_components(
    labels: DataFrame, edges: DataFrame, *endpoint_cols: str
) -> DataFrame:
    """Merge the components connected by `edges`, whose `endpoint_cols` hold component ids."""
    if edges.isEmpty():
        return labels
    merged_components = connected_components(
        edges.select(*endpoint_cols).toDF("source", "target")
    )
    label_mapping = merged_components.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = lookup(labels, label_mapping, ["component"], "left")
    return materialize_as_parquet(
        joined.select("node", F.coalesce("merged", "component").alias("component"))
    )
