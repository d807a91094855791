"""Exact similarity-join filters that prune pairs without full set comparisons or false negatives.

The prefix filter (Xiao, Wang, Lin and Yu, 2008) joins two sets only on a shingle that could be the
rarest they share. The parity bitmap filter (Sandes, Teodoro and Melo, 2020) then bounds their
symmetric difference. Both run inside one join, so rejected pairs are never materialized.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.workers import to_list_array, make_arrow_udf
from cartwake.operators.skew import stored_lookup
from cartwake.scratch import materialize_as_parquet

BLOCK_NODES = 2048

_PARITY_WORDS = 32


def reach(overlap: Column, size: Column, threshold: Fraction) -> Column:
    """Return the other set's maximum size to meet the Jaccard `threshold`, given `overlap`."""
    scaled_overlap = overlap.cast("long") * (
        threshold.numerator + threshold.denominator
    )
    return F.floor(scaled_overlap / threshold.numerator) - size


def spans_components() -> Column:
    """Return an aggregate that is true if a group has more than one distinct `component`."""
    return (F.min("component") != F.max("component")).alias("spans")


def with_parity_bitmap(nodes: DataFrame) -> DataFrame:
    """Add `parity`: one bit per hash bucket, set if it holds an odd number of `shingles`."""
    parity_udf = make_arrow_udf(
        nodes.sparkSession, _compute_parity_bitmaps, "array<long>"
    )
    return nodes.withColumn("parity", parity_udf("shingles"))


def find_candidate_pairs(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs in materialized rows of `node`, `component`, `shingles` and `parity`.

    Returns `node`, `other`, `component` and `other_component`, for cross-component pairs only.
    For each shingle, a node probes each block for nodes of equal or smaller size. The shingle's
    largest component gets dedicated blocks that its members skip, so they never join each other.
    """
    size = F.col("size")
    prefixes = _prefix_shingles(nodes, threshold)
    is_indexable = F.col("reach") >= size
    postings = stored_lookup(
        prefixes, _plan_blocks(prefixes.filter(is_indexable)), ["shingle"]
    )
    is_major = F.col("component") == F.col("major")
    minor_blocks = F.col("minor_blocks")

    num_probe_blocks = minor_blocks + F.when(is_major, 0).otherwise(
        F.col("major_blocks")
    )
    can_match = _passes_size_filter(
        size, F.col("reach"), F.col("least_size"), F.col("greatest_reach")
    )
    probe_blocks = F.explode(F.sequence(F.lit(0), num_probe_blocks - 1)).alias("block")
    probes = materialize_as_parquet(
        postings.filter(can_match & (num_probe_blocks > 0)).select(
            *prefixes.columns, probe_blocks
        )
    )

    node_hash = F.xxhash64("node")
    major_block = F.when(is_major, minor_blocks + F.pmod(node_hash, "major_blocks"))
    index_block = major_block.otherwise(F.pmod(node_hash, minor_blocks)).alias("block")
    join_keys = ["shingle", "block"]
    index = postings.filter(is_indexable).select(*prefixes.columns, index_block)
    index = index.join(probes.select(*join_keys).distinct(), join_keys, "left_semi")

    # Unpack bitmap words into non-null columns to keep the generated code small enough to compile.
    words = (
        F.coalesce(F.get("parity", n), F.lit(0)).alias(f"w{n}")
        for n in range(_PARITY_WORDS)
    )
    bitmaps = nodes.select("node", *words)
    a = probes.join(bitmaps, "node").alias("a")
    b = index.join(bitmaps, "node").alias("b")
    pairs = a.join(b, join_keys).filter(
        (F.col("a.component") != F.col("b.component"))
        & _passes_size_filter(*map(F.col, ("a.size", "a.reach", "b.size", "b.reach")))
        & (reach(_overlap_upper_bound(), F.col("a.size"), threshold) >= F.col("b.size"))
    )
    candidates = pairs.select("a.node", "b.node", "a.component", "b.component")
    return candidates.toDF("node", "other", "component", "other_component")


def _prefix_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's shingles that could be the rarest it shares with a near duplicate.

    A pair's overlap is limited to that shingle and the more frequent ones, which caps the other
    set's size at `reach`. Shingles found in only one component are ignored. A document that shares
    only boilerplate with others therefore has no prefix shingles.
    """
    with_size = nodes.withColumn("size", F.size("shingles").cast("long"))
    postings = with_size.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), spans_components()
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    size_limit = reach(F.row_number().over(frequency_window), F.col("size"), threshold)
    ranked = stored_lookup(
        postings, frequencies.filter("spans"), ["shingle"]
    ).withColumn("reach", size_limit)
    is_prefix = (
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return materialize_as_parquet(ranked.filter(is_prefix).drop("count", "spans"))


def _plan_blocks(postings: DataFrame) -> DataFrame:
    """Compute each shingle's largest (`major`) component, block counts and size filter bounds."""
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    return component_stats.groupBy("shingle").agg(
        F.max_by("component", "count").alias("major"),
        F.ceil(F.max("count") / BLOCK_NODES).alias("major_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK_NODES).alias("minor_blocks"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )


def _passes_size_filter(
    size: Column, limit: Column, other_size: Column, other_limit: Column
) -> Column:
    """Return whether the other set is no larger and each set is within the other's size limit."""
    return size.between(other_size, other_limit) & (other_size <= limit)


def _overlap_upper_bound() -> Column:
    """Bound the overlap of `a` and `b`: each differing parity bit implies an unshared shingle."""
    bit_counts = (f"bit_count(a.w{n} ^ b.w{n})" for n in range(_PARITY_WORDS))
    return F.expr(f"(a.size + b.size - ({' + '.join(bit_counts)})) div 2")


def _compute_parity_bitmaps(sets: pa.Array) -> pa.Array:
    num_bits = 64 * _PARITY_WORDS
    buckets = (
        pc.list_parent_indices(sets).to_numpy() * num_bits
        + sets.flatten().to_numpy() % num_bits
    )
    is_odd = np.bincount(buckets, minlength=len(sets) * num_bits) % 2 == 1
    return to_list_array(
        np.packbits(is_odd).view(np.int64), np.full(len(sets), _PARITY_WORDS)
    )
