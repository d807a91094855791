"""Recommend product pages that a user has not seen yet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import timestamp_literal
from cartwake.functions.pages import page_section
from cartwake.operators.ordered import group_total, scan_groups, running_sum
from cartwake.operators.selection import top_n_per_group
from cartwake.operators.skew import lookup
from cartwake.scratch import materialize

# Sentinel section containing every product. Real section names never contain a "?".
_GLOBAL_SECTION = "?"
_RANK_BLOCK_SIZE = 1024


def recommend_products(
    events: DataFrame, cutoff: datetime, count: int = 10, prior: float = 4.0
) -> DataFrame:
    """Return the top unseen products for each user with a product interaction before `cutoff`.

    Products are pages with add-to-cart events. The model weights each section by the number of its
    products the user has seen, smoothed with `prior` pseudo-counts of global popularity, then
    weights each product by its share of the section's audience.

    Candidate generation avoids a cross join of users and products. All users share one ranking
    within a section, so the top `count` unseen products are among its first `count` + n, where n is
    the number the user has seen. The same bound on the global ranking covers unvisited sections.
    The results are therefore exact, and the number of candidates is linear in the input size.
    """
    history = events.filter(F.col("event_ts") < timestamp_literal(cutoff))
    interactions = materialize(
        history.groupBy("user_id", "page").agg(
            F.bool_or(E.is_event_type(E.ADD_TO_CART)).alias("carted")
        )
    )
    page_stats = interactions.groupBy("page").agg(
        F.count("*").alias("fans"), F.bool_or("carted").alias("sold")
    )
    products = materialize(page_stats.filter("sold").drop("sold"))
    seen_products = materialize(
        lookup(interactions.drop("carted"), products.select("page"), ["page"])
    )

    section_counts = (
        _explode_sections(seen_products)
        .groupBy("user_id", "section")
        .agg(F.count("*").alias("known"))
    )
    candidate_ranks = _explode_ranks(
        materialize(section_counts), F.col("known") + count - 1
    )
    candidates = lookup(
        candidate_ranks, _rank_products_by_section(products), ["section", "rank"]
    )

    total_interactions = products.agg(F.sum("fans")).first()[0]
    section_affinity = F.when(F.col("section") == _GLOBAL_SECTION, 0).otherwise(
        F.col("known")
    )
    score = F.col("fans") * (
        section_affinity / F.col("section_fans") + prior / F.lit(total_interactions)
    )
    scored = (
        candidates.groupBy("user_id", "page")
        .agg(F.max(score).alias("score"))
        .join(seen_products, ["user_id", "page"], "left_anti")
    )
    recommendations = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "page"], count
    )
    return recommendations.select("user_id", "place", "page")


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode rows over `rank` 0 to `max_rank`, in blocks to avoid huge arrays for crawlers."""
    blocks = df.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANK_BLOCK_SIZE)))
    )
    block_end = F.least(F.col("rank") + _RANK_BLOCK_SIZE - 1, max_rank)
    return blocks.withColumn("rank", F.explode(F.sequence("rank", block_end)))


def _explode_sections(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "section", F.explode(F.array(page_section("page"), F.lit(_GLOBAL_SECTION)))
    )


def _rank_products_by_section(products: DataFrame) -> DataFrame:
    """Rank products within each section by descending user count, starting at 0."""
    return scan_groups(
        _explode_sections(products).withColumn("obscurity", -F.col("fans")),
        ["section"],
        ["obscurity", "page"],
        rank=running_sum(F.lit(1)),
        section_fans=group_total(F.col("fans")),
    )
