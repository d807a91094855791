"""Navigation report entry points that read from a capture folder."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.navigation import paths, site_graph
from cartwake.sources import capture


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transitions from each page to the next page viewed."""
    return paths.transitions(capture.events(spark, folder))


def top_paths_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most common three-page paths that end in a purchase."""
    return paths.paths_to_purchase(capture.events(spark, folder))


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return entry, exit and bounce counts per page."""
    return paths.entries_and_exits(capture.events(spark, folder))


def page_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return dwell times per page."""
    return paths.dwell_times(capture.events(spark, folder))


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often a search is followed by another page, a repeat search or a session exit."""
    return paths.after_searches(capture.events(spark, folder))


def co_viewed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of pages viewed in the same sessions, with their lift."""
    return site_graph.related_pages(capture.events(spark, folder))


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PageRank of each page in the navigation graph."""
    return site_graph.page_importance(capture.events(spark, folder))


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest path length from the home page to each page."""
    return site_graph.click_depths(capture.events(spark, folder))
