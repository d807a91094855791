"""Site graph analysis, with viewed pages as nodes and page transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.operators import graphs
from cartwake.operators.pairs import find_frequent_pairs
from cartwake.plans.navigation.paths import get_page_transitions
from cartwake.scratch import materialize

HOME_PAGE = "/"


def page_importance(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for every viewed page, with edges weighted by transition count."""
    return graphs.page_rank(*_build_page_graph(events), damping).withColumnRenamed(
        "node", "page"
    )


def click_depths(events: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Return the minimum hop count from `home` to every viewed page, or null if unreachable."""
    return graphs.hop_counts(*_build_page_graph(events), home).toDF("page", "depth")


def related_pages(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return pairs of pages viewed together in at least `min_sessions` sessions.

    `lift` is the ratio of observed co-occurrence to that expected under independence.
    """
    views = events.filter(E.is_event_type(E.PAGE_VIEW)).select("session_id", "page")
    return find_frequent_pairs(views.toDF("basket", "item"), min_sessions).toDF(
        "page_a", "page_b", "sessions", "sessions_a", "sessions_b", "lift"
    )


def _build_page_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    transition_counts = (
        get_page_transitions(events).groupBy("from_page", "to_page").count()
    )
    edges = materialize(transition_counts.toDF("source", "target", "weight"))
    nodes = edges.select(F.col("target").alias("node")).distinct()
    return nodes, edges.filter(F.col("source") != F.col("target"))
