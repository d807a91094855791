"""A leaderboard of the top pages by event count."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.clock import add_duration
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import tumbling
from cartwake.operators.selection import top_n_per_group
from cartwake.schemas import TIMESTAMP, INT, LONG, TEXT, TableSpec
from cartwake.sources.feeds import Feed
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out, with_transform

TABLE = TableSpec(
    "trending_pages",
    {
        "window_start": TIMESTAMP,
        "place": INT,
        "page": TEXT,
        "events": LONG,
        "previous_events": LONG,
    },
    time_column="window_start",
    key=("window_start", "place"),
)
_PAGE_COUNTS = TableSpec(
    "page_counts",
    {"window_start": TIMESTAMP, "page": TEXT, "events": LONG},
    time_column="window_start",
    key=("window_start", "page"),
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    places: int = 10,
    width: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Start a query that tracks each window's top pages and their counts in the previous window.

    The table is keyed by window and rank, so the upsert overwrites a row when another page takes
    that rank. Each batch is added to a state table of counts, so late events are never dropped.
    """
    page_counts = warehouse.keyed("state", _PAGE_COUNTS)

    def refresh_leaderboard(updates: DataFrame, batch_name: str) -> None:
        period = Period.around(updates, "window_start", width)
        leaderboard = rank_pages(
            page_counts.read(updates.sparkSession, period), places, width
        )
        current_and_next_starts = F.array(
            "window_start", add_duration("window_start", width)
        )
        affected_windows = updates.select(
            F.explode(current_and_next_starts).alias("window_start")
        ).distinct()
        warehouse.gold(TABLE).upsert(
            leaderboard.join(affected_windows, "window_start", "left_semi"), batch_name
        )

    events = decode_cleaned(read_messages(spark, source, options), [])
    aggregate_batch = partial(
        tumbling, keys=["page"], measures={"events": F.count("*")}, width=width
    )
    sink = with_transform(
        aggregate_batch, fan_out(page_counts.add, refresh_leaderboard)
    )
    return start_query(TABLE.name, events, sink, options)


def rank_pages(page_counts: DataFrame, places: int, width: timedelta) -> DataFrame:
    """Return each window's top pages with their previous window's count, breaking ties by page."""
    top_pages = top_n_per_group(
        page_counts, ["window_start"], [F.desc("events"), "page"], places
    )
    previous_counts = page_counts.select(
        add_duration("window_start", width).alias("window_start"),
        "page",
        F.col("events").alias("previous_events"),
    )
    return top_pages.join(previous_counts, ["window_start", "page"], "left").fillna(
        {"previous_events": 0}
    )
