"""Summaries of producer-assigned sessions and of visits derived from inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import floor_time
from cartwake.functions.draws import uniform
from cartwake.operators.intervals import sessionize_intervals
from cartwake.operators.skew import lookup
from cartwake.schemas import TIMESTAMP, LONG, TEXT, TOTAL_MONEY, TableSpec
from cartwake.scratch import materialize
from cartwake.sources.tables import DatePartitionedTable
from cartwake.sources.warehouse import Warehouse

_FIRST_EVENT_COLUMNS = ("user_id", "device", "country", "utm_source")
SESSIONS = TableSpec(
    "sessions",
    {
        **dict.fromkeys(
            ("session_id", *_FIRST_EVENT_COLUMNS, "entry_page", "exit_page"), TEXT
        ),
        **dict.fromkeys(("started_at", "ended_at"), TIMESTAMP),
        **dict.fromkeys(
            ("events", "pages", "page_views", "add_to_carts", "purchases"), LONG
        ),
        "revenue": TOTAL_MONEY,
    },
    time_column="started_at",
    key=("session_id",),
)


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with first-event attributes, time range, counts and revenue.

    All aggregates combine map-side, so very large sessions add no skew overhead. Distinct pages
    are counted separately to keep the wide columns out of that finer-grained shuffle.
    """
    by_session = events.groupBy("session_id")
    totals = by_session.agg(
        F.min(E.position(*_FIRST_EVENT_COLUMNS, "page")).alias("first"),
        F.max(E.position("page")).alias("last"),
        F.count("*").alias("events"),
        E.count_event_type(E.PAGE_VIEW).alias("page_views"),
        E.count_event_type(E.ADD_TO_CART).alias("add_to_carts"),
        E.count_event_type(E.PURCHASE).alias("purchases"),
        E.exact_revenue().alias("revenue"),
    )
    boundary_cols = {
        **{name: F.col("first")[name] for name in _FIRST_EVENT_COLUMNS},
        "entry_page": F.col("first.page"),
        "exit_page": F.col("last.page"),
        "started_at": F.col("first.event_ts"),
        "ended_at": F.col("last.event_ts"),
    }
    page_counts = by_session.agg(F.count_distinct("page").alias("pages"))
    return (
        totals.withColumns(boundary_cols)
        .join(page_counts, "session_id")
        .select(*SESSIONS.columns)
    )


def store_sessions(events: DataFrame, warehouse: Warehouse) -> DatePartitionedTable:
    """Rebuild the session table, partitioned by start date."""
    table = warehouse.dated("marts", SESSIONS)
    table.replace_dates(summarise_sessions(events))
    return table


def visits(events: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessionize each user's events into numbered visits, splitting on gaps longer than `pause`."""
    bucket_keys = ["user_id", "slot"]
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    session_buckets = materialize(
        events.groupBy(
            "user_id", floor_time("event_ts", pause).alias("slot"), "session_id"
        ).agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("events"),
            E.revenue().alias("revenue"),
        )
    )
    user_buckets = session_buckets.groupBy(*bucket_keys).agg(*time_range_aggs)
    visit_ids = sessionize_intervals(
        user_buckets, "user_id", "started_at", "ended_at", pause
    )
    sessionized = lookup(
        session_buckets,
        visit_ids.select(*bucket_keys, F.col("stretch").alias("visit")),
        bucket_keys,
    )
    return sessionized.groupBy("user_id", "visit").agg(
        *time_range_aggs,
        F.sum("events").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        E.sum_money("revenue").alias("revenue"),
    )


def sample_sessions(events: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample about `rate` of the sessions, keeping all their events to preserve funnels and paths.

    Sampling hashes the session ID, so it needs no shuffle and is deterministic across runs.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    return events.filter(uniform(seed, "sample", "session_id") < rate)
