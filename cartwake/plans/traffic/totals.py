"""Traffic totals for every combination of dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import utc_date
from cartwake.schemas import TOTAL_MONEY

_DIMENSIONS = ("day", "device", "country", "utm_source")
_COUNT_COLUMNS = ("events", "page_views", "purchases")


def cube(events: DataFrame) -> DataFrame:
    """Compute dashboard totals for all 16 grouping sets of day, device, country and source.

    A rolled-up dimension is null and has its bit set in `level`; day is the most significant bit.

    Exact distinct session counts would normally shuffle every session ID 16 times. Most sessions
    fall in a single cube cell, so their counts are additive; only multi-cell sessions keep IDs.
    """
    dimension_cols = (E.labelled(name) for name in _DIMENSIONS[1:])
    session_cells = events.groupBy(
        utc_date("event_ts").alias("day"), *dimension_cols, "session_id"
    ).agg(
        F.count("*").alias("events"),
        E.count_event_type(E.PAGE_VIEW).alias("page_views"),
        E.count_event_type(E.PURCHASE).alias("purchases"),
        E.revenue().alias("revenue"),
    )
    # Window partitions are bounded: a session has at most one row per finest-grained cube cell.
    is_multi_cell = F.count("*").over(Window.partitionBy("session_id")) > 1
    sum_aggs = [F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "revenue")]
    cells = (
        session_cells.withColumn("roaming", F.when(is_multi_cell, F.col("session_id")))
        .groupBy(*_DIMENSIONS, "roaming")
        .agg(F.count_if(F.isnull("roaming")).alias("settled"), *sum_aggs)
    )
    cube_totals = cells.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        (F.sum("settled") + F.count_distinct("roaming")).alias("sessions"),
        *sum_aggs,
    )
    return cube_totals.select(
        "level",
        *_DIMENSIONS,
        "events",
        "sessions",
        "page_views",
        "purchases",
        F.col("revenue").cast(TOTAL_MONEY),
        E.ratio_or_zero("purchases", "page_views").alias("cvr"),
    )
