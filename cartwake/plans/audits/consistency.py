"""Audits of stored tables against the rules that reports rely on."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import MINUTE, floor_time, utc_date
from cartwake.functions.events import sum_money
from cartwake.operators.metrics import (
    DISTINCT_COUNT_RSD,
    DISTINCT_COUNT_COLUMNS,
    DEVICES,
    FUNNEL,
    PAGES,
    get_latest_snapshots,
    funnel,
)

_SESSION_INVARIANT_COLUMNS = {
    "user_id": "users",
    "device": "devices",
    "country": "countries",
    "utm_source": "sources",
}


def compute_snapshot_overcount(device_log: DataFrame) -> DataFrame:
    """Per day, device and country: the sum over all snapshots beside the true total."""
    minutes = get_latest_snapshots(
        device_log,
        DEVICES,
        F.count("*").alias("snapshots"),
        F.sum("event_count").alias("summed_events"),
        F.sum("revenue").alias("summed_revenue"),
    )
    days = minutes.groupBy(
        utc_date("window_start").alias("day"), *DEVICES.dimensions
    ).agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("*").alias("minutes"),
        F.sum("summed_events").alias("summed_events"),
        F.sum("event_count").alias("true_events"),
        sum_money("summed_revenue").alias("summed_revenue"),
        sum_money("revenue").alias("true_revenue"),
    )
    return days.withColumn("inflation", F.try_divide("summed_events", "true_events"))


def session_conflicts(events: DataFrame) -> DataFrame:
    """List sessions with more than one user, device, country or source. Nulls do not count.

    Most sessions have one combination of the four, so events are reduced to combinations before
    the four distinct counts multiply the rows.
    """
    combinations = events.groupBy("session_id", *_SESSION_INVARIANT_COLUMNS).count()
    sessions = combinations.groupBy("session_id").agg(
        F.sum("count").alias("events"),
        *(
            F.count_distinct(name).alias(plural)
            for name, plural in _SESSION_INVARIANT_COLUMNS.items()
        ),
    )
    return sessions.filter(F.greatest(*_SESSION_INVARIANT_COLUMNS.values()) > 1)


def reconcile_funnel(
    events: DataFrame, funnel_log: DataFrame, writer: Sequence[str] = ()
) -> DataFrame:
    """List the minutes in which the funnel disagrees with the event table, and by how much.

    A positive figure is missing from the funnel, as late events are. A negative one was counted
    too often, as redelivered events are. Such minutes are the ones to rebuild. If several writers
    each log their own share of the traffic, `writer` names the columns that tell them apart.
    """
    share = replace(
        FUNNEL, snapshots=replace(FUNNEL.snapshots, key=("window_start", *writer))
    )
    counted = get_latest_snapshots(funnel_log, share).drop(*writer)
    ledger = funnel(events).unionByName(
        counted.withColumns({name: -F.col(name) for name in FUNNEL.measures})
    )
    gaps = {
        f"missing_{name}": sum_money(name) if name == FUNNEL.money else F.sum(name)
        for name in FUNNEL.measures
    }
    minutes = ledger.groupBy("window_start").agg(
        *(gap.alias(name) for name, gap in gaps.items())
    )
    return minutes.filter(F.greatest(*(F.col(name) != 0 for name in gaps)))


def audience_errors(
    events: DataFrame, audience_error: float = DISTINCT_COUNT_RSD
) -> DataFrame:
    """Measure the page metrics' estimated audiences against exact counts, to choose a precision.

    Groups are banded by their true size: from 1, from 10, from 100 and so on. Errors are relative
    to the true size, and `bias` is their mean with its sign.
    """
    ids = F.map_from_arrays(
        F.lit(list(DISTINCT_COUNT_COLUMNS)), F.array(*DISTINCT_COUNT_COLUMNS.values())
    )
    minute = floor_time("event_ts", MINUTE).alias("window_start")
    members = events.select(
        minute, *PAGES.dimensions, F.explode(ids).alias("measure", "id")
    )
    groups = members.distinct().groupBy(*PAGES.serving.key, "measure")
    size = F.count("id")
    errors = groups.agg(
        F.pow(10, F.length(size.cast("string")) - 1).cast("long").alias("size_from"),
        (F.approx_count_distinct("id", audience_error) / size - 1).alias("error"),
    )
    return errors.groupBy("measure", "size_from").agg(
        F.count("*").alias("groups"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mean_error"),
        F.max(F.abs("error")).alias("worst_error"),
    )
