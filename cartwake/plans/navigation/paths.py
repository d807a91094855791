"""Path analysis of page views within sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import seconds_between, utc_date
from cartwake.operators.ordered import (
    previous_non_null,
    scan_groups,
    with_recent_values,
)
from cartwake.operators.percentiles import percentile, ranked_values
from cartwake.operators.skew import lookup
from cartwake.schemas import EVENT_ORDER
from cartwake.scratch import materialize


def get_page_transitions(events: DataFrame) -> DataFrame:
    """Pair each page view (`to_page`) with the session's previous view (`from_page`), if any."""
    views = _select_page_views(events)
    with_previous = scan_groups(
        views, ["session_id"], EVENT_ORDER, from_page=previous_non_null(F.col("page"))
    )
    return with_previous.select(
        "session_id", "from_page", F.col("page").alias("to_page")
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct sessions and probability of each page-to-page transition."""
    page_transitions = get_page_transitions(events).filter(F.isnotnull("from_page"))
    transition_counts = materialize(
        page_transitions.groupBy("from_page", "to_page").agg(
            F.count("*").alias("transitions"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    outgoing_totals = transition_counts.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = F.col("transitions") / F.col("leaving")
    return lookup(transition_counts, outgoing_totals, ["from_page"]).select(
        *transition_counts.columns, probability.alias("probability")
    )


def paths_to_purchase(
    events: DataFrame, length: int = 3, count: int = 100
) -> DataFrame:
    """Return the most common paths of the last `length` views before a purchase, with revenue."""
    views_and_purchases = events.filter(
        F.col("event_type").isin(E.PAGE_VIEW, E.PURCHASE)
    ).select(
        "session_id",
        *EVENT_ORDER,
        F.when(E.is_event_type(E.PAGE_VIEW), F.col("page")).alias("viewed"),
        "amount",
    )
    with_recent_views = with_recent_values(
        views_and_purchases, ["session_id"], EVENT_ORDER, F.col("viewed"), length
    )
    paths = (
        with_recent_views.filter(F.isnull("viewed"))
        .groupBy(F.array_join("recent", " > ").alias("path"))
        .agg(F.count("*").alias("purchases"), E.sum_money("amount").alias("revenue"))
    )
    return paths.orderBy(F.desc("purchases"), "path").limit(count)


def entries_and_exits(events: DataFrame) -> DataFrame:
    """Count session entries, exits and bounces per page, with bounce and exit rates."""
    views = _select_page_views(events)
    sessions = views.groupBy("session_id").agg(
        F.min(E.position("page"))["page"].alias("entries"),
        F.max(E.position("page"))["page"].alias("exits"),
        F.count("*").alias("views"),
    )
    role_columns = ["entries", "exits", "bounces"]
    page_roles = (
        sessions.withColumn("bounces", F.when(F.col("views") == 1, F.col("entries")))
        .unpivot([], role_columns, "role", "page")
        .dropna()
        .unionByName(views.select(F.lit("views").alias("role"), "page"))
    )
    page_counts = page_roles.groupBy("page").agg(
        *(
            F.count_if(F.col("role") == role).alias(role)
            for role in ("views", *role_columns)
        )
    )
    return page_counts.withColumns(
        {
            "bounce_rate": F.try_divide("bounces", "entries"),
            "exit_rate": F.col("exits") / F.col("views"),
        }
    )


def dwell_times(
    events: DataFrame, long_stay: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute exact dwell time percentiles per page, in whole seconds to the session's next view.

    The last view of each session is excluded. Dwell times above `long_stay`, where the visitor had
    probably left, are included in the percentiles and also counted as `long_stays`.
    """
    previous_view = previous_non_null(F.struct("page", "event_ts"))
    with_previous = scan_groups(
        _select_page_views(events), ["session_id"], EVENT_ORDER, before=previous_view
    )
    durations = with_previous.filter(F.isnotnull("before")).select(
        "before.page", seconds_between("before.event_ts", "event_ts").alias("value")
    )
    is_long = F.col("value") > long_stay.total_seconds()
    return (
        ranked_values(durations, ["page"])
        .groupBy("page")
        .agg(
            F.sum("tally").alias("timed_views"),
            E.total(F.when(is_long, F.col("tally"))).alias("long_stays"),
            percentile(50).alias("p50_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def after_searches(events: DataFrame) -> DataFrame:
    """Count search outcomes per day and device: `followed` by other activity, `refined` or exit."""
    day = utc_date("event_ts").alias("day")
    session_events = events.select(
        "session_id",
        *EVENT_ORDER,
        day,
        E.labelled("device"),
        E.is_event_type(E.SEARCH).alias("search"),
    )
    previous_event = previous_non_null(F.struct("day", "device", "search"))
    follow_up_counts = (
        scan_groups(session_events, ["session_id"], EVENT_ORDER, before=previous_event)
        .filter("before.search")
        .groupBy("before.day", "before.device")
        .agg(
            F.count_if(~F.col("search")).alias("followed"),
            F.count_if("search").alias("refined"),
        )
    )
    search_counts = (
        session_events.filter("search")
        .groupBy("day", "device")
        .agg(F.count("*").alias("searches"))
    )
    exits = F.col("searches") - F.col("followed") - F.col("refined")
    outcomes = search_counts.join(follow_up_counts, ["day", "device"], "left").fillna(0)
    return outcomes.withColumns(
        {"exits": exits, "exit_rate": exits / F.col("searches")}
    )


def _select_page_views(events: DataFrame) -> DataFrame:
    return events.filter(E.is_event_type(E.PAGE_VIEW)).select(
        "session_id", *EVENT_ORDER, "page"
    )
