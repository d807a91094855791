"""Root cause analysis of conversion rate changes between two periods."""

import math
from datetime import datetime
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.functions.clock import timestamp_literal
from cartwake.operators.selection import filter_time_range
from cartwake.operators.skew import lookup
from cartwake.scratch import materialize_as_parquet

DIMENSIONS = ("device", "country", "utm_source", "entry_page", "viewed_page")
REMAINDER = "all other traffic"

# Maps each dimension that a segment filters on to its value.
Segment = dict[str, str]


class _Totals(NamedTuple):
    sessions_before: int
    buying_before: int
    sessions_after: int
    buying_after: int

    @property
    def cvr_before(self) -> float:
        return self.buying_before / max(self.sessions_before, 1)

    @property
    def change(self) -> float:
        return self.buying_after / max(self.sessions_after, 1) - self.cvr_before


def conversion_causes(
    events: DataFrame,
    start: datetime,
    end: datetime,
    split: datetime | None = None,
    count: int = 5,
    false_alarms: float = 0.05,
) -> DataFrame:
    """Find up to `count` segments that explain the conversion rate change across `split`.

    The conversion rate is the share of sessions with a purchase. A session is attributed to the
    period and segment of its first event. A segment filters on one or two of device, country,
    source, entry page and a page viewed at any point. `split` defaults to the range's midpoint.

    Segments are selected greedily by the significance of their contribution in the direction of
    the change, and their sessions are excluded from later iterations. Segments are therefore
    disjoint and, with a final row for the remainder, their `contribution`s sum to `total_change`.
    A contribution is a `rate_effect` (change in conversion rate) plus a `mix_effect` (change in
    traffic share). A segment of any size qualifies if it is significant after correcting for
    multiple comparisons: when the periods differ only by chance, the probability of reporting a
    cause is below `false_alarms`.
    """
    split = split or start + (end - start) / 2
    remaining = _build_segment_memberships(
        filter_time_range(events, "event_ts", start, end), split
    )
    overall = _Totals(
        *remaining.filter(_segment_filter({})).agg(*_total_aggs()).first()
    )
    causes = []
    while True:
        segment = (
            _find_most_significant_segment(remaining, overall, false_alarms)
            if len(causes) < count
            else {}
        )
        segment_sessions = remaining.filter(_segment_filter(segment))
        cause = _segment_struct(len(causes) + 1, segment).alias("cause")
        causes.append(segment_sessions.groupBy(cause).agg(*_total_aggs()))
        if not segment:
            break
        remaining = materialize_as_parquet(
            remaining.join(segment_sessions, "session_id", "left_anti")
        )
    counts = reduce(DataFrame.union, causes).select("cause.*", *_Totals._fields)
    return counts.withColumns(_decompose_cvr_change(overall)).orderBy("place")


def _build_segment_memberships(events: DataFrame, split: datetime) -> DataFrame:
    """Return each session's dimensions and counts: a row per `viewed_page`, plus one with null."""
    first_event_cols = [
        *(E.labelled(name) for name in DIMENSIONS[:3]),
        F.col("page").alias("entry_page"),
    ]
    first_events = events.groupBy("session_id").agg(
        F.min(E.position(*first_event_cols)).alias("first"),
        F.bool_or(E.is_event_type(E.PURCHASE)).alias("bought"),
    )
    is_after = F.col("first.event_ts") >= timestamp_literal(split)
    converted = F.col("bought")
    conditions = zip(
        _Totals._fields,
        (~is_after, ~is_after & converted, is_after, is_after & converted),
        strict=True,
    )
    indicators = (condition.cast("long").alias(name) for name, condition in conditions)
    dimensions = (f"first.{name}" for name in DIMENSIONS[:-1])
    sessions = materialize_as_parquet(
        first_events.select("session_id", *dimensions, *indicators)
    )
    views = events.filter(E.is_event_type(E.PAGE_VIEW)).withColumnRenamed(
        "page", "viewed_page"
    )
    views = materialize_as_parquet(views.select("session_id", "viewed_page").distinct())
    session_pages = materialize_as_parquet(lookup(views, sessions, ["session_id"]))
    return session_pages.unionByName(sessions, allowMissingColumns=True)


def _total_aggs() -> list[Column]:
    return [E.total(name).alias(name) for name in _Totals._fields]


def _segment_filter(segment: Segment) -> Column:
    """Return a predicate matching one `_build_segment_memberships` row per session in `segment`."""
    filters = {"viewed_page": None, **segment}
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in filters.items())
    )


def _segment_struct(rank: int, segment: Segment) -> Column:
    label = ", ".join(f"{name}={value}" for name, value in segment.items()) or REMAINDER
    dimension_cols = (
        F.lit(segment.get(name)).cast("string").alias(name) for name in DIMENSIONS
    )
    return F.struct(
        F.lit(rank).alias("place"), F.lit(label).alias("segment"), *dimension_cols
    )


def _find_most_significant_segment(
    memberships: DataFrame, overall: _Totals, false_alarms: float
) -> Segment:
    """Return the most significant segment in the direction of the change; empty if none qualify."""
    if not (overall.sessions_before and overall.sessions_after and overall.change):
        return {}
    grouping_sets = [
        list(dims) for size in (1, 2) for dims in combinations(DIMENSIONS, size)
    ]

    def aggregate_segments(by_page: bool) -> DataFrame:
        matching_sets = [
            dims for dims in grouping_sets if ("viewed_page" in dims) == by_page
        ]
        matching_rows = memberships.filter(F.isnotnull("viewed_page") == by_page)
        return matching_rows.groupingSets(matching_sets, *DIMENSIONS).agg(
            *_total_aggs()
        )

    segments = aggregate_segments(False).union(aggregate_segments(True))
    sort_key = F.struct(
        (-_significance_score(overall)).alias("log_chance"), *DIMENSIONS
    )
    best, num_tests = segments.agg(F.min(sort_key), F.count("*")).first()
    if not num_tests or best["log_chance"] > math.log(false_alarms / (2 * num_tests)):
        return {}
    return {name: best[name] for name in DIMENSIONS if best[name] is not None}


def _significance_score(overall: _Totals) -> Column:
    """Return -log of a bound on the contribution's p-value under random period assignment.

    Uses Bernstein's inequality, which, unlike a z-score, is also valid for small samples.
    """
    contribution = _decompose_cvr_change(overall)["contribution"]
    effect = F.greatest(contribution * math.copysign(1, overall.change), F.lit(0.0))
    max_session_effect = 1 / min(overall.sessions_before, overall.sessions_after)
    return E.ratio_or_zero(
        effect**2 / 2, _contribution_variance(overall) + max_session_effect * effect / 3
    )


def _contribution_variance(overall: _Totals) -> Column:
    """Return the variance of a segment's contribution under random period assignment."""
    converted = F.col("buying_before") + F.col("buying_after")
    unconverted = F.col("sessions_before") + F.col("sessions_after") - converted
    sum_of_squares = (
        converted * (1 - overall.cvr_before) ** 2 + unconverted * overall.cvr_before**2
    )
    return sum_of_squares / max(
        float(overall.sessions_before * overall.sessions_after), 1.0
    )


def _decompose_cvr_change(overall: _Totals) -> dict[str, Column]:
    total_before = max(overall.sessions_before, 1)
    total_after = max(overall.sessions_after, 1)
    share_before = F.col("sessions_before") / total_before
    share_after = F.col("sessions_after") / total_after
    cvr_before = E.ratio_or_zero("buying_before", "sessions_before")
    cvr_after = E.ratio_or_zero("buying_after", "sessions_after")
    # A new segment has no baseline rate, so its entire contribution is mix effect.
    baseline_cvr = F.when(share_before > 0, cvr_before).otherwise(cvr_after)
    rate_effect = share_after * (cvr_after - baseline_cvr)
    mix_effect = (share_after - share_before) * (baseline_cvr - overall.cvr_before)
    return {
        "cvr_before": cvr_before,
        "cvr_after": cvr_after,
        "rate_effect": rate_effect,
        "mix_effect": mix_effect,
        "contribution": rate_effect + mix_effect,
        "total_change": F.lit(overall.change),
        "z_score": F.try_divide(
            rate_effect + mix_effect, F.sqrt(_contribution_variance(overall))
        ),
    }
