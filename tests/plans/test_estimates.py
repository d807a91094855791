"""Validate approximate query results against exact counts."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

import pytest

from cartwake.catalog import QUERIES
from cartwake.equivalents import load_packaged_sql
from cartwake.plans.audits.consistency import audience_errors
from cartwake.plans.marketing.acquisition import source_overlap
from cartwake.plans.sessions.summaries import sample_sessions
from cartwake.plans.traffic import sketches
from cartwake.session import overriding
from cartwake.sources import capture
from tests.support.captures import read_table
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import LARGE_SCALE_CONF, get_max_task_share
from tests.support.rows import collect_records, values


@pytest.fixture(params=["odd_capture", "large_capture"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.15 * exact, 2)


def test_streaming_page_metrics_are_exact_except_for_distinct_counts(spark, folder):
    sort_keys = [(name, "ascending") for name in ("window_start", "page", "event_type")]
    streamed = (
        QUERIES["page_metrics_stream"](spark, folder).toArrow().sort_by(sort_keys)
    )
    sql = load_packaged_sql("cartwake.streaming.ingest", "exact_page_metrics")
    exact = run_sql(folder, sql).sort_by(sort_keys)
    approx_columns = ["unique_users", "unique_sessions"]
    assert_same_rows(
        streamed.drop_columns(approx_columns), exact.drop_columns(approx_columns)
    )
    for name in approx_columns:
        assert (
            fmean(map(is_close, streamed[name].to_pylist(), exact[name].to_pylist()))
            >= 0.99
        )


def test_audience_rollup_counts_each_user_once_per_period(spark, folder):
    periods = defaultdict(list)
    for row in read_table(folder):
        day = row["event_ts"].date()
        country = "ZZ" if row["country"] is None else row["country"]
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "all": date(1970, 1, 1),
        }
        for grain, start in starts.items():
            periods[grain, start, country].append(row)
    result = values(QUERIES["audience_rollup_approx"](spark, folder))
    assert [row[:4] for row in result] == sorted(
        (*key, len(rows)) for key, rows in periods.items()
    )
    for *key, _, users, sessions in result:
        assert is_close(users, len({row["user_id"] for row in periods[*key]}))
        assert is_close(sessions, len({row["session_id"] for row in periods[*key]}))


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    for row in read_table(folder):
        if row["event_type"] == "page_view" and (row["latency_ms"] or 0) > 0:
            device = "unknown" if row["device"] is None else row["device"]
            groups[row["page"], device].append(row["latency_ms"])
    result = values(QUERIES["page_latency_percentiles_approx"](spark, folder))
    assert [row[:3] for row in result] == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for page, device, views, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            latencies = groups[page, device]
            assert estimate in latencies
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.005) * views
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.005) * views
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(spark, folder):
    events = read_table(folder)
    result = values(QUERIES["heavy_hitters_approx"](spark, folder))
    for dimension in sketches.HEAVY_HITTER_DIMENSIONS:
        exact = Counter(row[dimension] for row in events if row[dimension] is not None)
        total = exact.total()
        reported = {value: count for name, value, count in result if name == dimension}
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= set(reported)
        for value, count in reported.items():
            assert exact[value] >= 0.004 * total
            assert abs(count - exact[value]) <= 0.001 * total


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    page_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
    events = spark.range(500_000).selectExpr(f"{page_expr} AS page")
    result = values(sketches.heavy_hitters(events, ["page"]))
    assert result == [("page", "", pytest.approx(2_500, abs=500))]


def test_source_overlap_covers_every_pair_of_sources(spark, folder):
    audiences = defaultdict(set)
    for row in read_table(folder):
        if row["utm_source"] is not None:
            audiences[row["utm_source"]].add(row["user_id"])
    result = values(QUERIES["source_overlap_approx"](spark, folder))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, reach, shared in result:
        union_size = len(audiences[a] | audiences[b])
        overlap_size = len(audiences[a] & audiences[b])
        assert (reach, shared) == pytest.approx(
            (union_size, overlap_size), abs=max(0.05 * union_size, 2)
        )


def test_source_overlap_distributes_pairs_across_tasks(spark):
    visits = spark.range(400).selectExpr(
        "string(id) AS utm_source", "string(id % 2) AS user_id"
    )
    with overriding(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "64"}):
        overlaps = source_overlap(visits)
        assert get_max_task_share(overlaps) < 1 / 16
    assert dict(values(overlaps.groupBy("shared_users").count())) == {
        0: 200 * 200,
        1: 200 * 199,
    }


def test_source_overlap_is_accurate_when_audiences_exceed_sketch_capacity(spark):
    mail = spark.range(200_000).selectExpr(
        "'mail' AS utm_source", "string(id) AS user_id"
    )
    ads = spark.range(150_000, 300_000).selectExpr("'ads'", "string(id)")
    [(_, _, *estimates)] = values(source_overlap(mail.union(ads)))
    assert estimates == pytest.approx([300_000, 50_000], abs=0.05 * 300_000)


def test_audience_audit_reports_higher_error_at_lower_precision(spark):
    events = spark.range(20_000).selectExpr(
        "timestamp_seconds(id % 10 * 60) AS event_ts",
        "'/' AS page",
        "'page_view' AS event_type",
        "'one user' AS user_id",
        "string(id) AS session_id",
        "1 AS latency_ms",
        "0 AS amount",
    )
    (high_precision, one_user), (low_precision, _) = (
        collect_records(audience_errors(events, error).orderBy("measure"))
        for error in (0.05, 0.25)
    )
    assert (one_user["size_from"], one_user["groups"], one_user["worst_error"]) == (
        1,
        10,
        0,
    )
    assert (high_precision["size_from"], high_precision["groups"]) == (1_000, 10)
    assert 0 < high_precision["mean_error"] < 0.06 < low_precision["mean_error"]


def test_audience_audit_covers_every_group(spark, odd_capture):
    groups = {
        (
            row["event_ts"].replace(second=0, microsecond=0),
            row["page"],
            row["event_type"],
        )
        for row in read_table(odd_capture)
    }
    size_buckets = QUERIES["audience_estimate_audit"](spark, odd_capture)
    assert (
        values(size_buckets.groupBy("measure").sum("groups"), "sum(groups)")
        == [len(groups)] * 2
    )


def test_samples_complete_sessions_near_target_rate(spark, folder):
    events = read_table(folder)
    sample = values(QUERIES["session_sample"](spark, folder), "event_id", "session_id")
    sampled_ids = {row[1] for row in sample}
    session_count = len({row["session_id"] for row in events})
    expected = [
        (row["event_id"], row["session_id"])
        for row in events
        if row["session_id"] in sampled_ids
    ]
    assert sample == sorted(expected)
    assert abs(len(sampled_ids) - 0.1 * session_count) <= 1 + 1.2 * math.sqrt(
        session_count
    )


def test_session_sampling_is_independent_of_other_rows(spark, sample_capture):
    events = capture.events(spark, sample_capture)
    sampled_first = sample_sessions(events, 0.3).filter("event_type = 'click'")
    filtered_first = sample_sessions(
        events.filter("event_type = 'click'").repartition(5), 0.3
    )
    assert values(filtered_first, "event_id") == values(sampled_first, "event_id")
    with pytest.raises(ValueError, match="rate"):
        sample_sessions(events, 10)
