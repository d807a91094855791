from datetime import timedelta
from decimal import Decimal

import pytest

from cartwake.operators import metrics
from cartwake.plans.dashboard import reports
from cartwake.plans.dashboard.refresh import ServingTables, refresh_dashboard
from tests.support import shop
from tests.support.plans import get_physical_plan
from tests.support.rows import at, make_events_df, collect_records, values

SCALAR_REPORTS = (
    reports.revenue,
    reports.purchase_count,
    reports.session_count,
    reports.conversion_rate,
)


@pytest.fixture
def events(spark):
    return make_events_df(spark, shop.EVENTS)


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_records(df)]


def make_snapshot_log(events, metric):
    """Build the snapshots a stream would append if the first two events arrived in a separate batch."""
    early, final = (
        metrics.compute_metric(df, metric) for df in (events.limit(2), events)
    )
    return early.union(final).union(final)


@pytest.mark.parametrize(
    ("start", "end", "figures"),
    [
        pytest.param(at(0), at(3), [120, 2, 3, 1.0], id="everything"),
        pytest.param(
            at(1), at(2, 10), [Decimal("100.01"), 1, 2, 0.0], id="both ends, no views"
        ),
        pytest.param(at(5), at(9), [0, 0, 0, 0.0], id="nothing"),
    ],
)
def test_scalar_reports_always_return_one_row(events, start, end, figures):
    assert [values(report(events, start, end)) for report in SCALAR_REPORTS] == [
        [expected] for expected in figures
    ]


def test_top_pages_sort_by_descending_traffic_then_page(events):
    top = reports.top_pages(events, at(0), at(3), count=3)
    assert collect_tuples(top) == [("/", 3, 2), ("/checkout", 2, 2), ("/laptop", 1, 1)]


def test_event_volume_sorts_oldest_first_and_per_minute_view_newest_first(
    spark, events
):
    minutes = [at(0)] * 4 + [at(1), at(2)]
    reports.events_per_minute(events, view="per_minute")
    assert [
        row[0] for row in collect_tuples(reports.event_volume(events, at(0), at(3)))
    ] == minutes
    assert [
        row[0] for row in collect_tuples(spark.sql("SELECT * FROM per_minute"))
    ] == minutes[::-1]


def test_metric_reports_deduplicate_snapshots_per_group(events):
    pages, funnel, devices = (
        make_snapshot_log(events, metric) for metric in metrics.METRICS
    )
    assert collect_tuples(reports.page_latency(pages, at(0), at(3))) == [
        (at(0), "/", 50.0)
    ]
    assert collect_tuples(reports.funnel_series(funnel, at(0), at(1))) == [
        (at(0), 2, 1, 1, 1, Decimal("19.99")),
        (at(1), 0, 0, 0, 1, Decimal("100.01")),
    ]
    assert collect_tuples(
        reports.top_device_country(devices, at(0), at(3), count=2)
    ) == [
        ("desktop", "GB", 4, 1, Decimal("19.99")),
        ("mobile", "US", 2, 1, Decimal("100.01")),
    ]


def test_refresh_covers_lookback_window_ending_now(events):
    tables = ServingTables(
        events, *(make_snapshot_log(events, metric) for metric in metrics.METRICS)
    )
    totals = refresh_dashboard(tables, at(2), timedelta(minutes=1)).filter(
        "panel = 'totals'"
    )
    expected = {"revenue": 100.01, "purchases": 1, "sessions": 1, "cvr": 0}
    assert dict(values(totals, "measure", "value")) == expected


def test_report_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, events, warehouse
):
    warehouse.events().append(events, "all")
    plan = get_physical_plan(
        reports.revenue(warehouse.events().read(spark), at(0), at(3))
    )
    scan = dict(line.split(": ", 1) for line in plan.splitlines() if ": " in line)
    assert ">= 2024-01-01" in scan["PartitionFilters"]
    assert "GreaterThanOrEqual(event_ts," in scan["PushedFilters"]
    assert "EqualTo(event_type,purchase)" in scan["PushedFilters"]
    assert (
        scan["ReadSchema"]
        == "struct<event_type:string,event_ts:timestamp,amount:decimal(12,2)>"
    )
