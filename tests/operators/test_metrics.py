from datetime import timedelta
from decimal import Decimal

import pytest

from cartwake.operators import metrics
from cartwake.operators.metrics import METRICS, PAGES
from tests.support import shop
from tests.support.rows import at, make_events_df, make_df, values


@pytest.fixture
def events(spark):
    return make_events_df(spark, shop.EVENTS)


def test_page_metrics_include_zero_latencies_and_sum_amounts_for_all_event_types(
    events,
):
    assert values(metrics.page_metrics(events)) == [
        (at(0), at(1), "/", "click", 1, 1, 1, None, 0),
        (at(0), at(1), "/", "page_view", 2, 2, 2, 50.0, 0),
        (at(0), at(1), "/checkout", "purchase", 1, 1, 1, 100.0, Decimal("19.99")),
        (at(0), at(1), "/laptop", "add_to_cart", 1, 1, 1, 100.0, 5),
        (at(1), at(2), "/checkout", "purchase", 1, 1, 1, 100.0, Decimal("100.01")),
        (at(2), at(3), "/search", "search", 1, 1, 1, 100.0, 0),
    ]


def test_page_audience_computes_only_distinct_counts(events):
    assert values(metrics.page_audience(events))[1] == (
        at(0),
        at(1),
        "/",
        "page_view",
        2,
        2,
    )


def test_funnel_counts_only_purchases_as_revenue_and_keeps_search_only_windows(events):
    assert values(metrics.funnel(events)) == [
        (at(0), at(1), 2, 1, 1, 1, Decimal("19.99")),
        (at(1), at(2), 0, 0, 0, 1, Decimal("100.01")),
        (at(2), at(3), 0, 0, 0, 0, 0),
    ]


def test_device_metrics_use_defaults_for_missing_dimensions(events):
    assert values(metrics.device_country_metrics(events)) == [
        (at(0), at(1), "desktop", "GB", 4, 1, Decimal("19.99")),
        (at(0), at(1), "mobile", "US", 1, 0, 0),
        (at(1), at(2), "mobile", "US", 1, 1, Decimal("100.01")),
        (at(2), at(3), "unknown", "ZZ", 1, 0, 0),
    ]


def test_window_duration_is_configurable(events):
    assert values(metrics.funnel(events, timedelta(hours=1))) == [
        (at(0), at(60), 2, 1, 1, 2, 120)
    ]


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.serving.name)
def test_combined_metrics_match_individually_computed_metrics(events, metric):
    combined = metric.rows_in(metrics.compute_metrics(events, METRICS))
    assert values(combined) == values(metrics.compute_metric(events, metric))


def test_latest_snapshot_selects_one_whole_row_and_ranks_nulls_lowest(spark):
    group = (at(0), at(1), "/", "page_view")
    latest = (*group, 5, 2, 2, 0.0, Decimal(1))
    older = [(*group, 4, 3, 3, 900.0, Decimal(7)), (*group, 5, 2, 2, None, Decimal(9))]
    snapshots = make_df(spark, [latest, *older, latest], PAGES.serving.columns)
    assert values(
        metrics.get_latest_snapshots(snapshots, PAGES), *PAGES.serving.columns
    ) == [latest]
