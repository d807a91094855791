from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from cartwake.operators.codec import decode_funnel
from cartwake.operators.metrics import DEVICES, FUNNEL, METRICS, PAGES, compute_metric
from cartwake.schemas import to_struct_type
from cartwake.session import overriding
from cartwake.sources.database import Database
from cartwake.sources.warehouse import FUNNEL_FEED
from cartwake.streaming.ingest import curate
from cartwake.streaming.ingest.snapshots import start_snapshot_upsert
from cartwake.streaming.runner import await_queries
from tests.support import shop
from tests.support.rows import at, event, make_events_df, make_df, values
from tests.support.streams import run_with_crashes


def funnel_updates(spark, inbox, options, *times):
    """Deliver a page view at each timestamp and return the emitted (window_start, page_views)."""
    updates = []

    def collect_batch(df, batch):
        updates.extend(values(df, "window_start", "page_views"))

    inbox.deliver(event("e", time=time) for time in times)
    await_queries(
        [curate.start_metrics(spark, inbox.feed, {FUNNEL: [collect_batch]}, options)]
    )
    return updates


def test_windows_accumulate_until_closed_by_watermark(spark, inbox, options):
    deliver = partial(funnel_updates, spark, inbox, options)
    assert deliver(at(0, 10), at(0, 20)) == [(at(0), 2)]
    assert deliver(at(2, 59.999)) == [(at(2), 1)]
    assert deliver(at(0, 30), at(3)) == [(at(0), 3), (at(3), 1)]
    assert deliver(at(0, 40), at(1)) == [(at(1), 1)]


def test_max_lead_prevents_clock_skew_from_advancing_watermark(spark, inbox, options):
    deliver = partial(
        funnel_updates, spark, inbox, replace(options, max_lead=timedelta(minutes=2))
    )
    assert deliver(at(0), at(days=3_650)) == [(at(0), 1)]
    assert deliver(at(0)) == [(at(0), 2)]


def test_events_beyond_max_lead_are_reported_in_observed_metrics(spark, inbox, options):
    inbox.deliver(event("e", time=at(minute)) for minute in (2, 3, 4))
    options = replace(options, max_lead=timedelta(minutes=2))
    query = curate.start_metrics(spark, inbox.feed, {FUNNEL: []}, options)
    await_queries([query])
    assert query.lastProgress.observedMetrics["lead"]["dated_ahead"] == 2


def test_large_totals_do_not_overflow_serving_tables(spark, inbox, warehouse, options):
    inbox.deliver([event("e", "purchase", amount=5e12)])
    curate.run_curate(spark, inbox.feed, warehouse, options)
    for metric in METRICS:
        assert values(warehouse.serving(metric.serving).read(spark), metric.money) == [
            5 * 10**12
        ]


def test_only_page_metrics_use_approx_count_distinct(
    spark, inbox, warehouse, options, capsys
):
    inbox.deliver(shop.EVENTS)
    queries = list(curate.start_curate(spark, inbox.feed, warehouse, options))
    approx_names = []
    await_queries(queries)
    for query in queries:
        query.explain()
        if "approx_count_distinct" in capsys.readouterr().out:
            approx_names.append(query.name.rpartition("_")[0])
    assert approx_names == [PAGES.serving.name]


def test_closed_windows_are_evicted_from_state(spark, inbox, options):
    funnel_updates(spark, inbox, options, *map(at, range(30)))
    inbox.deliver([event("e", time=at(29))])
    query = curate.start_metrics(spark, inbox.feed, {FUNNEL: []}, options)
    await_queries([query])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_stores_late_events_and_counts_duplicates_after_crash_recovery(
    spark, inbox, warehouse, options
):
    run = partial(curate.run_curate, spark, inbox.feed, warehouse, options)
    purchase = event("repeated", "purchase", at(10), amount=0.004)
    inbox.deliver([purchase])
    run()
    inbox.deliver([purchase, event("late", "purchase", at(0), amount=5.0)])
    assert run_with_crashes(run) == 8

    assert values(warehouse.events().read(spark), "event_id") == ["late", "repeated"]
    for metric, count_col in (
        (FUNNEL, "purchases"),
        (PAGES, "event_count"),
        (DEVICES, "event_count"),
    ):
        serving = warehouse.serving(metric.serving)
        gold = warehouse.gold(metric.gold)
        assert values(serving.read(spark), count_col, metric.money) == [
            (2, Decimal("0.01"))
        ]
        assert values(gold.read(spark), count_col, metric.money) == [(2, 0.008)]
    assert values(
        decode_funnel(warehouse.feed(FUNNEL_FEED).read(spark)), "purchases"
    ) == [1, 2]


@pytest.mark.parametrize("store", ["HDFSBacked", "RocksDB"])
def test_cache_eviction_between_sinks_does_not_double_count(
    spark, inbox, warehouse, options, store
):
    def clear_cache(df, batch):
        spark.catalog.clearCache()

    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    gold = warehouse.gold(FUNNEL.gold)
    sinks = {FUNNEL: [clear_cache, gold.upsert]}
    with overriding(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        for _ in range(3):
            inbox.deliver(event("e", time=at(minute)) for minute in range(3))
            await_queries([curate.start_metrics(spark, inbox.feed, sinks, options)])
    assert values(gold.read(spark), "page_views") == [3, 3, 3]


def test_writes_serving_tables_to_database(spark, inbox, warehouse, options):
    warehouse = replace(warehouse, database=Database.embedded(spark))
    for batch_events in (shop.EVENTS[:1], shop.EVENTS[1:]):
        inbox.deliver(batch_events)
        curate.run_curate(spark, inbox.feed, warehouse, options)
    events_df = make_events_df(spark, shop.EVENTS).drop("ingested_at")
    assert values(warehouse.events().read(spark), *events_df.columns) == values(
        events_df
    )
    for metric in METRICS:
        serving_df = warehouse.serving(metric.serving).read(spark)
        assert values(serving_df) == values(compute_metric(events_df, metric))


@pytest.mark.parametrize("place", ["lake", "database"])
def test_stale_snapshot_does_not_overwrite_newer_one(
    spark, warehouse, options, tmp_path, place
):
    if place == "database":
        warehouse = replace(warehouse, database=Database.embedded(spark))
    columns = DEVICES.serving.columns
    snapshot_dir = str(tmp_path / "snapshots")

    def upsert_snapshot(**counts):
        rows = [
            (at(0), at(1), device, "GB", n, 0, Decimal(0))
            for device, n in counts.items()
        ]
        make_df(spark, rows, columns).write.parquet(snapshot_dir, mode="append")
        stream_df = spark.readStream.schema(to_struct_type(columns)).parquet(
            snapshot_dir
        )
        await_queries([start_snapshot_upsert(stream_df, DEVICES, warehouse, options)])

    upsert_snapshot(mobile=5, tablet=5)
    upsert_snapshot(mobile=4, tablet=6, tv=1)
    serving_df = warehouse.serving(DEVICES.serving).read(spark)
    assert dict(values(serving_df, "device", "event_count")) == {
        "mobile": 5,
        "tablet": 6,
        "tv": 1,
    }
