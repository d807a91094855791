from dataclasses import replace

import pytest

from cartwake.plans.maintenance.merges import merge_events
from cartwake.session import STATE_STORE_SETTING
from cartwake.streaming.ingest.curate import start_landing
from cartwake.streaming.runner import await_queries
from tests.support.rows import at, event, make_messages_df, values
from tests.support.streams import run_with_crashes


@pytest.fixture
def land(spark, inbox, warehouse, options):
    """Provide a function that ingests events and returns the stored (event_id, page) pairs."""

    def ingest(*events, options=options):
        inbox.deliver(events)
        run_with_crashes(
            lambda: await_queries(
                [start_landing(spark, inbox.feed, warehouse, options)]
            )
        )
        return values(warehouse.events().read(spark), "event_id", "page")

    return ingest


def make_event_with_reused_id(event_id):
    return event(event_id, time=at(days=2_000), page="/reused")


def test_deduplicates_id_reused_years_later(land):
    land(event("a"), event("b"))
    assert land(
        make_event_with_reused_id("a"), event("a "), make_event_with_reused_id("a ")
    ) == [("a", "/"), ("a ", "/"), ("b", "/")]


def test_deduplicates_merged_ids_immediately_and_skips_table_scan_in_later_batches(
    spark, inbox, warehouse, options, land, hours_read
):
    land(event("a"))
    merge_events(
        make_messages_df(spark, map(event, "bcd")), warehouse.events(), "missed/1"
    )
    expected = [(event_id, "/") for event_id in "abcd"]
    assert (
        land(make_event_with_reused_id("b"))
        == land(make_event_with_reused_id("c"))
        == expected
    )

    inbox.deliver(
        [make_event_with_reused_id("a"), make_event_with_reused_id("d"), event("e")]
    )
    hours_read.clear()
    await_queries([start_landing(spark, inbox.feed, warehouse, options)])
    assert not hours_read
    assert values(warehouse.events().read(spark), "event_id", "page") == [
        *expected,
        ("e", "/"),
    ]


def test_new_checkpoint_does_not_duplicate_stored_events(
    spark, warehouse, options, land
):
    land(event("a"), event("b"))
    warehouse.events().compact(spark)
    new_options = replace(options, progress=f"{options.progress}-fresh")
    for record in (
        event("c"),
        make_event_with_reused_id("a"),
        make_event_with_reused_id("b"),
    ):
        assert land(record, options=new_options) == [("a", "/"), ("b", "/"), ("c", "/")]


def test_stores_ids_in_rocksdb_with_default_session_config(
    spark, inbox, warehouse, options
):
    default_session = spark.newSession()
    inbox.deliver([event("a")])
    query = start_landing(default_session, inbox.feed, warehouse, options)
    await_queries([query])
    [state] = query.lastProgress.stateOperators
    assert state.customMetrics["rocksdbPutCount"] == 1
    assert default_session.conf.get(STATE_STORE_SETTING, None) is None
