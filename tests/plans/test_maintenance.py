from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from cartwake.operators import codec, metrics
from cartwake.operators.metrics import FUNNEL, METRICS
from cartwake.plans.dashboard.refresh import ServingTables, refresh_dashboard
from cartwake.plans.maintenance import merges
from cartwake.plans.maintenance.compaction import compact_warehouse
from cartwake.plans.maintenance.replay import replay_dead_letters
from cartwake.plans.maintenance.retention import archive_expired
from cartwake.sources.warehouse import CLEANED_FEED, QUARANTINE_FEED
from cartwake.streaming.ingest.curate import run_curate
from tests.support import shop
from tests.support.rows import (
    as_sent,
    at,
    event,
    make_events_df,
    message,
    make_messages_df,
    values,
)
from tests.support.streams import (
    FakeMessageSource,
    crash_before_commit,
    run_with_crashes,
)


def read_funnel_panel(spark, warehouse, measure):
    """Return per-minute values of a funnel panel measure for the first ten minutes."""
    panels = refresh_dashboard(ServingTables.of(spark, warehouse), at(10))
    return values(
        panels.filter(f"panel = 'funnel' AND measure = '{measure}'"), "time", "value"
    )


def test_funnel_backfill_is_counted_once_after_next_stream_update(
    spark, warehouse, options, tmp_path
):
    source = FakeMessageSource(spark, str(tmp_path / "inbox"))

    def ingest_page_view():
        source.deliver([event("streamed")])
        run_curate(spark, source.feed, warehouse, options)

    ingest_page_view()
    backfill = make_messages_df(spark, [event("missed")] * 10)
    crash_before_commit(merges.catch_up_funnel, backfill, warehouse, "missed")
    merges.catch_up_funnel(backfill, warehouse, "missed")
    assert read_funnel_panel(spark, warehouse, "page_views") == [(at(0), 11)]
    ingest_page_view()
    merges.catch_up_funnel(backfill, warehouse, "missed")
    compact_warehouse(spark, warehouse)
    assert read_funnel_panel(spark, warehouse, "page_views") == [(at(0), 12)]
    assert values(warehouse.gold(FUNNEL.gold).read(spark), "page_views") == [12]


def test_expired_events_are_archived_exactly_once_despite_crashes(spark, warehouse):
    live = warehouse.events()
    archive = warehouse.archive()
    times = {
        "old": at(days=-1),
        "just expired": at(5, microseconds=-1),
        "on the limit": at(5),
    }
    events = make_events_df(
        spark, [event(event_id, time=time) for event_id, time in times.items()]
    )
    live.append(events, "first")
    assert (
        run_with_crashes(lambda: archive_expired(spark, live, archive, at(5, days=7)))
        == 2
    )
    live.append(make_events_df(spark, [event("late", time=at(days=-1))]), "second")
    archive_expired(spark, live, archive, at(5, days=7))
    assert values(live.read(spark), "event_id") == ["on the limit"]
    assert values(archive.read(spark), "event_id") == ["just expired", "late", "old"]
    assert values(archive.read(spark), *events.columns)[0] == values(events)[0]


def test_merge_sets_ingested_at_on_new_events_and_preserves_existing_rows(
    spark, warehouse
):
    table = warehouse.events()
    table.append(make_events_df(spark, [event("old", page="/stored")]), "stored")
    backfill = make_messages_df(
        spark, [event("old", time=at(days=9)), event("new"), event("new")]
    )
    merges.merge_events(backfill, table, "missed")
    merged = values(table.read(spark), "event_id", "page", "ingested_at")
    merges.merge_events(backfill, table, "missed again")
    assert values(table.read(spark), "event_id", "page", "ingested_at") == merged
    [(_, _, ingested_at), existing_row] = merged
    assert existing_row == ("old", "/stored", at(0))
    assert ingested_at > at(days=9)


def test_funnel_backfill_is_idempotent(spark, warehouse):
    table = warehouse.serving(FUNNEL.serving)
    for target in (table, warehouse.gold(FUNNEL.gold)):
        target.upsert(
            metrics.funnel(make_events_df(spark, shop.EVENTS[:6])), "streamed"
        )
    backfill = [
        event("e", "purchase", at(minute), amount=0.005) for minute in (1, 1, 5)
    ]
    for _ in range(2):
        merges.catch_up_funnel(make_messages_df(spark, backfill), warehouse, "missed")
    merged = merges.with_merge_action(table.read(spark), table, "missed")
    assert values(merged, "window_start", "revenue", "action") == [
        (at(0), Decimal("19.99"), "kept"),
        (at(1), Decimal("100.03"), "updated"),
        (at(5), Decimal("0.01"), "inserted"),
    ]


def test_replay_publishes_repaired_events_and_quarantines_the_rest(spark, warehouse):
    stored = [
        event("stored"),
        *(event(name, session_id="shared", user_id=name) for name in "ab"),
    ]
    rejected = [
        event("no time", time=None),
        event("no time", time=None),
        event("no user", user_id=None),
        event("stored", user_id=None),
        event("unclear user", user_id=None, session_id="shared"),
        event("no type", None),
    ]
    payloads = [
        {"raw_json": message(as_sent(row), 0)["msg_value"].decode()} for row in rejected
    ]
    dead_letters = make_messages_df(spark, payloads, arrival=at(7))
    replay_dead_letters(
        dead_letters, make_events_df(spark, stored), warehouse, "replay"
    )

    published = codec.decode_cleaned(warehouse.feed(CLEANED_FEED).read(spark))
    quarantined = codec.decode_dead_letters(warehouse.feed(QUARANTINE_FEED).read(spark))
    assert values(published, "event_id", "user_id", "event_ts") == [
        ("no time", "u1", at(7)),
        ("no user", "u1", at(0)),
    ]
    assert values(quarantined, "event_id") == ["no type", "unclear user"]
