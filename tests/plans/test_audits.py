from decimal import Decimal

from cartwake import schemas
from cartwake.operators import metrics
from cartwake.plans.audits import consistency, messages, timeliness
from tests.support import shop
from tests.support.rows import (
    at,
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    values,
)


def test_payload_profile_treats_quoted_numbers_as_strings_and_uses_last_duplicate_key(
    spark,
):
    # The payloads are synthetic.
    payloads = [
        r'{"amount":"12", "latency_ms":-1e3, "a\"b":{"page":1}, "":"", "x":1, "x":[], "ts":null}',
        r'{"é\\" : false, "amount" : "ends in \\"}',
        "[{}]",
        '{"cut": "of',
    ]
    profile = messages.payload_profile(make_messages_df(spark, payloads))
    assert values(
        profile.filter("json_type != 'absent'"), "field", "json_type", "messages"
    ) == [
        ("", "string", 1),
        ('a"b', "object", 1),
        ("amount", "string", 2),
        ("latency_ms", "number", 1),
        ("ts", "null", 1),
        ("x", "array", 1),
        ("é\\", "boolean", 1),
    ]
    assert values(profile.filter("field = 'page'"), "json_type", "messages") == [
        ("absent", 2)
    ]


def test_finds_offset_gaps_within_and_between_bitmap_words(spark):
    offsets = [5, 7, *range(60, 70), 127, 128, 2**40]
    topic = make_df(
        spark, [message(None, offset) for offset in offsets], schemas.MESSAGE
    )
    gaps = values(
        messages.find_offset_gaps({"raw": topic}), "first_missing", "last_missing"
    )
    assert gaps == [(6, 6), (8, 59), (70, 126), (129, 2**40 - 1)]


def test_lateness_is_measured_only_against_earlier_arrivals(spark):
    first_batch = [event("new", time=at(3)), event("old", time=at(0))]
    second_batch = [event("late", "purchase", at(0, 59), amount=5.0)]
    feed = make_messages_df(spark, first_batch).union(
        make_messages_df(spark, second_batch, 2, at(1))
    )
    assert values(timeliness.lateness_losses(feed, [120, 121])) == [
        (120, 3, 1, 5),
        (121, 3, 0, 0),
    ]


def test_reconciliation_reports_missing_and_duplicate_events(spark):
    funnel_events = [
        shop.EVENTS[0],
        *(row for row in shop.EVENTS if row["event_id"] != "e6"),
    ]
    funnel = metrics.funnel(make_events_df(spark, funnel_events))
    assert values(
        consistency.reconcile_funnel(make_events_df(spark, shop.EVENTS), funnel)
    ) == [
        (at(0), -1, 0, 0, 0, 0),
        (at(1), 0, 0, 0, 1, Decimal("100.01")),
    ]
