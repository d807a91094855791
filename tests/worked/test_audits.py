import json
from datetime import date
from decimal import Decimal

from cartwake import schemas
from tests.support.rows import as_sent, at, event, message

FIRST_DAY = date(2024, 1, 1)


def snapshots(spec, *rows):
    """Build one-minute window snapshots from `(start_minute, *other_columns, amount)` tuples."""
    full_rows = (
        (at(minute), at(minute + 1), *rest, Decimal(amount))
        for minute, *rest, amount in rows
    )
    return [dict(zip(spec.columns, row, strict=True)) for row in full_rows]


def test_dead_letters_are_grouped_by_set_of_violated_rules(answer):
    def make_dead_letter(**overrides):
        return {
            "raw_json": json.dumps(as_sent(event("", time="2024-01-01")) | overrides)
        }

    # The malformed dead letters are synthetic test data.
    payloads = [
        make_dead_letter(),
        *[make_dead_letter(ts="soon", event_type="Click")] * 2,
        {"raw_json": "{"},
        {},
        "{",
    ]
    rows = answer("dead_letter_triage", dead_letters=map(message, payloads, range(6)))
    assert rows == [
        (FIRST_DAY, "", 1, 1),
        (FIRST_DAY, "event_id,event_type,ts,user_id,session_id,page", 3, 1),
        (FIRST_DAY, "event_type,ts", 2, 1),
    ]


def test_redelivery_in_different_time_zone_counts_as_same_version(answer):
    payloads = [
        event("same", amount=None),
        event(
            "same", time="2024-01-01T01:00:00+01:00", amount=None, cleaned_at="later"
        ),
        event("", referrer=None),
        event("", referrer=""),
        event("once"),
        event("once", page=None),
    ]
    messages = [message(payload, n, at(n)) for n, payload in enumerate(payloads)]
    rows = answer("duplicate_event_audit", cleaned_messages=messages)
    assert rows == [("", 2, 2, at(2), at(3)), ("same", 2, 1, at(0), at(1))]


def test_partition_balance_groups_null_keys_and_breaks_ties_by_lowest_key(answer):
    keys = [(0, key) for key in (None, None, None, b"", b"a", b"a")] + [
        (1, b"b"),
        (1, b"a"),
    ]
    messages = [
        message("", n, msg_partition=p, msg_key=key) for n, (p, key) in enumerate(keys)
    ]
    assert answer("partition_balance_audit", raw_messages=messages) == [
        ("raw_messages", 0, 6, 1.5, 3, None, 0.5),
        ("raw_messages", 1, 2, 0.5, 2, "a", 0.5),
    ]


def test_clock_skew_of_exactly_two_minutes_is_not_flagged(answer):
    messages = [
        message(event("a", time=at(2), session_id="punctual"), 0),
        message(event("b", time=at(3, microseconds=1)), 1, at(1)),
        message(event("c", time=at(65, 0.9)), 2, at(5)),
    ]
    rows = answer("fast_clock_audit", fast_clock_messages=messages)
    assert rows == [("s1", 2, 3_600, at(1), at(63, 0.9))]


def test_overcount_compares_all_snapshots_with_current_snapshots(answer):
    updated_window = [
        (0, "tv", "GB", *counts)
        for counts in ((1, 1, 9), (2, 0, 7), (2, 1, 5), (2, 1, 5))
    ]
    unchanged_windows = [(1, "tv", "GB", 2, 0, 0), (0, "", "", 0, 0, 0)]
    snapshot_log = snapshots(
        schemas.DEVICE_METRICS, *updated_window, *unchanged_windows
    )
    assert answer("snapshot_overcount_audit", device_snapshots=snapshot_log) == [
        (FIRST_DAY, "", "", 1, 1, 0, 0, 0, 0, None),
        (FIRST_DAY, "tv", "GB", 5, 2, 9, 4, 26, 5, 2.25),
    ]


def test_attribute_conflicts_count_case_differences_and_empty_strings_but_not_nulls(
    answer,
):
    rows = answer(
        "session_attribute_conflicts",
        event("a", device=None),
        event("b", device=None, country="gb", utm_source=""),
        event("c", session_id="calm", utm_source=None),
        event("d", session_id="calm"),
    )
    assert rows == [("s1", 2, 1, 0, 2, 2)]


def test_delay_percentiles_use_nearest_rank(answer):
    delays = [-1, *[0] * 9, *[5] * 8, 120_000_000, 120_000_001]
    times = (at(microseconds=-delay) for delay in delays)
    events = (
        event(str(n), time=time, ingested_at=at(0)) for n, time in enumerate(times)
    )
    rows = answer("ingest_delay_percentiles", *events)
    assert rows == [(at(0), 20, 0, 120_000_000, 120_000_001, 120_000_001, 1, 1)]
