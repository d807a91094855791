import json
from datetime import date

import pytest

from cartwake.plans.maintenance.erasure import (
    erase_users,
    build_erasure_report,
    find_opted_out_users,
)
from cartwake.schemas import MESSAGE
from cartwake.sources import capture
from tests.support.rows import (
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    values,
)
from tests.support.streams import crash_before_commit


@pytest.fixture
def tables(spark):
    """Return synthetic tables where user `gone` has opted out and has sessions `one` and `two`."""
    raw = [
        message({"user_id": "gone", "session_id": "one", "consent": False}, 0),
        message({"user_id": "text", "session_id": "one", "consent": "false"}, 1),
        message({"user_id": "", "consent": False}, 2),
        message("broken", 3, msg_key=b"two"),
        message({"session_id": ""}, 4, msg_key=b""),
    ]
    dead_letters = [
        {"raw_json": json.dumps({"session_id": "two"})},
        {"user_id": "gone"},
    ]
    sessions = {"a": ("gone", "two"), "b": ("gone", ""), "c": ("Gone", "two")}
    events = (
        event(event_id, user_id=user, session_id=session)
        for event_id, (user, session) in sessions.items()
    )
    return {
        capture.RAW: make_df(spark, raw, MESSAGE),
        capture.DEAD_LETTERS: make_messages_df(spark, dead_letters),
        capture.STORED_EVENTS: make_events_df(spark, events),
    }


def test_erases_users_and_their_anonymous_session_rows_after_crash(tables, warehouse):
    users = find_opted_out_users(tables[capture.RAW])
    crash_before_commit(erase_users, tables, users, warehouse)
    erase_users(tables, users, warehouse)
    scrubbed = erase_users(tables, users, warehouse)
    assert values(scrubbed[capture.RAW]) == values(
        tables[capture.RAW].filter("msg_offset % 3 != 0")
    )
    assert values(build_erasure_report(tables, scrubbed)) == [
        (capture.DEAD_LETTERS, date(2024, 1, 1), 1, 1, 0),
        (capture.RAW, date(2024, 1, 1), 2, 3, 2),
        (capture.STORED_EVENTS, date(2024, 1, 1), 2, 1, 1),
    ]


def test_rejects_existing_output_from_different_erasure(spark, tables, warehouse):
    erase_users(tables, find_opted_out_users(tables[capture.RAW]), warehouse)
    with pytest.raises(FileExistsError):
        erase_users(
            tables, spark.createDataFrame([("text",)], "user_id string"), warehouse
        )
