from datetime import date

from tests.support.rows import at, event


def make_session_events(session_id, *steps):
    """Build events with the same timestamp, ordered by ID. Each step is a page path or event type."""
    step_fields = (
        {"page": s} if s[:1] in ("", "/") else {"event_type": s} for s in steps
    )
    common_fields = {"session_id": session_id, "amount": 1}
    return [
        event(f"{session_id}{n}", **common_fields, **fields)
        for n, fields in enumerate(step_fields)
    ]


def test_transitions_skip_non_view_events_and_allow_self_loops(answer):
    events = [
        *make_session_events("a", "/", "click", "/", "/", ""),
        *make_session_events("b", "/", ""),
        *make_session_events("c", "/alone"),
    ]
    assert answer("page_transitions", *events) == [
        ("/", "", 2, 2, 0.5),
        ("/", "/", 2, 1, 0.5),
    ]


def test_path_uses_last_three_views_and_is_not_reset_by_purchase(answer):
    steps = ["purchase", "/a", "purchase", "/b", "/b", "", "purchase", "purchase"]
    rows = answer("top_paths_to_purchase", *make_session_events("a", *steps))
    assert rows == [("", 1, 1), ("/a", 1, 1), ("/b > /b > ", 2, 2)]


def test_top_100_paths_break_ties_lexicographically(answer):
    events = (
        row
        for n in range(101)
        for row in make_session_events(f"{n}-", f"/{n:03}", "purchase")
    )
    assert answer("top_paths_to_purchase", *events) == [
        (f"/{n:03}", 1, 1) for n in range(100)
    ]


def test_single_view_session_is_bounce_regardless_of_other_events(answer):
    events = [
        *make_session_events("a", "click", "/", "purchase"),
        *make_session_events("b", "/", "/", "/", ""),
    ]
    rows = answer("entry_exit_pages", *events)
    assert rows == [("", 1, 0, 1, 0, None, 1), ("/", 4, 2, 1, 1, 0.5, 0.25)]


def test_dwell_times_over_30_minutes_are_counted_and_included_in_percentiles(answer):
    views = [(0, "/"), (1, "/"), (31, "/"), (151, "/slow"), (271, "/last")]
    events = (event(str(minute), time=at(minute), page=page) for minute, page in views)
    rows = answer("page_dwell_times", *events)
    assert rows == [("/", 3, 1, 1_800, 7_200), ("/slow", 1, 1, 7_200, 7_200)]


def test_search_outcome_is_page_view_repeat_search_or_exit(answer):
    events = [
        *make_session_events("a", "search", "search", "/", "search"),
        *make_session_events("b", "search"),
    ]
    [row] = answer("search_outcomes", *(row | {"device": None} for row in events))
    assert row[:6] == (date(2024, 1, 1), "unknown", 4, 1, 1, 2)
