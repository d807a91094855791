from datetime import date

from tests.support.rows import at, event


def day(day_of_month):
    return date(2024, 1, day_of_month)


def test_retention_counts_calendar_days_since_first_user_event(answer):
    rows = answer(
        "retention_cohorts",
        event("a", time=at(days=1, microseconds=-1)),
        event("b", "purchase", at(days=1), amount=5),
        event("c", "purchase", at(days=1), amount=None),
        event("d", "add_to_cart", user_id="", amount=9),
        event("e", "purchase", at(days=3), user_id="u1 ", amount=-2),
    )
    assert rows == [
        (day(1), 0, 2, 2, 1, 0),
        (day(1), 1, 2, 1, 0.5, 5),
        (day(4), 0, 1, 1, 1, -2),
    ]


def test_weekly_active_window_is_exactly_seven_days(answer):
    visits = [(0, ""), (0, ""), (6, "b"), (7, "b"), (7, "c"), (20, "")]
    events = (
        event(str(n), time=at(days=d), user_id=user)
        for n, (d, user) in enumerate(visits)
    )
    assert answer("active_users_rolling", *events) == [
        (day(1), 1, 1, 1, 1),
        (day(7), 1, 1, 2, 0.5),
        (day(8), 2, 1, 2, 1),
        (day(21), 1, 0, 1, 1),
    ]


def test_buyers_with_equal_values_get_equal_scores(answer):
    rows = answer(
        "buyer_value_scores",
        event("a", "purchase", at(1), user_id="", amount=None),
        event("b", "purchase", at(1), user_id="b", amount=-3),
        event("c", "purchase", at(0), user_id="c", amount=4),
        event("d", "purchase", at(2), user_id="c", amount=-4),
        event("e", "add_to_cart", at(9), user_id="browser", amount=50),
    )
    assert rows == [
        ("", at(1), 1, 0, 1, 1, 2),
        ("b", at(1), 1, -3, 1, 1, 1),
        ("c", at(2), 2, 0, 4, 4, 2),
    ]


def test_identity_groups_link_users_transitively_except_via_empty_ids(answer):
    pairs = [
        ("b", "1"),
        ("a", "1"),
        ("a", "2"),
        ("Z", "2"),
        ("", "2"),
        ("x", ""),
        ("y", ""),
    ]
    events = (
        event(str(n), user_id=user, session_id=session)
        for n, (user, session) in enumerate(pairs)
    )
    assert answer("identity_groups", *events) == [
        ("", "", 1),
        *((user, "Z", 3) for user in "Zab"),
        ("x", "x", 1),
        ("y", "y", 1),
    ]


def test_late_event_splits_user_history_version(answer):
    rows = answer(
        "user_attribute_history",
        event("a", time=at(0), device=None),
        event("c", time=at(5), device="unknown"),
        event("other", user_id="u2", country=""),
        event("b", time=at(5), device="tv", ingested_at=at(days=900)),
    )
    assert rows == [
        ("u1", 1, "unknown", "GB", at(0), at(5), 1),
        ("u1", 2, "tv", "GB", at(5), at(5), 1),
        ("u1", 3, "unknown", "GB", at(5), None, 1),
        ("u2", 1, "desktop", "", at(0), None, 1),
    ]
