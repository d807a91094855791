from tests.support.rows import at, event


def test_session_summary_uses_first_event_attributes_including_nulls(answer):
    rows = answer(
        "session_summary",
        event("b", "add_to_cart", page="/b", amount=99),
        event("a", page="", user_id="guest", device=None, utm_source=None),
        event("c", "purchase", at(days=2), page="/b", amount=None),
        event("d", "purchase", at(days=2), page="/d", amount=3),
    )
    assert rows == [
        ("s1", "guest", None, "GB", None, "", "/d", at(0), at(days=2), 4, 3, 1, 1, 2, 3)
    ]


def test_product_page_conversion_requires_purchase_after_add_to_cart(answer):
    rows = answer(
        "product_page_conversion",
        event("a", page="/seen"),
        event("b", "add_to_cart", page="/seen"),
        event("c", "purchase", page="/checkout"),
        event("d", "add_to_cart", page="/unseen"),
        event("e", "add_to_cart", page="/seen", session_id="s2"),
    )
    assert rows == [("/seen", 1, 2, 1, 2, 0.5), ("/unseen", 0, 1, 0, None, 1)]


def test_time_to_purchase_uses_first_purchase_and_truncates_to_seconds(answer):
    rows = answer(
        "time_to_purchase",
        event("a", device=None, utm_source=None),
        event("b", "purchase", at(0, 59.999)),
        event("c", "purchase", at(9)),
        event("d", "purchase", session_id="s2", device=None, utm_source=None),
        event("e", session_id="no purchase"),
    )
    assert rows == [("unknown", "(none)", 2, 0, 59)]


def test_load_time_buckets_include_lower_bound_and_skip_unmeasured_views(answer):
    rows = answer(
        "load_time_conversion",
        *(event(f"a{n}", latency_ms=ms) for n, ms in enumerate([None, 0, -1, 50, 900])),
        event("b", "purchase", amount=4),
        event("c", session_id="s2", latency_ms=99),
        event("d", session_id="s3", latency_ms=49),
        event("e", "purchase", session_id="no view"),
    )
    assert rows == [(0, 1, 0, 0, 0), (50, 2, 1, 4, 0.5)]
