"""Seven sample events whose aggregates can be verified by hand."""

from tests.support.rows import at, event

_SECOND_USER = {
    "user_id": "u2",
    "session_id": "s2",
    "device": "mobile",
    "country": "US",
}
_UNLABELLED = {"user_id": "u2", "session_id": "s3", "device": None, "country": None}

EVENTS = [
    event("e1", "page_view", at(0, 0)),
    event("e2", "page_view", at(0, 20), latency_ms=0, **_SECOND_USER),
    event("e3", "click", at(0, 30), latency_ms=None),
    event("e4", "add_to_cart", at(0, 40), page="/laptop", amount=5.0),
    event("e5", "purchase", at(0, 59.999999), page="/checkout", amount=19.99),
    event("e6", "purchase", at(1, 0), page="/checkout", amount=100.01, **_SECOND_USER),
    event("e7", "search", at(2, 10), page="/search", amount=None, **_UNLABELLED),
]
