from random import Random

from cartwake.plans.sessions import bots, funnels, summaries
from tests.support.rows import at, event, make_events_df, values


def test_burst_peaks_match_brute_force_sliding_window(spark, split_small_groups):
    rng = Random(5)
    seconds = {
        "across a minute's edge": [59] * 3 + [61] * 3,
        "exactly a minute apart": [0] * 3 + [60] * 3,
        "equal peaks": [30] * 6 + [600] * 6,
        "peak away from the fullest minute": [0] * 7 + [599] * 2 + [600] * 6,
        **{
            f"random {n}": [rng.randrange(900) for _ in range(20 * n)]
            for n in range(1, 8)
        },
    }
    expected = []
    for name, times in sorted(seconds.items()):
        counts = {
            end: sum(end - 60 < time <= end for time in times) for end in sorted(times)
        }
        peak_at = max(counts, key=counts.get)
        if counts[peak_at] >= 6:
            expected.append((name, counts[peak_at], at(0, peak_at), len(times), 1))
    events = [
        event("e", time=at(0, s), session_id=name)
        for name in seconds
        for s in seconds[name]
    ]
    assert (
        values(bots.bursting_sessions(make_events_df(spark, events), threshold=6))
        == expected
    )


def test_funnel_counts_stages_in_order_and_breaks_ties_by_event_id(spark):
    view = "page_view"
    cart = "add_to_cart"
    purchase = "purchase"
    journeys = {
        "complete": [cart, view, "click", cart, purchase, cart],
        "bought before the cart": [view, purchase, cart],
        "carted before the view": [cart, view, purchase],
        "never viewed": [cart, purchase],
    }
    events = [
        event(f"{name} {step}", event_type, session_id=name, device=name)
        for name, event_types in journeys.items()
        for step, event_type in enumerate(event_types)
    ]
    funnel_df = funnels.ordered_funnel(make_events_df(spark, events))
    assert values(funnel_df, "device", "viewed", "carted", "purchased") == [
        ("bought before the cart", 1, 1, 0),
        ("carted before the view", 1, 0, 0),
        ("complete", 1, 1, 1),
        ("never viewed", 0, 0, 0),
    ]


def test_visit_spans_sessions_and_splits_only_when_gap_exceeds_timeout(spark):
    times = {"s1": at(0), "s2": at(30), "s3": at(60, microseconds=1)}
    events = [event(name, time=time, session_id=name) for name, time in times.items()]
    visits_df = summaries.visits(make_events_df(spark, events))
    assert values(visits_df, "visit", "ended_at", "sessions") == [
        (1, at(30), 2),
        (2, times["s3"], 1),
    ]
