"""Check the random-walk reports against dense linear algebra reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from cartwake.catalog import QUERIES
from tests.support.captures import read_table
from tests.support.rows import values
from tests.support.walks import compute_absorption_probability, compute_pagerank

BEGIN, WON, LOST = range(3)


@pytest.fixture(params=["odd_capture", "sample_capture"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_timelines(capture_dir, group_key):
    grouped = defaultdict(list)
    for row in sorted(
        read_table(capture_dir), key=lambda row: (row["event_ts"], row["event_id"])
    ):
        grouped[row[group_key]].append(row)
    return grouped.values()


def build_journey(events):
    sources = {}
    for row in events:
        source = "(none)" if row["utm_source"] is None else row["utm_source"]
        sources.setdefault(row["session_id"], source)
        if row["event_type"] == "purchase":
            return [BEGIN, *sources.values(), WON]
    return [BEGIN, *sources.values(), LOST]


def test_page_rank(spark, folder):
    paths = [
        [row["page"] for row in session if row["event_type"] == "page_view"]
        for session in load_timelines(folder, "session_id")
    ]
    pages = sorted({page for path in paths for page in path})
    links = Counter((a, b) for path in paths for a, b in pairwise(path) if a != b)
    scores = dict(values(QUERIES["page_rank"](spark, folder)))
    assert scores == pytest.approx(compute_pagerank(pages, links), rel=1e-7)


def test_removal_effects(spark, folder):
    journeys = [build_journey(events) for events in load_timelines(folder, "user_id")]
    transitions = Counter(
        transition for steps in journeys for transition in pairwise(steps)
    )
    user_counts = Counter(source for steps in journeys for source in set(steps[1:-1]))
    baseline = compute_absorption_probability(transitions, BEGIN, WON)
    assert values(QUERIES["source_removal_effect"](spark, folder)) == [
        (
            source,
            count,
            pytest.approx(
                1
                - compute_absorption_probability(transitions, BEGIN, WON, source)
                / baseline
            ),
        )
        for source, count in sorted(user_counts.items())
    ]
