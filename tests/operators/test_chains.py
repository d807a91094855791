from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from cartwake.operators.chains import compute_visit_probabilities
from cartwake.schemas import LONG, TEXT
from tests.support.rows import make_df, values
from tests.support.walks import compute_absorption_probability

COLUMNS = {"source": TEXT, "target": TEXT, "moves": LONG}
BEGIN, WON, LOST = range(3)


def make_transitions_df(spark, transitions):
    rows = [
        (None if source == BEGIN else source, None if target == WON else target, count)
        for (source, target), count in transitions.items()
        if target != LOST
    ]
    return make_df(spark, rows, COLUMNS)


@pytest.mark.parametrize("tile", [1, 2, 256])
def test_visit_probabilities_match_removal_effects(spark, tile):
    transitions = {
        (BEGIN, "start"): 6,
        (BEGIN, ""): 4,
        ("start", "start"): 2,
        ("start", ""): 3,
        ("start", WON): 1,
        ("start", LOST): 3,
        ("", "start"): 1,
        ("", "success"): 2,
        ("", WON): 4,
        ("success", LOST): 2,
    }
    expected = {
        state: 1
        - compute_absorption_probability(transitions, BEGIN, WON, state)
        / compute_absorption_probability(transitions, BEGIN, WON)
        for state in ("start", "", "success")
    }
    probabilities = compute_visit_probabilities(
        make_transitions_df(spark, transitions), tile
    )
    assert dict(values(probabilities)) == pytest.approx(expected, abs=1e-12)


def test_visit_probabilities_are_zero_when_success_is_unreachable(spark):
    transitions_df = make_df(spark, [(None, "a", 2), ("a", "b", 1)], COLUMNS)
    assert values(compute_visit_probabilities(transitions_df)) == [
        ("a", 0.0),
        ("b", 0.0),
    ]


def test_large_sparse_chain_matches_removal_effects(spark):
    rng = Random(3)
    states = [str(i) for i in range(2_000)]
    journeys = [
        [BEGIN, s, *rng.choices(states, k=3), rng.choice([WON, LOST])] for s in states
    ]
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    probabilities = dict(
        values(compute_visit_probabilities(make_transitions_df(spark, transitions)))
    )
    baseline = compute_absorption_probability(transitions, BEGIN, WON)
    assert len(probabilities) == len(states)
    for state in states[::500]:
        assert probabilities[state] == pytest.approx(
            1
            - compute_absorption_probability(transitions, BEGIN, WON, state) / baseline
        )
