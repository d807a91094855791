from collections import Counter
from itertools import combinations
from random import Random

import pytest

from cartwake.operators import pairs
from cartwake.schemas import TEXT
from tests.support.rows import make_df, values

COLUMNS = {"basket": TEXT, "item": TEXT}


def brute_force_pairs(baskets, threshold):
    support = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    return [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            pytest.approx(count * len(baskets) / support[a] / support[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= threshold
    ]


def make_baskets_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return make_df(spark, rows, COLUMNS)


@pytest.mark.parametrize("threshold", [1, 3])
def test_pairs_match_brute_force_with_duplicate_baskets_and_multiword_bitmasks(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 8)
    rng = Random(2)
    items = ["", "é", "😀", "ｚ", *map(str, range(200))]
    sizes = [150, 120, *[20] * 150, *[1, 2, 3] * 30]
    baskets = [rng.choices(items, k=size) for size in sizes]
    baskets += baskets[::7] + baskets[::21] * 3
    result = pairs.find_frequent_pairs(make_baskets_df(spark, baskets), threshold)
    assert values(result) == brute_force_pairs(baskets, threshold)


def test_baskets_with_all_items_are_counted_without_enumerating_pairs(spark):
    """Each of the two crawler baskets would expand to 450 million pairs of frequent items."""
    items = [f"{i:05d}" for i in range(30_000)]
    baskets = [items, items, *zip(items[::2], items[1::2], strict=True)]
    result = pairs.find_frequent_pairs(make_baskets_df(spark, baskets), 3)
    assert values(result, "item_a", "item_b", "baskets") == [
        (*pair, 3) for pair in baskets[2:]
    ]


def test_hundreds_of_large_baskets_are_all_counted_with_bitmasks(spark, monkeypatch):
    unmasked_row_counts = []
    original_counted = pairs._counted

    def counted_spy(tiled, *args):
        unmasked_row_counts.append(tiled.filter("bit IS NULL").count())
        return original_counted(tiled, *args)

    monkeypatch.setattr(pairs, "_counted", counted_spy)
    rng = Random(4)
    items = [str(i) for i in range(160)]
    baskets = [rng.sample(items, 140) for _ in range(200)]
    assert values(
        pairs.find_frequent_pairs(make_baskets_df(spark, baskets), 3)
    ) == brute_force_pairs(baskets, 3)
    assert unmasked_row_counts == [0]
