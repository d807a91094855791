import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from cartwake.llm.mixing import MixConfig, mix_sources, plan_mix, compute_source_targets
from cartwake.session import overriding
from tests.llm.rows import make_documents, with_clashing_columns, split_words
from tests.support.plans import LARGE_SCALE_CONF

RECIPE = MixConfig((5, 2, 1), budget=1.5, max_epochs=2)


def reference_targets(sizes, recipe):
    """Allocate the budget by weight, redistributing excess until no source exceeds its epoch cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle(recipe.weights)))
    targets = {}
    while True:
        remaining = recipe.budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [
            name for name in shares if shares[name] > recipe.max_epochs * sizes[name]
        ]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = recipe.max_epochs * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 5 + ["Z", "a", "é", "", None]
    regular_rows = [
        (n, "w " * rng.randint(1, 30), None, rng.choice(sources)) for n in range(900)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, "a\u00a0b\vc"),
        *[(903, "x y")] * 2,
    ]
    return [
        *regular_rows,
        *((*row, None, "a") for row in edge_cases),
        (904, "", None, "wordless"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(
        with_clashing_columns(make_documents(spark, rows)), RECIPE
    ).collect()


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("budget", [0.3, 1.5, 3.0])
def test_source_targets_match_reference_implementation(spark, budget):
    rng = random.Random(3)
    sizes = {f"s{n}": int(rng.paretovariate(1)) - 1 for n in range(300)} | {
        None: 9,
        "😀": 4,
    }
    recipe = MixConfig((5, 2, 1), budget, max_epochs=2)
    sizes_df = spark.createDataFrame(sizes.items(), "source string, source_size long")
    targets = {
        row.source: row.target
        for row in compute_source_targets(sizes_df, recipe).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes, recipe))


def test_plan_covers_all_rows_and_approximates_source_targets(rows, plan):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan:
        sampled_words[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.taken in (0, row.size, 2 * row.size)
    expected = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    assert dict(sampled_words) == pytest.approx(
        reference_targets(sizes, RECIPE), abs=30
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 30


def test_mix_is_contiguous_and_ordered_by_virtual_finish_time(plan):
    copies = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in copies] == [
        0,
        *accumulate(r.size for _, r in copies),
    ][:-1]
    cumulative_sizes = defaultdict(int)
    finish_times = []
    for _, row in copies:
        cumulative_sizes[row.source] += row.size
        finish_times.append(cumulative_sizes[row.source] / row.target)
    assert finish_times == sorted(finish_times)


def test_documents_repeat_only_after_full_source_epoch(plan):
    copy_counts = defaultdict(set)
    for row in plan:
        copy_counts[row.source].update([len(row.positions)] if row.size else [])
    assert not any({0, 2} <= counts for counts in copy_counts.values())


def test_plan_depends_on_seed_but_not_partitioning(spark, rows, plan):
    docs = make_documents(spark, rows[::-1]).repartition(5)
    with overriding(spark, LARGE_SCALE_CONF):
        assert sorted(map(str, plan_mix(docs, RECIPE).collect())) == sorted(
            map(str, plan)
        )
    reseeded_plan = plan_mix(docs, MixConfig((5, 2, 1), 1.5, 2, seed=1)).collect()
    assert sorted(map(str, reseeded_plan)) != sorted(map(str, plan))


def test_mix_preserves_columns_and_follows_planned_order(spark, rows, plan):
    docs = with_clashing_columns(make_documents(spark, rows))
    mixed = mix_sources(docs, RECIPE)
    planned = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.collect()] == [doc_id for _, doc_id in planned]


def test_named_weights_exclude_unlisted_sources_and_long_text_is_not_truncated(spark):
    rows = [(1, "w " * 500_000, None, "a"), (2, "w w", None, None), (3, "w", None, "b")]
    plan = plan_mix(make_documents(spark, rows), MixConfig({"a": 1, None: 1}))
    assert {row.doc_id: row.taken for row in plan.collect()} == {1: 500_000, 2: 2, 3: 0}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_documents(spark, rows)
    assert plan_mix(docs, RECIPE).select("target", "taken").collect() == [(0, 0)] * len(
        rows
    )
    assert mix_sources(docs, RECIPE).isEmpty()
