from random import Random

import pytest
from pyspark.sql import functions as F

from cartwake.operators import ordered
from cartwake.schemas import LONG, TEXT
from cartwake.session import overriding
from tests.support.plans import LARGE_SCALE_CONF, get_max_task_share, get_physical_plan
from tests.support.rows import make_df, values

COLUMNS = {"group": TEXT, "step": LONG, "value": LONG}


def make_skewed_rows():
    """Generate rows with one hot group, one null group key and mostly null values."""
    rng = Random(1)
    groups = ["hot"] * 8 + ["", "warm", "warm", None]
    return [
        (rng.choice(groups), step, rng.randrange(-9, 9) if rng.random() < 0.2 else None)
        for step in rng.sample(range(900), 900)
    ]


def preceding_values(rows, group, step, backwards=False):
    """Return the group's non-null values that precede `step` in scan order."""
    sorted_rows = sorted(
        (row[1:] for row in rows if row[0] == group), reverse=backwards
    )
    preceding = sorted_rows[: [row_step for row_step, _ in sorted_rows].index(step)]
    return [value for _, value in preceding if value is not None]


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("split_small_groups")


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_sequential_scan(spark, either_way, backwards):
    rows, value = make_skewed_rows(), F.col("value")
    aggregates = {
        "sum": ordered.running_sum(value),
        "least": ordered.running_min(value),
        "greatest": ordered.running_max(value),
        "total": ordered.group_total(value),
    }
    result = ordered.scan_groups(
        make_df(spark, rows, COLUMNS),
        ["group"],
        ["step"],
        backwards=backwards,
        **aggregates,
    )
    expected = []
    for group, step, _ in rows:
        prior = preceding_values(rows, group, step, backwards)
        total = sum(row[2] or 0 for row in rows if row[0] == group)
        expected.append(
            (
                step,
                sum(prior),
                min(prior, default=None),
                max(prior, default=None),
                total,
            )
        )
    assert values(result, "step", *aggregates) == sorted(expected)


def test_previous_non_null_skips_nulls_across_group_splits(spark, either_way):
    rows = make_skewed_rows()
    previous = ordered.previous_non_null(F.col("value"))
    result = ordered.scan_groups(
        make_df(spark, rows, COLUMNS), ["group"], ["step"], before=previous
    )
    expected = {
        step: [None, *preceding_values(rows, group, step)][-1]
        for group, step, _ in rows
    }
    assert values(result, "step", "before") == sorted(expected.items())


def test_recent_values_carry_across_all_null_group_splits(spark, either_way):
    rows, value = make_skewed_rows(), F.col("value")
    result = ordered.with_recent_values(
        make_df(spark, rows, COLUMNS), ["group"], ["step"], value, 3
    )
    expected = {
        step: preceding_values(rows, group, step)[-3:] for group, step, _ in rows
    }
    assert values(result, "step", "recent") == sorted(expected.items())


def test_scan_without_keys_treats_all_rows_as_one_group(spark, either_way):
    result = ordered.scan_groups(
        spark.range(500), [], ["id"], rank=ordered.running_sum(F.lit(1))
    )
    assert values(result) == [(i, i) for i in range(500)]


def test_skewed_group_is_distributed_across_tasks(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id div 6) AS session")
    with overriding(spark, LARGE_SCALE_CONF):
        result = ordered.scan_groups(
            df, ["session"], ["id"], n=ordered.running_sum(F.lit(1))
        )
        assert get_max_task_share(result) < 0.12


def test_scan_uses_plain_window_when_no_group_is_skewed(spark):
    df = spark.range(60_000).selectExpr("id", "id div 6 AS session")
    result = ordered.scan_groups(
        df, ["session"], ["id"], n=ordered.running_sum(F.lit(1))
    )
    assert "Join" not in get_physical_plan(result)
