import math
from functools import partial
from random import Random

import pytest

from cartwake.operators.percentiles import percentile, ranked_near, ranked_values
from cartwake.schemas import LONG, TEXT
from tests.support.rows import make_df, values

PERCENTILES = (1, 50, 99, 100)


@pytest.mark.parametrize("split", [False, True], ids=["whole groups", "split groups"])
@pytest.mark.parametrize(
    "rank",
    [ranked_values, partial(ranked_near, percents=PERCENTILES)],
    ids=["all", "near"],
)
def test_group_percentiles_use_nearest_rank_method(request, spark, rank, split):
    if split:
        request.getfixturevalue("split_small_groups")
    rng = Random(3)
    groups = {
        "one": [-7],
        "two": [1, 2],
        "ties": [i // 2 for i in range(200)],
        "extremes": [-(2**63), 0, 0, 2**63 - 1],
        "one bucket": [10**15 + rng.randrange(500) for _ in range(400)],
        "wide": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 12)) for _ in range(300)
        ],
    }
    rows = [(name, value) for name, members in groups.items() for value in members]
    ranked = rank(make_df(spark, rows, {"group": TEXT, "value": LONG}), ["group"])
    assert values(ranked.groupBy("group").agg(*map(percentile, PERCENTILES))) == [
        (
            name,
            *(
                sorted(members)[math.ceil(p * len(members) / 100) - 1]
                for p in PERCENTILES
            ),
        )
        for name, members in sorted(groups.items())
    ]


def test_ranked_near_ranks_small_subset_of_high_cardinality_input(spark):
    df = spark.range(100_000).selectExpr("'all' AS group", "id AS value")
    assert ranked_near(df, ["group"], [50]).count() < 2_000
