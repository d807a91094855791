import pytest

from cartwake.operators import skew
from cartwake.session import overriding
from tests.support.plans import LARGE_SCALE_CONF, get_max_task_share, get_physical_plan
from tests.support.rows import values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share a key and a few keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id div 6 END"
    return spark.range(60_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(9_000).selectExpr("id AS key", "-id AS found")


def test_find_hot_keys_returns_only_groups_too_large_for_one_task(spark, rows):
    assert values(skew.find_hot_keys(rows, ["key"]), "key") == [0]
    assert skew.find_hot_keys(rows, ["id"]) is None
    assert skew.find_hot_keys(rows.filter("id < 9000"), ["key"]) is None


@pytest.mark.parametrize("lookup", [skew.lookup, skew.stored_lookup])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, lookup, how):
    assert values(lookup(rows, table, ["key"], how)) == values(
        rows.join(table, "key", how)
    )


def test_lookup_distributes_hot_key_across_tasks(spark, rows, table):
    with overriding(spark, LARGE_SCALE_CONF):
        assert get_max_task_share(rows.join(table, "key", "left")) > 1 / 3
        assert get_max_task_share(skew.lookup(rows, table, ["key"], "left")) < 0.12


def test_lookup_distributes_null_keys_and_supports_unhashable_columns(
    spark, rows, table
):
    df = rows.selectExpr(
        "nullif(key, 0) AS key", "map(1, id) AS tags", "parse_json('1') AS extra"
    )
    with overriding(spark, LARGE_SCALE_CONF):
        joined = skew.lookup(df, table, ["key"], "left").select("key", "found")
        assert get_max_task_share(joined) < 0.12
        assert values(joined) == values(df.join(table, "key", "left"), "key", "found")


def test_stored_lookup_avoids_shuffle_for_small_table(rows):
    joined = skew.stored_lookup(rows, rows.groupBy("key").count(), ["key"])
    assert "hashpartitioning" not in get_physical_plan(joined)


def test_prefilter_restricts_table_to_keys_of_small_batch(spark, table):
    batch = spark.range(8_998, 9_005).toDF("key")
    assert values(skew.prefilter_by_keys(table, batch, ["key"]), "key") == [
        8_998,
        8_999,
    ]


def test_prefilter_does_not_broadcast_large_batch(spark, table, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 5)
    result = skew.prefilter_by_keys(table, spark.range(6).toDF("key"), ["key"])
    assert "Broadcast" not in get_physical_plan(result)
    assert result.count() == table.count()
