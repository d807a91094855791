"""Helpers for inspecting Spark query plans and shuffles."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic import dataframe as classic

from cartwake.operators.skew import MIN_HOT_ROWS_SETTING
from cartwake.session import overriding

# Disable partition coalescing and automatic broadcasts so small inputs are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of output rows produced by a single task."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total row count across all shuffles in the plan."""
    with overriding(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return sum(sum(sizes) for _, sizes in _iter_shuffle_partition_sizes(df))


@contextmanager
def watching_plans(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `watch` on every DataFrame written, checkpointed, persisted or collected in the block."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target: DataFrame | DataFrameWriter, *args, **kwargs):
            watch(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("save", "parquet", "jdbc"),
        classic.DataFrame: ("checkpoint", "persist", "collect"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield


@contextmanager
def even_shuffles(spark: SparkSession, slack: int = 100) -> Iterator[None]:
    """Fail if a shuffle partition in the block exceeds three times the mean size plus `slack` rows.

    Adaptive query execution is disabled, so the code under test must handle hot keys itself.
    """

    def assert_no_skew(df: DataFrame) -> None:
        for shuffle, sizes in _iter_shuffle_partition_sizes(df):
            assert (
                max(sizes) <= 3 * sum(sizes) / len(sizes) + slack
            ), f"{shuffle}: {sizes}"

    skew_conf = {
        "spark.sql.adaptive.enabled": "false",
        MIN_HOT_ROWS_SETTING: str(slack),
    }
    with overriding(spark, LARGE_SCALE_CONF | skew_conf), watching_plans(
        assert_no_skew
    ):
        yield


def _iter_shuffle_partition_sizes(df: DataFrame) -> Iterator[tuple[str, list[int]]]:
    """Yield the description and per-partition row counts of each shuffle in a non-adaptive plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            yield node.simpleString(10), list(map(len, node.execute().glom().collect()))
        children = node.children()
        nodes.extend(map(children.apply, range(children.size())))
