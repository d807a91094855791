"""Exact percentiles for groups of any size.

Spark's built-in exact percentile collects all distinct values of a group in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.ordered import group_total, scan_groups, running_sum
from cartwake.operators.skew import prefilter_by_keys
from cartwake.scratch import materialize_as_parquet, materialize

# Each bucket is 2% wider than the previous one, so fewer than 4,500 cover all 64-bit values.
_BUCKET_GROWTH = 0.02


def ranked_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct `value`.

    `tally` is the value's row count, `below` is the number of rows in the group with a smaller
    value, and `total` is the group's row count.
    """
    return _with_cumulative_counts(
        rows.groupBy(*keys, "value").agg(F.count("*").alias("tally")), keys
    )


def ranked_near(
    rows: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    limits: Sequence[int] = (),
) -> DataFrame:
    """Like `ranked_values`, but avoids shuffling nearly every row for high-cardinality values.

    A histogram locates the buckets containing the percentiles in `percents` and the values in
    `limits`, and only those are counted per value. Every other bucket is reduced to one row with
    its maximum value. `rows` is read twice, and its keys must not be null.
    """
    row_count = F.count("*").alias("tally")
    bucketed = rows.withColumn("bucket", _log_bucket(F.col("value")))
    bucket_keys = [*keys, "bucket"]
    group_window = Window.partitionBy(*keys)
    cumulative_cols = {
        "below": F.sum("tally").over(group_window.orderBy("bucket")) - F.col("tally"),
        "total": F.sum("tally").over(group_window),
    }
    bucket_counts = bucketed.groupBy(*bucket_keys).agg(
        row_count, F.max("value").alias("value")
    )
    histogram = materialize_as_parquet(bucket_counts.withColumns(cumulative_cols))
    limit_conditions = (
        F.col("bucket") == _log_bucket(F.lit(limit)) for limit in limits
    )
    is_target_bucket = F.array_max(
        F.array(*map(_contains_percentile, percents), *limit_conditions)
    )
    value_counts = (
        prefilter_by_keys(bucketed, histogram.filter(is_target_bucket), bucket_keys)
        .groupBy(*bucket_keys, "value")
        .agg(row_count)
        .join(histogram.filter(is_target_bucket), bucket_keys, "left_semi")
    )
    coarse_counts = histogram.filter(~is_target_bucket).drop(*cumulative_cols)
    return _with_cumulative_counts(
        value_counts.unionByName(coarse_counts).drop("bucket"), keys
    )


def percentile(percent: int) -> Column:
    """Aggregate ranked values to the smallest value with `percent`% of rows at or below it."""
    return F.min(F.when(_contains_percentile(percent), F.col("value")))


def _log_bucket(value: Column) -> Column:
    value = value.cast("double")
    return F.signum(value).cast("int") * F.ceil(F.log1p(F.abs(value)) / _BUCKET_GROWTH)


def _contains_percentile(percent: int) -> Column:
    scaled_rank = F.col("total") * percent
    return scaled_rank.between(
        F.col("below") * 100, (F.col("below") + F.col("tally")) * 100
    )


def _with_cumulative_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = {
        "below": running_sum(F.col("tally")),
        "total": group_total(F.col("tally")),
    }
    return scan_groups(materialize(value_counts), keys, ["value"], **aggregates)
