"""Row selection by time range or top N per group."""

from collections.abc import Sequence
from operator import ge, le

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.clock import TimestampLike, timestamp_literal, utc_date

DATE_PARTITION = "event_date"


def filter_time_range(
    df: DataFrame,
    column: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Keep rows between `start` and `end`, inclusive. An omitted bound leaves that side open.

    `column` must be the table's time column, because on lake tables the range is also applied to
    the date partition for partition pruning.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is None:
            continue
        df = df.filter(compare(F.col(column), timestamp_literal(bound)))
        if DATE_PARTITION in df.columns:
            df = df.filter(
                compare(F.col(DATE_PARTITION), utc_date(timestamp_literal(bound)))
            )
    return df


def get_time_bounds(df: DataFrame, column: str) -> tuple[int, int] | tuple[None, None]:
    """Return a column's minimum and maximum timestamps, in microseconds since the epoch."""
    epoch_micros = F.unix_micros(column)
    return tuple(df.agg(F.min(epoch_micros), F.max(epoch_micros)).first())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in every map task before the shuffle, so even a very large group sends
    only `n` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
