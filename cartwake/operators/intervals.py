"""Gap-based sessionization of time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.clock import add_duration


def sessionize_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Add `stretch`, a 1-based session number per key that increments when inactivity exceeds `gap`.

    All intervals for a key are processed in one task. Pass aggregates per time bucket rather than
    raw events, so the time range bounds the row count. Events within a bucket of length `gap`
    always belong to the same session.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col(start_col) > add_duration(prev_max_end, gap), F.lit(True)
    )
    flagged = intervals.withColumn("stretch", is_new_session.cast("long"))
    return flagged.withColumn("stretch", F.sum("stretch").over(window))
