"""Upserts of cumulative metric snapshots, computed upstream, into serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.metrics import Metric, get_latest_snapshots
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, start_query
from cartwake.streaming.sinks import fan_out


def start_snapshot_upsert(
    snapshots: DataFrame, metric: Metric, warehouse: Warehouse, options: RunOptions
) -> StreamingQuery:
    """Start upserting a stream of snapshots into the metric's serving table.

    A snapshot replaces the stored row only if it ranks higher by `metric.standing()`, so the
    result is independent of arrival order, duplicates and micro-batch boundaries.
    """
    table = warehouse.serving(metric.serving)
    key_cols = list(metric.serving.key)

    def upsert_batch(df: DataFrame, batch: str) -> None:
        existing = table.near(df).select(*key_cols, metric.standing().alias("stored"))
        incoming = get_latest_snapshots(metric.serving.conform(df), metric).join(
            existing, key_cols, "left"
        )
        is_newer = F.isnull("stored") | (metric.standing() > F.col("stored"))
        table.upsert(incoming.filter(is_newer), batch)

    return start_query(
        f"upsert_{metric.serving.name}", snapshots, fan_out(upsert_batch), options
    )
