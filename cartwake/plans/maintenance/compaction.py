"""Small-file compaction to speed up reads of tables written by streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import HOUR, floor_time
from cartwake.functions.events import total
from cartwake.operators.metrics import METRICS
from cartwake.session import run_concurrently
from cartwake.sources.periods import ALL_TIME, Period
from cartwake.sources.warehouse import Warehouse


def compact_warehouse(
    spark: SparkSession, warehouse: Warehouse, period: Period = ALL_TIME
) -> None:
    """Compact small files in the lake's silver, event, serving and gold tables.

    Compaction leaves the data unchanged and is safe to run alongside streams and readers. Hourly
    partitions with no new batches since their last compaction are skipped.
    """
    tables = [warehouse.silver(), *(warehouse.gold(metric.gold) for metric in METRICS)]
    if not warehouse.database:
        tables += [
            warehouse.events(),
            *(warehouse.serving(metric.serving) for metric in METRICS),
        ]
    run_concurrently(spark, [partial(table.compact, spark, period) for table in tables])


def build_hourly_inventory(events: DataFrame) -> DataFrame:
    """Compute hourly control totals and input file counts for the rows read from a table."""
    with_file_name = events.withColumn("file", F.input_file_name())
    return with_file_name.groupBy(floor_time("event_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("event_id").alias("event_ids"),
        total("latency_ms").alias("latency_sum"),
        F.count_distinct("file").alias("files"),
    )
