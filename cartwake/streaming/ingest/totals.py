"""Control totals for reconciling the curation job's outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.metrics import DEVICES, FUNNEL, PAGES, tumbling
from cartwake.sources.warehouse import Warehouse


def compute_minute_control_totals(
    spark: SparkSession, warehouse: Warehouse
) -> DataFrame:
    """Return per-minute funnel measures, page and device group and event counts, and landed counts.

    `page_events` and `device_events` are equal in a consistent warehouse. `landed_events` is lower
    where messages were duplicated and higher where they arrived too late for the metrics.
    """
    minute_totals = (
        warehouse.gold(FUNNEL.gold).read(spark).select("window_start", *FUNNEL.measures)
    )
    for prefix, metric in (("page", PAGES), ("device", DEVICES)):
        grouped = warehouse.gold(metric.gold).read(spark).groupBy("window_start")
        metric_totals = grouped.agg(
            F.count("*").alias(f"{prefix}_groups"),
            F.sum("event_count").alias(f"{prefix}_events"),
        )
        minute_totals = minute_totals.join(metric_totals, "window_start", "left")
    landed_counts = tumbling(
        warehouse.events().read(spark), [], {"landed_events": F.count("*")}
    )
    return minute_totals.join(
        landed_counts.drop("window_end"), "window_start", "full"
    ).fillna(0)
