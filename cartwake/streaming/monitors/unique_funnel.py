"""Funnel metrics with redelivered events deduplicated."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import FUNNEL, funnel
from cartwake.schemas import MESSAGE_METADATA
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.arrivals import first_arrivals, count_deliveries
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out, with_transform

TABLE = replace(FUNNEL.gold, name="unique_funnel_1m")


def start(
    spark: SparkSession, source: Feed, warehouse: Warehouse, options: RunOptions
) -> StreamingQuery:
    """Start a query that computes a per-minute funnel from the first message for each event id.

    Event ids never expire from the state store, so duplicates are detected however late they are.
    """
    events = decode_cleaned(read_messages(spark, source, options), ["amount"])
    deliveries = events.select(
        *MESSAGE_METADATA, "event_id", "event_type", "event_ts", "amount"
    )
    sink = with_transform(
        first_arrivals, with_transform(funnel, fan_out(warehouse.gold(TABLE).add))
    )
    delivery_counts = count_deliveries(deliveries)
    return start_query(TABLE.name, delivery_counts, sink, options, lasting_state=True)
