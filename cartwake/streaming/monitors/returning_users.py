"""Live traffic segmented into new users, returning users and previous buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions import events as E
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import tumbling
from cartwake.operators.skew import lookup, prefilter_by_keys
from cartwake.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, TableSpec
from cartwake.scratch import materialize_as_parquet
from cartwake.session import cached
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out

TABLE = TableSpec(
    "user_segments_1m",
    {
        "window_start": TIMESTAMP,
        "segment": TEXT,
        "events": LONG,
        "purchases": LONG,
        "revenue": DOUBLE,
    },
    time_column="window_start",
    key=("window_start", "segment"),
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that aggregates events and revenue per minute and user segment.

    An event's segment depends on the user's prior activity in `history`, which defaults to the
    warehouse's event table. It is read once at startup and reduced to each user's first event and
    first purchase timestamps. Streamed events are not part of the history until the next restart.
    """
    history = warehouse.events().read(spark) if history is None else history
    first_activity = materialize_as_parquet(
        history.groupBy("user_id").agg(
            F.min("event_ts").alias("first_seen"),
            F.min(F.when(E.is_event_type(E.PURCHASE), F.col("event_ts"))).alias(
                "first_bought"
            ),
        )
    )
    segment = (
        F.when(F.col("first_bought") < F.col("event_ts"), "buyer")
        .when(F.col("first_seen") < F.col("event_ts"), "returning")
        .otherwise("new")
    )
    measures = {
        "events": F.count("*"),
        "purchases": E.count_event_type(E.PURCHASE),
        "revenue": E.revenue(),
    }

    def update_segment_counts(events: DataFrame, batch_name: str) -> None:
        enriched = lookup(
            events,
            prefilter_by_keys(first_activity, events, ["user_id"]),
            ["user_id"],
            "left",
        )
        counts = tumbling(
            enriched.withColumn("segment", segment), ["segment"], measures
        )
        with cached(counts) as increments:
            warehouse.gold(TABLE).add(increments, batch_name)

    messages = read_messages(
        spark, source.paced(spark.sparkContext.defaultParallelism), options
    )
    events = decode_cleaned(messages, ["amount"])
    activity = events.select(
        "msg_offset", "user_id", "event_ts", "event_type", "amount"
    )
    return start_query(TABLE.name, activity, fan_out(update_segment_counts), options)
