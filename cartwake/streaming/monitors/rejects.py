"""Tracks the reject rate of raw messages, with failure counts per validation rule."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.clock import MINUTE, floor_time
from cartwake.operators.cleaning import CHECKED_FIELDS, DEFAULT_RULES, Rules
from cartwake.operators.codec import decode_raw
from cartwake.schemas import DOUBLE, TIMESTAMP, LONG, TableSpec
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out

TABLE = TableSpec(
    "reject_rate_1m",
    {
        "window_start": TIMESTAMP,
        "messages": LONG,
        "rejected": LONG,
        "reject_rate": DOUBLE,
        **{f"bad_{name}": LONG for name in CHECKED_FIELDS},
    },
    time_column="window_start",
    key=("window_start",),
)


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start counting raw messages per arrival minute, counting rejects under every rule they fail.

    Arrival time is used because rejects often have no event time. There is no watermark, so
    nothing is dropped; the state is a single small row per minute.
    """
    decoded = decode_raw(read_messages(spark, source, options), CHECKED_FIELDS)
    counts = decoded.groupBy(floor_time("broker_ts", MINUTE).alias("window_start")).agg(
        F.count("*").alias("messages"),
        F.count_if(rules.rejects()).alias("rejected"),
        *(
            F.count_if(is_invalid).alias(f"bad_{name}")
            for name, is_invalid in rules.failures().items()
        ),
    )
    rates = counts.withColumn("reject_rate", F.col("rejected") / F.col("messages"))
    return start_query(
        TABLE.name, rates, fan_out(warehouse.gold(TABLE).upsert), options
    )
