"""Tracks the outcome of each add-to-cart event: purchased, abandoned or still open."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions import events as E
from cartwake.functions.clock import timestamp_literal, duration_micros, add_duration
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.ordered import running_min, scan_groups
from cartwake.operators.selection import get_time_bounds
from cartwake.operators.skew import prefilter_by_keys
from cartwake.schemas import TIMESTAMP, LONG, TEXT, TableSpec
from cartwake.session import cached
from cartwake.sources.feeds import Feed
from cartwake.sources.periods import Period
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions, read_messages, start_query
from cartwake.streaming.sinks import fan_out

_CART_COLUMNS = {
    "msg_partition": LONG,
    "msg_offset": LONG,
    "event_id": TEXT,
    "session_id": TEXT,
    "page": TEXT,
    "cart_ts": TIMESTAMP,
}
TABLE = TableSpec(
    "cart_outcomes",
    {**_CART_COLUMNS, "purchase_ts": TIMESTAMP, "outcome": TEXT},
    time_column="cart_ts",
    key=("msg_partition", "msg_offset", "cart_ts"),
)
_PURCHASES = TableSpec(
    "purchase_times", {"session_id": TEXT, "event_ts": TIMESTAMP}, "event_ts"
)
_CLOCK = TableSpec("cart_clock", {"event_ts": TIMESTAMP}, "event_ts")


def start(
    spark: SparkSession,
    source: Feed,
    warehouse: Warehouse,
    options: RunOptions,
    patience: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start matching each cart add to its session's next purchase within the `patience` timeout.

    A stream-stream join would pair every cart in a busy session with every purchase. Instead,
    each batch computes outcomes for new carts, open carts, and stored carts close in time to its
    purchases. Late events are never dropped: a late purchase updates an abandoned cart to
    purchased.
    """
    table = warehouse.gold(TABLE)
    purchase_log = warehouse.log("state", _PURCHASES)
    clock_log = warehouse.log("state", _CLOCK)

    def update_outcomes(events: DataFrame, batch: str) -> None:
        batch_spark = events.sparkSession
        new_purchases = events.filter(E.is_event_type(E.PURCHASE))
        _, batch_max_ts = get_time_bounds(events, "event_ts")
        stored_max_ts = clock_log.newest_time(batch_spark, default=batch_max_ts)
        purchase_log.append(new_purchases, batch)

        open_since = stored_max_ts - duration_micros(patience)
        lookup_period = replace(
            Period.around(new_purchases, "event_ts", patience), end=open_since - 1
        )
        closed_carts = prefilter_by_keys(
            table.read(batch_spark, lookup_period), new_purchases, ["session_id"]
        )
        existing = table.read(batch_spark, Period(open_since)).unionByName(closed_carts)
        new_carts = events.filter(E.is_event_type(E.ADD_TO_CART)).withColumnRenamed(
            "event_ts", "cart_ts"
        )
        carts = new_carts.select(*_CART_COLUMNS).unionByName(
            existing.select(*_CART_COLUMNS)
        )

        # Stored carts already record their best match so far, so only new carts need the log.
        purchase_history = purchase_log.read(
            batch_spark, Period.around(new_carts, "cart_ts", patience)
        )
        prior_purchases = prefilter_by_keys(purchase_history, new_carts, ["session_id"])
        matched = existing.select(
            "session_id", F.col("purchase_ts").alias("event_ts")
        ).dropna()
        purchase_dfs = (
            df.select(*_PURCHASES.columns)
            for df in (new_purchases, prior_purchases, matched)
        )
        with cached(carts) as carts, cached(
            reduce(DataFrame.union, purchase_dfs)
        ) as purchases:
            table.replace(
                existing,
                cart_outcomes(
                    carts, purchases, max(stored_max_ts, batch_max_ts), patience
                ),
                batch,
            )
        clock_log.append(
            batch_spark.range(1).select(
                timestamp_literal(batch_max_ts).alias("event_ts")
            ),
            batch,
        )

    messages = read_messages(
        spark, source.paced(spark.sparkContext.defaultParallelism), options
    )
    events = options.plausible(decode_cleaned(messages, []))
    activity = events.drop("msg_key", "broker_ts", "user_id")
    return start_query(TABLE.name, activity, fan_out(update_outcomes), options)


def cart_outcomes(
    carts: DataFrame, purchases: DataFrame, now: int, patience: timedelta
) -> DataFrame:
    """Compute each cart's `purchase_ts` and `outcome` as of `now` (epoch microseconds)."""
    timeline = carts.withColumn("at", F.col("cart_ts")).unionByName(
        purchases.select("session_id", F.col("event_ts").alias("at")).distinct(),
        allowMissingColumns=True,
    )
    # In descending order, a purchase is scanned before any carts with the same timestamp.
    with_next_purchase = scan_groups(
        timeline.withColumn("is_purchase", F.isnull("cart_ts")),
        ["session_id"],
        ["at", "is_purchase", "msg_partition", "msg_offset"],
        backwards=True,
        next_purchase=running_min(F.when(F.col("is_purchase"), F.col("at"))),
    )
    deadline = add_duration("cart_ts", patience)
    is_converted = F.col("next_purchase") <= deadline
    outcome = F.when(is_converted, "purchased").when(
        timestamp_literal(now) > deadline, "abandoned"
    )
    return with_next_purchase.filter(~F.col("is_purchase")).select(
        *_CART_COLUMNS,
        F.when(is_converted, F.col("next_purchase")).alias("purchase_ts"),
        outcome.otherwise("open").alias("outcome"),
    )
