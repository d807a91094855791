"""SCD Type 2 history of each user's device and country, for point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import TimestampLike, timestamp_literal
from cartwake.functions.events import labelled
from cartwake.operators.ordered import (
    running_min,
    previous_non_null,
    scan_groups,
    running_sum,
)
from cartwake.operators.skew import prefilter_by_keys
from cartwake.schemas import EVENT_ORDER, TIMESTAMP, LONG, TEXT, TableSpec
from cartwake.scratch import materialize_as_parquet
from cartwake.sources.tables import KeyedTable
from cartwake.sources.warehouse import Warehouse

_TRACKED_ATTRIBUTES = {"device": TEXT, "country": TEXT}
USER_HISTORY = TableSpec(
    "user_history",
    {
        "user_id": TEXT,
        "version": LONG,
        **_TRACKED_ATTRIBUTES,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "events": LONG,
    },
    time_column="valid_from",
    key=("valid_from", "user_id", "version"),
)


def build_scd2_versions(events: DataFrame) -> DataFrame:
    """Build one version per run of consecutive user events with the same device and country.

    A version is valid from its first event (inclusive) to the next version's start (exclusive).
    """
    user_events = events.select(
        "user_id", *EVENT_ORDER, *map(labelled, _TRACKED_ATTRIBUTES)
    )
    attributes = F.struct(*_TRACKED_ATTRIBUTES)
    with_previous = scan_groups(
        materialize_as_parquet(user_events),
        ["user_id"],
        EVENT_ORDER,
        was=previous_non_null(attributes),
    )
    change_flag = (~attributes.eqNullSafe(F.col("was"))).cast("long")
    with_change_flag = materialize_as_parquet(
        with_previous.withColumn("opens", change_flag).drop("was")
    )
    with_change_count = scan_groups(
        with_change_flag, ["user_id"], EVENT_ORDER, opened=running_sum(F.col("opens"))
    )
    version = (F.col("opened") + F.col("opens")).alias("version")
    versions = with_change_count.groupBy("user_id", version, *_TRACKED_ATTRIBUTES).agg(
        F.min("event_ts").alias("valid_from"), F.count("*").alias("events")
    )
    next_valid_from = running_min(F.col("valid_from"))
    return scan_groups(
        materialize_as_parquet(versions),
        ["user_id"],
        ["version"],
        backwards=True,
        valid_to=next_valid_from,
    )


def update_history(
    events: DataFrame, new_events: DataFrame, warehouse: Warehouse, batch_id: str
) -> KeyedTable:
    """Incrementally update the history. `events` holds all events to date, including `new_events`.

    A late event can split or renumber existing versions, so the full history of each user in
    `new_events` is recomputed. Only changed rows are written, and other users are unaffected.
    """
    table = warehouse.keyed("marts", USER_HISTORY)
    affected_users = materialize_as_parquet(new_events.select("user_id").distinct())

    def filter_affected_users(df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, affected_users, ["user_id"]).join(
            affected_users, "user_id", "left_semi"
        )

    existing_versions = filter_affected_users(table.read(events.sparkSession))
    table.replace(
        existing_versions, build_scd2_versions(filter_affected_users(events)), batch_id
    )
    return table


def as_of(history: DataFrame, timestamp: TimestampLike) -> DataFrame:
    """Return the version of each user that was valid at `timestamp`."""
    still_valid = F.coalesce(
        F.col("valid_to") > timestamp_literal(timestamp), F.lit(True)
    )
    return history.filter(
        (F.col("valid_from") <= timestamp_literal(timestamp)) & still_valid
    )
