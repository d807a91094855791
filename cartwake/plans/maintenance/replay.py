"""Recover events from the dead-letter queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators import cleaning, codec
from cartwake.operators.skew import lookup, prefilter_by_keys
from cartwake.scratch import materialize
from cartwake.sources.warehouse import CLEANED_FEED, QUARANTINE_FEED, Warehouse


def replay_dead_letters(
    dead_letters: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    batch: str,
    rules: cleaning.Rules = cleaning.DEFAULT_RULES,
) -> DataFrame:
    """Repair dead-letter payloads where possible and reapply the cleaning rules.

    Events that are now valid and not yet in `events` are deduplicated, published to the cleaned
    feed and returned. Records that are still invalid are published to the quarantine feed.
    """
    payloads = materialize(codec.decode_raw(codec.unwrap_dead_letters(dead_letters)))
    repaired = materialize(repair_payloads(payloads, events))
    valid = cleaning.unique_events(
        cleaning.accepted_events(repaired.drop("raw_json"), rules)
    )
    existing_ids = prefilter_by_keys(events.select("event_id"), repaired, ["event_id"])
    recovered = materialize(valid.join(existing_ids, "event_id", "left_anti"))

    rejected = cleaning.rejected_events(repaired, rules)
    warehouse.feed(CLEANED_FEED).publish(codec.encode_cleaned(recovered), batch)
    warehouse.feed(QUARANTINE_FEED).publish(codec.encode_dead_letters(rejected), batch)
    return recovered


def repair_payloads(payloads: DataFrame, events: DataFrame) -> DataFrame:
    """Fill a null `event_ts` from the broker timestamp and a null `user_id` from the session.

    The user is inferred only if all of the session's stored events have the same `user_id`.
    """
    session_users = (
        prefilter_by_keys(events, payloads.filter(F.isnull("user_id")), ["session_id"])
        .groupBy("session_id")
        .agg(F.min("user_id").alias("owner"), F.max("user_id").alias("other"))
        .filter(F.col("owner") == F.col("other"))
        .drop("other")
    )
    repair_columns = {
        "time_repaired": F.isnull("event_ts"),
        "user_repaired": F.isnull("user_id") & F.isnotnull("owner"),
        "event_ts": F.coalesce("event_ts", "broker_ts"),
        "user_id": F.coalesce("user_id", "owner"),
    }
    return (
        lookup(payloads, session_users, ["session_id"], "left")
        .withColumns(repair_columns)
        .drop("owner")
    )
