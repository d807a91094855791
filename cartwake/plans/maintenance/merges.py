"""Backfill stored tables from a batch of missed cleaned messages.

The caller supplies the batch ID. Each table applies a batch ID only once, so merges are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.money import event_cents
from cartwake.operators.cleaning import serving_events, unique_events
from cartwake.operators.codec import decode_cleaned
from cartwake.operators.metrics import FUNNEL, funnel
from cartwake.schemas import EVENT_DETAILS
from cartwake.scratch import materialize
from cartwake.sources.database import DatabaseTable
from cartwake.sources.tables import BATCH, KeyedTable, LogTable
from cartwake.sources.warehouse import Warehouse


def merge_events(
    messages: DataFrame, event_table: LogTable | DatabaseTable, batch: str
) -> None:
    """Insert the first message for each new event ID. Existing rows are never updated."""
    deduplicated = unique_events(decode_cleaned(messages, EVENT_DETAILS))
    event_table.insert_new(serving_events(deduplicated), batch)


def catch_up_funnel(messages: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Backfill the serving and gold funnel tables with previously uncounted messages.

    The deltas are also stored as corrections, which the stream reapplies when it updates those
    windows. Stop the stream first, or an in-flight write may mask them until its next update.
    """
    deltas = materialize(compute_funnel_deltas(messages))
    gold = warehouse.gold(FUNNEL.gold)
    warehouse.corrections(FUNNEL.gold).add(deltas, batch)
    gold.add(deltas, batch)
    updated_windows = gold.near(deltas).join(deltas, "window_start", "left_semi")
    warehouse.serving(FUNNEL.serving).upsert(FUNNEL.in_cents(updated_windows), batch)


def compute_funnel_deltas(messages: DataFrame) -> DataFrame:
    """Aggregate cleaned messages into per-minute funnel deltas, with each amount in whole cents."""
    events = decode_cleaned(messages, ["amount"])
    return funnel(events.withColumn("amount", event_cents(F.col("amount"))))


def with_merge_action(df: DataFrame, table: KeyedTable, batch: str) -> DataFrame:
    """Label each row as `inserted`, `updated` or `kept` by `batch`, the table's latest batch."""
    in_batch = F.col(BATCH) == batch
    key_columns = list(table.spec.key)
    action = (
        F.when(F.every(in_batch), "inserted")
        .when(F.some(in_batch), "updated")
        .otherwise("kept")
    )
    actions = (
        table.versions.read(df.sparkSession)
        .groupBy(*key_columns)
        .agg(action.alias("action"))
    )
    return df.join(actions, key_columns)
