"""Helpers for building test events and messages and collecting results."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartwake import schemas

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds, **more)


def event(
    event_id: str, event_type: str = "page_view", time: datetime = START, **changes
) -> dict:
    """Build a valid cleaned event, with optional field overrides."""
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_ts": time,
        "user_id": "u1",
        "session_id": "s1",
        "page": "/",
        "referrer": "",
        "device": "desktop",
        "country": "GB",
        "utm_source": "mail",
        "latency_ms": 100,
        "amount": 0.0,
        **changes,
    }


def as_sent(cleaned: dict) -> dict:
    """Convert a cleaned event to the producer format by renaming `event_ts` to `ts`."""
    return {
        "ts" if name == "event_ts" else name: value for name, value in cleaned.items()
    }


def as_stored(cleaned: dict) -> dict:
    """Convert a cleaned event to a row of the events table."""
    amount = (
        None if cleaned["amount"] is None else round(Decimal(str(cleaned["amount"])), 2)
    )
    return {"ingested_at": cleaned["event_ts"], **cleaned, "amount": amount}


def message(
    payload: dict | str | None, offset: int, arrival: datetime = START, **changes
) -> dict:
    """Build a message. Dict payloads are serialized as JSON; strings are used as is."""
    text = (
        json.dumps(payload, default=datetime.isoformat)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "broker_ts": arrival,
        "msg_key": b"key",
        "msg_value": None if text is None else text.encode(),
        **changes,
    }


def make_arrow_table(rows: Iterable[dict], columns: schemas.Columns) -> pa.Table:
    """Build an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.to_struct_type(columns))
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], columns: schemas.Columns
) -> DataFrame:
    """Build a DataFrame from dicts, or from tuples in column order."""
    records = (
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(
        make_arrow_table(records, columns), schemas.to_struct_type(columns)
    )


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the events table schema."""
    return make_df(spark, map(as_stored, events), schemas.EVENTS.columns)


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable,
    first_offset: int = 0,
    arrival: datetime = START,
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets."""
    indexed_payloads = enumerate(payloads, first_offset)
    return make_df(
        spark,
        (message(body, offset, arrival) for offset, body in indexed_payloads),
        schemas.MESSAGE,
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts in DataFrame order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns) -> list:
    """Collect columns (default: all) as sorted tuples, nulls first, or as scalars for one column."""
    rows = [
        tuple(row.values()) for row in collect_records(df.select(*columns or ["*"]))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]
