"""Explicit schemas for messages, payloads and core tables. No schema is ever inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
EVENT_MONEY = DecimalType(12, 2)
WINDOW_MONEY = DecimalType(14, 2)
TOTAL_MONEY = DecimalType(38, 2)

Columns = Mapping[str, DataType]


def to_struct_type(columns: Columns) -> StructType:
    """Convert a mapping of column names to data types into a Spark schema."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*nulls).limit(0)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A storage-independent table definition.

    `time_column` determines a row's date partition and `key` is the primary key. For database
    tables, `optional` lists the nullable columns and `lookups` lists the text columns to index.
    """

    name: str
    columns: Columns
    time_column: str
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def with_columns(self, **columns: DataType) -> Self:
        """Return a copy of this spec with the given columns added or their types replaced."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype.simpleString()})"
                for name, dtype in self.columns.items()
            )
        )


MESSAGE_METADATA = {"msg_partition": LONG, "msg_offset": LONG, "broker_ts": TIMESTAMP}
MESSAGE = {**MESSAGE_METADATA, "msg_key": BINARY, "msg_value": BINARY}

# Timestamps can tie, so each sort order ends with unique tiebreaker columns.
ARRIVAL_ORDER = ("broker_ts", "msg_partition", "msg_offset")
EVENT_ORDER = ("event_ts", "event_id")

EVENT_CORE = {
    "event_id": TEXT,
    "event_type": TEXT,
    "event_ts": TIMESTAMP,
    "user_id": TEXT,
    "session_id": TEXT,
    "page": TEXT,
}
EVENT_DETAILS = {
    "referrer": TEXT,
    "device": TEXT,
    "country": TEXT,
    "utm_source": TEXT,
    "latency_ms": INT,
    "amount": DOUBLE,
}
EVENT = {**EVENT_CORE, **EVENT_DETAILS}

# Payload timestamps are serialized as strings. Producers name the event time field `ts`.
RAW_PAYLOAD = {
    "event_id": TEXT,
    "event_type": TEXT,
    "ts": TEXT,
    "user_id": TEXT,
    "session_id": TEXT,
    "page": TEXT,
    **EVENT_DETAILS,
}
CLEANED_PAYLOAD = {**EVENT, "event_ts": TEXT, "cleaned_at": TEXT}
DEAD_LETTER_PAYLOAD = {
    "raw_json": TEXT,
    "event_id": TEXT,
    "event_type": TEXT,
    "user_id": TEXT,
    "reject_reason": TEXT,
    "rejected_at": TEXT,
    "violations": TEXT,
}

_SOURCE_COLUMNS = {**MESSAGE_METADATA, "msg_key": TEXT, "raw_json": TEXT}
BRONZE = TableSpec(
    "messages",
    {**_SOURCE_COLUMNS, "event_id": TEXT, "event_type": TEXT, "ts": TEXT, **EVENT},
    "broker_ts",
)
SILVER = TableSpec(
    "events", {**_SOURCE_COLUMNS, **EVENT, "cleaned_at": TIMESTAMP}, "event_ts"
)

EVENTS = TableSpec(
    "events_cleaned",
    {**EVENT, "amount": EVENT_MONEY, "ingested_at": TIMESTAMP},
    time_column="event_ts",
    key=("event_id",),
    optional=tuple(EVENT_DETAILS),
    lookups=("event_type", "page"),
)

WINDOW = {"window_start": TIMESTAMP, "window_end": TIMESTAMP}
PAGE_METRICS = TableSpec(
    "page_metrics_1m",
    {
        **WINDOW,
        "page": TEXT,
        "event_type": TEXT,
        "event_count": LONG,
        "unique_users": LONG,
        "unique_sessions": LONG,
        "avg_latency_ms": DOUBLE,
        "total_amount": WINDOW_MONEY,
    },
    time_column="window_start",
    key=("window_start", "page", "event_type"),
    optional=("avg_latency_ms",),
)
FUNNEL_METRICS = TableSpec(
    "funnel_1m",
    {
        **WINDOW,
        "page_views": LONG,
        "clicks": LONG,
        "add_to_carts": LONG,
        "purchases": LONG,
        "revenue": WINDOW_MONEY,
    },
    time_column="window_start",
    key=("window_start",),
)
DEVICE_METRICS = TableSpec(
    "device_country_1m",
    {
        **WINDOW,
        "device": TEXT,
        "country": TEXT,
        "event_count": LONG,
        "purchases": LONG,
        "revenue": WINDOW_MONEY,
    },
    time_column="window_start",
    key=("window_start", "device", "country"),
)
