"""Between messages and typed rows. Everything here works on batches and streams alike."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions.clock import parse_timestamp
from cartwake.functions.payloads import serialize_json_payload, parse_json_payload

# Message keys that do not come from the data.
DEAD_LETTER_KEY = "dlq"
FUNNEL_KEY = "funnel"

_FUNNEL_PAYLOAD = schemas.FUNNEL_METRICS.with_columns(revenue=schemas.DOUBLE).columns


def parse_event_time(rows: DataFrame, column: str = "ts") -> DataFrame:
    """Set `event_ts` to the instant that a text column names; null if it is unreadable."""
    # As a one-row generator, the parse is not repeated inside filters on its result.
    return rows.withColumn(
        "event_ts", F.explode(F.array(parse_timestamp(F.col(column))))
    )


def decode_raw(
    messages: DataFrame, names: Iterable[str] = tuple(schemas.RAW_PAYLOAD)
) -> DataFrame:
    """Type raw messages as sent, keeping position, key and `raw_json`. No row is dropped."""
    fields = {name: schemas.RAW_PAYLOAD[name] for name in names}
    original = F.col("msg_value").cast("string").alias("raw_json")
    return parse_event_time(_decode(messages, fields, original))


def decode_cleaned(
    messages: DataFrame, details: Iterable[str] = (*schemas.EVENT_DETAILS, "cleaned_at")
) -> DataFrame:
    """Type cleaned messages, skipping strays that lack one of the six core fields.

    Nothing else is validated or normalised again. Naming only the `details` that a job needs
    lets the parser skip the others.
    """
    fields = {
        name: schemas.CLEANED_PAYLOAD[name] for name in (*schemas.EVENT_CORE, *details)
    }
    events = parse_event_time(_decode(messages, fields), "event_ts")
    return events.dropna(subset=list(schemas.EVENT_CORE))


def decode_dead_letters(messages: DataFrame) -> DataFrame:
    """Type dead letters; a broken letter gives a row of nulls."""
    return _decode(messages, schemas.DEAD_LETTER_PAYLOAD)


def unwrap_dead_letters(messages: DataFrame) -> DataFrame:
    """Turn each dead letter back into the raw message it quotes, at the letter's position."""
    letters = _decode(messages, {"raw_json": schemas.TEXT})
    return letters.withColumn("msg_value", F.col("raw_json").cast("binary")).drop(
        "raw_json"
    )


def decode_funnel(messages: DataFrame) -> DataFrame:
    """Type the messages of the funnel feed."""
    return _decode(messages, _FUNNEL_PAYLOAD)


def encode_cleaned(events: DataFrame) -> DataFrame:
    """Write cleaned events as messages keyed by session."""
    return _encode(events, F.col("session_id"), schemas.CLEANED_PAYLOAD)


def encode_dead_letters(rejects: DataFrame) -> DataFrame:
    """Write rejected rows as dead letters that quote the original payload."""
    return _encode(rejects, F.lit(DEAD_LETTER_KEY), schemas.DEAD_LETTER_PAYLOAD)


def encode_funnel(funnel: DataFrame) -> DataFrame:
    """Write funnel rows as messages."""
    return _encode(funnel, F.lit(FUNNEL_KEY), _FUNNEL_PAYLOAD)


def _decode(messages: DataFrame, fields: schemas.Columns, *extra: Column) -> DataFrame:
    carried = [
        name for name in messages.columns if name not in ("msg_key", "msg_value")
    ]
    payload = parse_json_payload(F.col("msg_value").cast("string"), fields)
    return messages.select(*carried, F.col("msg_key").cast("string"), *extra, payload)


def _encode(rows: DataFrame, key: Column, fields: Iterable[str]) -> DataFrame:
    position = [name for name in rows.columns if name in schemas.MESSAGE_METADATA]
    return rows.select(
        *position,
        key.cast("binary").alias("msg_key"),
        serialize_json_payload(fields).alias("msg_value")
    )
