import json

from cartwake import schemas
from cartwake.functions.clock import timestamp_literal
from cartwake.operators import codec, metrics
from cartwake.sources import capture
from tests.support.rows import (
    as_sent,
    at,
    event,
    make_df,
    make_messages_df,
    collect_records,
    values,
)


def decode_published_messages(messages):
    return [
        (row["msg_key"], json.loads(row["msg_value"]))
        for row in collect_records(messages)
    ]


def test_decode_cleaned_skips_invalid_messages_without_normalising(spark):
    payloads = [
        event("odd", "signup", device="TV"),
        as_sent(event("raw")),
        event("x", page=None),
    ]
    events = codec.decode_cleaned(make_messages_df(spark, payloads))
    assert values(events, "event_id", "event_type", "device") == [
        ("odd", "signup", "TV")
    ]


def test_encode_funnel_serialises_all_columns(spark):
    events = make_df(spark, [event("e1", "purchase", amount=19.99)], schemas.EVENT)
    body = {
        "window_start": "2024-01-01T00:00:00.000000Z",
        "window_end": "2024-01-01T00:01:00.000000Z",
        "page_views": 0,
        "clicks": 0,
        "add_to_carts": 0,
        "purchases": 1,
        "revenue": 19.99,
    }
    assert decode_published_messages(codec.encode_funnel(metrics.funnel(events))) == [
        (b"funnel", body)
    ]


def test_decode_raw_formats_fractional_numbers_in_string_fields_as_doubles(spark):
    payloads = [
        f'{{"page": {number}}}' for number in ("7", "1.5", "1.50", "12345678.5")
    ]
    pages = [
        row["page"]
        for row in collect_records(codec.decode_raw(make_messages_df(spark, payloads)))
    ]
    assert pages == ["7", "1.5", "1.5", "1.23456785E7"]


def test_decode_raw_ignores_trailing_content_but_preserves_raw_json(spark):
    # The concatenated payload is synthetic.
    concatenated = '{"page": "/first"}{"page": "/second"}'
    decoded = codec.decode_raw(make_messages_df(spark, [concatenated]))
    assert values(decoded, "page", "raw_json") == [("/first", concatenated)]
