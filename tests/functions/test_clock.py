from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from cartwake.functions import clock
from cartwake.schemas import TIMESTAMP, TEXT
from tests.support.rows import START, at, make_df, values

VALID_TIMESTAMPS = {
    "2024-01-01T00:00:00Z": START,
    "2024-01-01T00:00:00.000001+00:00": at(microseconds=1),
    "2024-01-01T00:00:00.1234569Z": at(microseconds=123_456),
    "2024-01-01T02:00:00+02:00": START,
    "2023-12-31T20:30:00-0330": START,
    "2024-01-01T01:00+01": START,
    "2024-01-01T00:01Z": at(1),
    "2024-01-01 00:00:01.5": at(seconds=1.5),
    "2024-01-01T00:01": at(1),
    "2024-01-01": START,
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024",
    "12:30:00",
    "1704067200",
    "01.01.2024 00:00",
    "2024-02-30T00:00:00Z",
    "2024-01-01T25:00:00Z",
    "2024-01-01 soon",
]


def test_parse_timestamp_accepts_only_iso_format_and_defaults_to_utc(spark):
    df = make_df(
        spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]],
        {"text": TEXT},
    )
    parsed = dict(values(df, "text", clock.parse_timestamp(F.col("text"))))
    assert parsed == {**VALID_TIMESTAMPS, **dict.fromkeys([*INVALID_TIMESTAMPS, None])}


def test_pre_epoch_timestamps_round_down(spark):
    df = make_df(
        spark, [(clock.EPOCH - timedelta(microseconds=1),)], {"time": TIMESTAMP}
    )
    epoch_seconds = clock.seconds_between(clock.timestamp_literal(0), "time")
    rounded = [
        clock.floor_time("time", clock.HOUR),
        clock.utc_date("time"),
        epoch_seconds,
    ]
    assert values(df, *rounded) == [(clock.EPOCH - clock.HOUR, date(1969, 12, 31), -1)]


def test_add_duration_uses_24_hour_days_across_dst(spark):
    before_dst = datetime(2024, 3, 9, 12, tzinfo=UTC)
    df = make_df(spark, [(before_dst,)], {"time": TIMESTAMP})
    assert values(df, clock.add_duration("time", clock.DAY)) == [before_dst + clock.DAY]


def test_epoch_micros_accepts_naive_aware_and_integer_timestamps():
    timestamps = [
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, 1, tzinfo=timezone(clock.HOUR)),
        0,
    ]
    assert [clock.epoch_micros(timestamp) for timestamp in timestamps] == [0, 0, 0]
