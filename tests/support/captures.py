"""A small synthetic capture of edge cases, including malformed payloads.

The data is skewed: one session holds a third of the events. Timestamps are coarse-grained, so they
produce ties and fall exactly on window boundaries and time thresholds.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cartwake import schemas
from cartwake.sources.capture import PERIOD_END
from tests.support.rows import as_sent, as_stored, event, message, make_arrow_table

COLUMNS = {
    "raw_messages": schemas.MESSAGE,
    "cleaned_messages": schemas.MESSAGE,
    "dead_letters": schemas.MESSAGE,
    "fast_clock_messages": schemas.MESSAGE,
    "stored_events": schemas.EVENTS.columns,
    "page_snapshots": schemas.PAGE_METRICS.columns,
    "funnel_snapshots": schemas.FUNNEL_METRICS.columns,
    "device_snapshots": schemas.DEVICE_METRICS.columns,
    "stored_funnel": {"writer_id": schemas.LONG, **schemas.FUNNEL_METRICS.columns},
}

_EVENT_TYPES = ["page_view"] * 6 + ["click", "search"] + ["add_to_cart", "purchase"] * 2
# The last two values sort differently by code point than by UTF-16 code unit.
_PAGES = [
    "/",
    "/",
    "",
    " /",
    '/"q"?a=1',
    "/shop/a/1",
    "/shop/a/2",
    "/shop/b/1",
    "/ｚ",
    "/😀",
]
_REFERRERS = [
    None,
    "",
    "/",
    "HTTPS://WWW.Example.com:8/x",
    "http://www.www.é.test?q",
    " /",
    "app:",
]
_FIELD_VALUES = {
    "user_id": ["", "U1", "u1", "u1 ", "ü", *(f"u{n}" for n in range(2, 20))],
    "device": [None, "", "unknown", "mobile", "TÉLÉ"],
    "country": [None, "", "ZZ", "GB", "gb ", "åx"],
    "utm_source": [None, "", "(none)", "mail", "Mail", "start", "converted"],
}
_TIME_OFFSETS_SECONDS = [0, 0, 1, 59, 60, 61, 120, 300, 900, 1_800, 1_801, 3_600]
_OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 30, 5, UTC),
    datetime(2099, 1, 1, tzinfo=UTC),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    "{}",
    '[{"event_id": "x"}]',
    '{"event_id": "cut',
]
_INVALID_FIELD_OVERRIDES = [
    *(
        {name: None}
        for name in ("event_id", "event_type", "user_id", "session_id", "page")
    ),
    *(
        {"event_ts": text}
        for text in (None, "", "soon", "1757894400", "2025-02-30T00:00:00Z")
    ),
    *({"event_type": text} for text in ("PURCHASE", "signup", "")),
    *({"latency_ms": value} for value in ("12", 1.5, 3_000_000_000)),
    *({"amount": value} for value in ("2.5", 7, 1.005, -0.125, 1e11)),
    {"user_id": 7},
    {"extra": {"page": "/nested"}, "flags": [1], "consent": False, "Page": "/"},
]


def write_capture(capture_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every capture table as Parquet. Tables not provided are written empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns),
            capture_dir / f"{name}.parquet",
        )
    return str(capture_dir)


def read_table(capture_dir: str, name: str = "stored_events") -> list[dict]:
    """Read a capture table as a list of dicts."""
    return pq.read_table(Path(capture_dir, f"{name}.parquet")).to_pylist()


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every capture table, keyed by table name."""
    rng = Random(7)
    historical_starts = [
        PERIOD_END - timedelta(hours=hours) for hours in range(0, 340, 17)
    ]
    live_starts = [
        PERIOD_END + timedelta(minutes=minutes) for minutes in range(-60, 60, 15)
    ]
    stored_events = _generate_events(
        rng, range(600), historical_starts + live_starts[3:5] * 4
    )
    live_events = _generate_events(rng, range(570, 900), live_starts)
    # Add exact duplicates, plus duplicate event IDs with different content.
    live_events += rng.sample(live_events, 20) + _generate_events(
        rng, range(700, 715), live_starts
    )

    def generate_payloads(to_payload, error_rate):
        events = (
            (
                row | rng.choice(_INVALID_FIELD_OVERRIDES)
                if rng.random() < error_rate
                else row
            )
            for row in live_events
        )
        return [*map(to_payload, events), *_MALFORMED_PAYLOADS]

    rejected = generate_payloads(as_sent, 0.9)[::2]
    rejected_json = [
        json.dumps(body, default=str) if isinstance(body, dict) else body
        for body in rejected
    ]
    return {
        "raw_messages": _generate_messages(rng, generate_payloads(as_sent, 0.3)),
        "cleaned_messages": _generate_messages(rng, generate_payloads(dict, 0.2)),
        "dead_letters": _generate_messages(
            rng, [*({"raw_json": text} for text in rejected_json), *_MALFORMED_PAYLOADS]
        ),
        "stored_events": [
            as_stored(e) | {"ingested_at": rng.choice(live_starts)}
            for e in stored_events
        ],
        "page_snapshots": _generate_snapshots(rng, schemas.PAGE_METRICS),
        "funnel_snapshots": _generate_snapshots(rng, schemas.FUNNEL_METRICS),
        "device_snapshots": _generate_snapshots(rng, schemas.DEVICE_METRICS),
        "fast_clock_messages": _generate_messages(rng, generate_payloads(dict, 0.2)),
        "stored_funnel": [
            row | {"writer_id": rng.randrange(2)}
            for row in _generate_snapshots(rng, schemas.FUNNEL_METRICS)
        ],
    }


def _generate_events(
    rng: Random, event_numbers: range, start_times: list[datetime]
) -> list[dict]:
    def sample_attributes():
        return {name: rng.choice(choices) for name, choices in _FIELD_VALUES.items()}

    session_ids = ["kiosk", "", "S1", "s1 ", *(f"s{n}" for n in range(50))]
    sessions = {
        session_id: (rng.choice(start_times), sample_attributes())
        for session_id in session_ids
    }
    events = []
    for number in event_numbers:
        session_id = "kiosk" if rng.random() < 1 / 3 else rng.choice(session_ids)
        session_start, session_attributes = sessions[session_id]
        event_ts = session_start + timedelta(seconds=rng.choice(_TIME_OFFSETS_SECONDS))
        if rng.random() < 0.01:
            event_ts = rng.choice(_OUT_OF_RANGE_TIMESTAMPS)
        fields = {
            "session_id": session_id,
            "page": "/" + "long" * 2_000 if rng.random() < 0.01 else rng.choice(_PAGES),
            "referrer": rng.choice(_REFERRERS),
            "latency_ms": rng.choice([None, 0, -5, 40, 100, 300, 301, 900, 2**31 - 1]),
            "amount": rng.choice([None, 0.0, -10.5, 19.99, 250.0]),
            **(sample_attributes() if rng.random() < 0.02 else session_attributes),
        }
        tz = timezone(timedelta(minutes=rng.choice([0, 0, -210, 345])))
        events.append(
            event(
                f"e{number}",
                rng.choice(_EVENT_TYPES),
                event_ts.astimezone(tz),
                **fields,
            )
        )
    return events


def _generate_messages(rng: Random, payloads: list) -> list[dict]:
    """Distribute payloads across three partitions with offset gaps and random arrival times."""
    offsets, messages = [0, 60, 2**40], []
    for payload in rng.sample(payloads, len(payloads)):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 64, 1_000])
        arrival = PERIOD_END + timedelta(minutes=rng.randrange(-60, 60, 5))
        envelope = {
            "msg_partition": partition,
            "msg_key": rng.choice([None, b"", "é".encode()]),
        }
        messages.append(message(payload, offsets[partition], arrival, **envelope))
    return messages


def _generate_snapshots(rng: Random, spec: schemas.TableSpec) -> list[dict]:
    values_by_type = {
        schemas.TEXT: ["page_view", "page_view ", "", "é"],
        schemas.LONG: [0, 1, 2],
        schemas.DOUBLE: [None, 0.0, 120.5],
        schemas.WINDOW_MONEY: [
            Decimal("-1.00"),
            Decimal("0.00"),
            Decimal("999999999999.99"),
        ],
    }
    rows = []
    for _ in range(200):
        start = PERIOD_END + timedelta(
            minutes=rng.choice([1, 0, -1, -15, -16, -20_160, -20_161])
        )
        row = {
            name: rng.choice(values_by_type.get(dtype, [start]))
            for name, dtype in spec.columns.items()
        }
        rows.append(row | {"window_end": start + timedelta(minutes=1)})
    return rows + rows[:20]
