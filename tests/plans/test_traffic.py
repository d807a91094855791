from itertools import product

import pytest

from cartwake.plans.traffic import queries
from cartwake.plans.traffic.anomalies import spikes_and_drops
from cartwake.plans.traffic.causes import REMAINDER, conversion_causes
from tests.support.rows import at, event, make_events_df, collect_records, values


def explain(spark, traffic_fn):
    """Find conversion causes over two days; traffic_fn(day, device, country) -> (sessions, buyers)."""
    events = []
    for day, device, country in product(
        (0, 1), ("desktop", "mobile", None), ("DE", "GB", "US")
    ):
        num_sessions, num_buyers = traffic_fn(day, device, country)
        for i in range(num_sessions):
            session_id = str(len(events))
            event_type = "purchase" if i < num_buyers else "page_view"
            fields = {"session_id": session_id, "device": device, "country": country}
            events.append(event(session_id, event_type, at(days=day), **fields))
    return collect_records(
        conversion_causes(make_events_df(spark, events), at(0), at(days=2))
    )


def test_segment_with_checkout_failure_is_the_only_cause(spark):
    cause, remainder = explain(
        spark, lambda *key: (100, 0 if key == (1, "mobile", "DE") else 30)
    )
    assert (cause["segment"], remainder["segment"]) == (
        "device=mobile, country=DE",
        REMAINDER,
    )
    assert cause["rate_effect"] == pytest.approx(cause["total_change"]) == -0.3 / 9
    assert (cause["mix_effect"], remainder["contribution"]) == pytest.approx((0, 0))


def test_growth_in_low_converting_traffic_is_a_mix_effect(spark):
    def get_traffic(day, device, country):
        return (100 + 200 * day, 0) if country == "US" else (100, 30)

    cause, *_ = explain(spark, get_traffic)
    assert (cause["segment"], cause["rate_effect"]) == ("country=US", 0)
    assert cause["mix_effect"] < 0


def test_low_volume_segment_is_not_reported_as_cause(spark):
    def get_traffic(day, device, country):
        return (2, 2 * day) if (device, country) == ("mobile", "DE") else (100, 10)

    assert [row["segment"] for row in explain(spark, get_traffic)] == [REMAINDER]


def make_random_sessions(spark, seed, count, purchase_probability_sql):
    """Generate two days of sessions, each with two page views and an optional purchase."""

    def random_int_sql(salt, upper_bound):
        return f"pmod(xxhash64('{seed} {salt}', id), {upper_bound})"

    sessions_df = spark.range(count).selectExpr(
        "string(id) AS session_id",
        f"{random_int_sql('day', 2)} AS day",
        f"string({random_int_sql('device', 3)}) AS device",
        f"string({random_int_sql('country', 200)}) AS country",
        f"string({random_int_sql('source', 6)}) AS utm_source",
        f"concat('/entry/', {random_int_sql('entry', 50)}) AS entry",
        f"concat('/next/', {random_int_sql('next', 10)}) AS next",
        f"{random_int_sql('luck', 1000)} / 1000 AS luck",
    )
    steps_df = sessions_df.selectExpr(
        "*", "posexplode(array(entry, next, '/paid')) AS (step, page)"
    )
    return steps_df.filter(f"step < 2 OR luck < {purchase_probability_sql}").selectExpr(
        "*",
        "string(step) AS event_id",
        "if(step = 2, 'purchase', 'page_view') AS event_type",
        f"timestamp_seconds({at(0).timestamp():.0f} + day * 86400) AS event_ts",
    )


def get_cause_segments(events_df):
    return [
        row["segment"]
        for row in collect_records(conversion_causes(events_df, at(0), at(days=2)))
    ]


@pytest.mark.parametrize("seed", range(4))
def test_reports_no_cause_for_random_noise(spark, seed):
    assert get_cause_segments(make_random_sessions(spark, seed, 50_000, "0.05")) == [
        REMAINDER
    ]


def test_detects_conversion_drop_on_non_entry_page(spark):
    events_df = make_random_sessions(
        spark, 0, 20_000, "if(day = 1 AND next = '/next/7', 0.02, 0.2)"
    )
    assert get_cause_segments(events_df) == ["viewed_page=/next/7", REMAINDER]


def test_detects_cause_in_half_a_percent_of_sessions(spark):
    events_df = make_random_sessions(
        spark, 0, 60_000, "if(day = 1 AND country = '7', 0.9, 0.01)"
    )
    assert get_cause_segments(events_df) == ["country=7", REMAINDER]


def test_reports_no_cause_when_conversion_is_unchanged(spark):
    assert [row["segment"] for row in explain(spark, lambda *key: (10, 3))] == [
        REMAINDER
    ]


def test_contributions_sum_to_total_change(spark, odd_capture):
    causes = collect_records(queries.conversion_change_causes(spark, odd_capture))
    assert sum(row["contribution"] for row in causes) == pytest.approx(
        causes[0]["total_change"]
    )


def test_midnight_outage_uses_previous_hour_as_baseline(spark):
    counts = {minute: 5 for minute in range(-61, 3)} | {-61: 50, 0: 0, 1: 7, 2: 9}
    events = [
        event("e", time=at(minute))
        for minute, count in counts.items()
        for _ in range(count)
    ]
    anomalies_df = spikes_and_drops(make_events_df(spark, events), at(-61), at(3))
    assert values(anomalies_df, "minute", "direction") == [
        (at(0), "drop"),
        (at(2), "spike"),
    ]
