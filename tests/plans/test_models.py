"""Tests for the models, evaluated on holdout events and synthetic patterns."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwake.functions.clock import HOUR
from cartwake.plans.models import forecast, outliers, propensity, queries, segments
from cartwake.plans.models.queries import CUTOFF
from cartwake.sources import capture
from tests.support.captures import read_table
from tests.support.rows import at, event, make_events_df, collect_records, values


def session(name, types, start, interval=timedelta(seconds=40), **overrides):
    shared = {"session_id": name, "user_id": name, **overrides}
    return [
        event(
            f"{name}-{step:03d}",
            event_type,
            start + step * interval,
            page=f"/p{step}",
            **shared,
        )
        for step, event_type in enumerate(types)
    ]


def known_products(events):
    history = [row for row in events if row["event_ts"] < CUTOFF]
    products = {row["page"] for row in history if row["event_type"] == "add_to_cart"}
    seen = defaultdict(set)
    for row in history:
        if row["page"] in products:
            seen[row["user_id"]].add(row["page"])
    return products, dict(seen)


def collect_recommendations(spark, capture_dir):
    recs = defaultdict(list)
    for user, rank, page in values(queries.product_recommendations(spark, capture_dir)):
        recs[user].append(page)
        assert rank == len(recs[user])
    return recs


def test_propensity_scores_meet_minimum_auc(spark, large_capture):
    scored = queries.purchase_propensity(spark, large_capture).toPandas()
    labels = scored["purchased"]
    u_statistic = (
        scored["score"].rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert scored["score"].between(0, 1).all()
    assert u_statistic / (labels.sum() * (~labels).sum()) >= 0.65


def test_propensity_score_uses_only_first_events_of_session(spark):
    browse_steps = ["page_view"] * 3
    cart_steps = ["page_view", "add_to_cart", "page_view"]
    events = session("straddles the cutoff", cart_steps, at(days=1, seconds=-1))
    for i in range(30):
        events += session(f"buyer {i}", [*cart_steps, "purchase"], at(i))
        events += session(
            f"browser {i}", browse_steps, at(i), latency_ms=None, device=None
        )
    holdout = {
        "buys": [*cart_steps, "purchase"],
        "leaves": cart_steps,
        "idles": browse_steps,
        "bought early": ["purchase", "click", "purchase"],
        "too short": cart_steps[:2],
    }
    for name, types in holdout.items():
        events += session(name, types, at(days=1))
    scored_df = propensity.purchase_chances(
        make_events_df(spark, events), cutoff=at(days=1)
    )
    scores = dict(values(scored_df, "session_id", "score"))
    assert values(scored_df.where("purchased"), "session_id") == ["buys"]
    assert set(scores) == set(holdout) - {"too short"}
    assert scores["buys"] == scores["leaves"] > scores["idles"]


def test_propensity_defaults_to_half_without_training_data(spark):
    events_df = make_events_df(spark, session("only", ["click"] * 3, at(0)))
    assert values(propensity.purchase_chances(events_df, cutoff=at(0))) == [
        ("only", False, 0.5)
    ]


def test_segments_have_low_inertia_and_users_match_nearest_centroid(
    spark, large_capture
):
    users = queries.user_segments(spark, large_capture).toPandas()
    logs = np.log1p(
        users[["sessions", "page_views", "add_to_carts", "purchases"]].to_numpy(float)
    )
    features = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    labels = users["segment"].to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(users["user_id"]) == sorted(
        {row["user_id"] for row in read_table(large_capture)}
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.33 * (features**2).sum()
    )


def test_users_with_identical_features_share_a_segment(spark, odd_capture):
    by_user = defaultdict(list)
    for row in read_table(odd_capture):
        by_user[row["user_id"]].append(row)
    actual = values(queries.user_segments(spark, odd_capture))
    segment_by_features = {}
    assert [row[0] for row in actual] == sorted(by_user)
    for user, sessions, *counts, segment in actual:
        types = Counter(row["event_type"] for row in by_user[user])
        assert sessions == len({row["session_id"] for row in by_user[user]})
        assert counts == [types["page_view"], types["add_to_cart"], types["purchase"]]
        assert segment == segment_by_features.setdefault((sessions, *counts), segment)


def test_segments_are_numbered_by_activity_with_fewer_profiles_than_clusters(spark):
    profiles = {
        "": ["click"],
        "idle": ["search"],
        "keen": ["page_view", "page_view", "purchase"],
    }
    events = [
        row for name, types in profiles.items() for row in session(name, types, at(0))
    ]
    assert values(segments.behaviour_segments(make_events_df(spark, events))) == [
        ("", 1, 0, 0, 0, 0),
        ("idle", 1, 0, 0, 0, 0),
        ("keen", 1, 2, 0, 1, 1),
    ]


def test_recommendations_outperform_popularity_baseline(spark, large_capture):
    events = read_table(large_capture)
    products, seen = known_products(events)
    user_counts = Counter(page for pages in seen.values() for page in pages)
    by_popularity = sorted(products, key=lambda page: (-user_counts[page], page))
    holdout = defaultdict(set)
    for row in events:
        user, page = row["user_id"], row["page"]
        if user in seen and page in products and page not in seen[user]:
            holdout[user].add(page)
    recs = collect_recommendations(spark, large_capture)
    hits = sum(not pages.isdisjoint(recs[user]) for user, pages in holdout.items())
    baseline_hits = sum(
        not pages.isdisjoint(
            [page for page in by_popularity if page not in seen[user]][:10]
        )
        for user, pages in holdout.items()
    )
    assert all(len(set(recs[user]) - seen[user]) == 10 for user in seen)
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_unseen_products_for_small_catalog(spark, odd_capture):
    products, seen = known_products(read_table(odd_capture))
    recs = {
        user: sorted(pages)
        for user, pages in collect_recommendations(spark, odd_capture).items()
    }
    assert recs == {
        user: sorted(products - pages)
        for user, pages in seen.items()
        if pages != products
    }


def test_forecast_outperforms_country_mean_baseline(spark, large_capture):
    history = Counter(
        "ZZ" if row["country"] is None else row["country"]
        for row in read_table(large_capture)
        if CUTOFF - 240 * HOUR <= row["event_ts"] < CUTOFF
    )
    forecasts = collect_records(queries.traffic_forecast(spark, large_capture))
    error = sum(abs(row["actual"] - row["forecast"]) for row in forecasts)
    baseline_error = sum(
        abs(row["actual"] - history[row["country"]] / 240) for row in forecasts
    )
    assert Counter(row["country"] for row in forecasts) == dict.fromkeys(history, 72)
    assert error <= 0.92 * baseline_error


def test_forecast_follows_daily_seasonality_and_ignores_spikes_and_future_data(spark):
    daytime = [at(days=day, hours=hour) for day in range(5) for hour in range(8, 20)]
    spikes = [at(days=2, hours=12)] * 50 + [at(days=5, hours=3)] * 9
    events = [event("e", time=time, country=None) for time in daytime + spikes]
    events.append(event("e", time=at(days=5), country="new"))
    forecast_df = forecast.hourly_forecast(
        make_events_df(spark, events), at(days=5), 120, 24
    )
    assert values(forecast_df) == [
        ("ZZ", at(days=5, hours=hour), 9 * (hour == 3), float(8 <= hour < 20))
        for hour in range(24)
    ]


def test_classifies_injected_abuse_with_few_false_positives(spark, large_capture):
    interval = timedelta(seconds=0.2)
    start = capture.PERIOD_START
    invalid_fields = {"latency_ms": -1, "ingested_at": at(0)}
    injected = [
        *session("scraping", ["page_view"] * 400, start, interval),
        *session("card_testing", ["purchase"] * 15, start, 10 * interval),
        *session("broken_tracking", ["click"] * 9, start, 90 * HOUR, **invalid_fields),
    ]
    events_df = capture.events(spark, large_capture).union(
        make_events_df(spark, injected)
    )
    scored_df = outliers.unusual_sessions(events_df)
    abuse_df = scored_df.where(
        F.col("session_id").isin(*outliers.FEATURES_BY_ABUSE_TYPE)
    )
    assert dict(values(abuse_df, "session_id", "suspicion")) == {
        s: s for s in outliers.FEATURES_BY_ABUSE_TYPE
    }
    assert scored_df.where("suspicion != 'none'").count() < 0.02 * scored_df.count()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.session_anomaly_scores, "score"),
        (queries.purchase_propensity, "score"),
        (queries.traffic_forecast, "forecast"),
    ],
)
def test_outputs_are_finite_for_edge_case_events(spark, odd_capture, query, column):
    outputs = np.array(values(query(spark, odd_capture), column), float)
    assert len(outputs) and np.isfinite(outputs).all() and (outputs >= 0).all()
