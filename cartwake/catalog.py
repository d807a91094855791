"""Registry of the queries, analyses, models, audits and monitors that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwake.plans.audience import activity, buyers, identity
from cartwake.plans.audience import queries as audience
from cartwake.plans.audits import consistency, messages, timeliness
from cartwake.plans.audits import queries as audits
from cartwake.plans.dashboard import queries as dashboard
from cartwake.plans.maintenance import queries as maintenance
from cartwake.plans.marketing import acquisition, attribution
from cartwake.plans.marketing import queries as marketing
from cartwake.plans.models import (
    forecast,
    outliers,
    propensity,
    recommendations,
    segments,
)
from cartwake.plans.models import queries as models
from cartwake.plans.navigation import paths, site_graph
from cartwake.plans.navigation import queries as navigation
from cartwake.plans.sessions import bots, funnels, pace, summaries
from cartwake.plans.sessions import queries as sessions
from cartwake.plans.traffic import anomalies, causes, sketches, totals
from cartwake.plans.traffic import queries as traffic
from cartwake.streaming.ingest import queries as ingest
from cartwake.streaming.monitors import (
    cart_outcomes,
    live_sessions,
    rejects,
    returning_users,
    sliding_kpis,
    slow_pages,
    trending_pages,
    unique_funnel,
)
from cartwake.streaming.monitors import queries as monitors

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    monitors,
    dashboard,
    maintenance,
    audits,
    sessions,
    navigation,
    marketing,
    audience,
    traffic,
    models,
)

# Each query takes a SparkSession and a capture directory.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each analysis takes only an events DataFrame.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sessions": summaries.summarise_sessions,
    "visits": summaries.visits,
    "ordered-funnel": funnels.ordered_funnel,
    "product-conversion": funnels.product_conversion,
    "time-to-purchase": pace.purchase_delays,
    "load-time-conversion": pace.conversion_by_speed,
    "bots": bots.bursting_sessions,
    "transitions": paths.transitions,
    "paths-to-purchase": paths.paths_to_purchase,
    "entries-and-exits": paths.entries_and_exits,
    "dwell-times": paths.dwell_times,
    "searches": paths.after_searches,
    "related-pages": site_graph.related_pages,
    "page-rank": site_graph.page_importance,
    "click-depth": site_graph.click_depths,
    "sources": acquisition.source_results,
    "referrers": acquisition.referrers,
    "source-overlap": acquisition.source_overlap,
    "attribution": attribution.attributed_revenue,
    "removal-effects": attribution.removal_effects,
    "retention": activity.retention,
    "active-users": activity.active_users,
    "buyer-scores": buyers.value_scores,
    "identities": identity.visitor_groups,
    "cube": totals.cube,
    "latency": sketches.latency_percentiles,
    "heavy-hitters": sketches.heavy_hitters,
    "segments": segments.behaviour_segments,
    "unusual-sessions": outliers.unusual_sessions,
    "ingest-delays": timeliness.ingest_delays,
    "session-conflicts": consistency.session_conflicts,
    "audience-errors": consistency.audience_errors,
}

# Each report takes an events DataFrame and the start and end of a time range.
CHANGE_REPORTS = {
    "traffic": anomalies.spikes_and_drops,
    "conversion": causes.conversion_causes,
}

# Each model takes an events DataFrame and trains on the data before a cutoff.
PREDICTIONS = {
    "purchases": propensity.purchase_chances,
    "products": recommendations.recommend_products,
    "traffic": forecast.hourly_forecast,
}

# Each audit takes the messages of a single feed.
FEED_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "payloads": messages.payload_profile,
    "dead-letters": messages.dead_letter_causes,
    "repeats": messages.repeated_events,
    "gaps": lambda feed: messages.find_offset_gaps({"source": feed}),
    "partitions": lambda feed: messages.compute_partition_skew({"source": feed}),
    "lateness": timeliness.lateness_losses,
    "clocks": timeliness.fast_clocks,
}

# Each monitor is a module that exposes `start` and its output `TABLE`.
MONITORS = {
    "cart-outcomes": cart_outcomes,
    "live-sessions": live_sessions,
    "rejects": rejects,
    "returning-users": returning_users,
    "sliding-kpis": sliding_kpis,
    "slow-pages": slow_pages,
    "trending-pages": trending_pages,
    "unique-funnel": unique_funnel,
}
