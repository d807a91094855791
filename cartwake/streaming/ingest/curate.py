"""The curation job: writes cleaned messages to the event table, three metrics and funnel feed."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.cleaning import serving_events, unique_events
from cartwake.operators.codec import decode_cleaned, encode_funnel
from cartwake.operators.metrics import DEVICES, FUNNEL, PAGES, Metric, compute_metrics
from cartwake.schemas import EVENT_DETAILS
from cartwake.session import cached
from cartwake.sources.feeds import Feed
from cartwake.sources.warehouse import CLEANED_FEED, FUNNEL_FEED, Warehouse
from cartwake.streaming.arrivals import DedupStateSeeder, first_arrivals
from cartwake.streaming.ingest.clean import start_clean
from cartwake.streaming.runner import (
    RunOptions,
    read_messages,
    start_query,
    await_queries,
)
from cartwake.streaming.sinks import (
    HourlyRowCounts,
    Sink,
    with_hourly_repartition,
    fan_out,
    sequential_sink,
    with_transform,
    parallel_sink,
)

_METRIC_DETAIL_COLUMNS = ("device", "country", "latency_ms", "amount")


def start_landing(
    spark: SparkSession, source: Feed, warehouse: Warehouse, options: RunOptions
) -> StreamingQuery:
    """Start writing each event id's first message to the event table, regardless of lateness.

    A database table deduplicates on its key. A lake table relies on the stream's state instead,
    so only one stream at a time may write events to it.
    """
    table = warehouse.events()
    events = decode_cleaned(read_messages(spark, source, options), EVENT_DETAILS).drop(
        "msg_key"
    )
    if warehouse.database:
        insert_sink = with_transform(
            unique_events, with_transform(serving_events, table.insert_new)
        )
        return start_query("landing", events, insert_sink, options)

    seeder = DedupStateSeeder(table, f"{options.progress}/landing_handover")
    row_counts = HourlyRowCounts("event_ts")
    append_sink = with_hourly_repartition("event_ts", table.append, row_counts)

    def append_new_events(df: DataFrame, batch: str) -> None:
        with cached(
            serving_events(seeder.unstored(first_arrivals(df), batch))
        ) as new_events:
            row_counts.count(new_events)
            append_sink(new_events, batch)

    sink = fan_out(append_new_events, seeder.acknowledge)
    return start_query(
        "landing", seeder.tally(events), sink, options, lasting_state=True
    )


def build_metric_sinks(warehouse: Warehouse, metric: Metric) -> list[Sink]:
    """Build the sinks for a metric's updates, in order: serving, gold and (funnel only) the feed.

    For the funnel, each minute's backfill corrections are added to its row before writing.
    """
    sinks = [
        with_transform(metric.in_cents, warehouse.serving(metric.serving).upsert),
        warehouse.gold(metric.gold).upsert,
    ]
    if metric is not FUNNEL:
        return sinks
    sinks.append(with_transform(encode_funnel, warehouse.feed(FUNNEL_FEED).publish))
    return [
        with_transform(warehouse.corrections(metric.gold).added_to, sink)
        for sink in sinks
    ]


def start_metrics(
    spark: SparkSession,
    source: Feed,
    sinks: Mapping[Metric, Sequence[Sink]],
    options: RunOptions,
) -> StreamingQuery:
    """Start aggregating per-minute metrics, writing the totals of updated groups to their sinks.

    Every message is counted, including duplicates, unless its window is behind the watermark.
    """
    events = decode_cleaned(
        read_messages(spark, source, options), _METRIC_DETAIL_COLUMNS
    )
    updates = compute_metrics(options.watermarked(events), list(sinks))
    routes = [
        with_transform(metric.rows_in, sequential_sink(*outputs))
        for metric, outputs in sinks.items()
    ]
    query_name = "_".join(sorted(metric.serving.name for metric in sinks))
    return start_query(query_name, updates, fan_out(parallel_sink(*routes)), options)


def start_curate(
    spark: SparkSession, source: Feed, warehouse: Warehouse, options: RunOptions
) -> Iterator[StreamingQuery]:
    """Start the curation job's three streaming queries.

    They are separate because landing must keep late events, and only the page metrics need to
    store sketches in their state.
    """
    yield start_landing(spark, source, warehouse, options)
    for metrics in ([PAGES], [FUNNEL, DEVICES]):
        sinks = {metric: build_metric_sinks(warehouse, metric) for metric in metrics}
        yield start_metrics(spark, source, sinks, options)


def run_curate(
    spark: SparkSession, source: Feed, warehouse: Warehouse, options: RunOptions
) -> None:
    """Run curation until the backlog is processed or, with a trigger interval, until it fails."""
    await_queries(start_curate(spark, source, warehouse, options))


def run_clean_and_curate(
    spark: SparkSession, source: Feed, warehouse: Warehouse, options: RunOptions
) -> None:
    """Run both jobs on a raw feed, chained through the cleaned feed, with separate checkpoints.

    A backlog is fully cleaned before curation starts, so none of it is treated as late data.
    """

    def start_queries() -> Iterator[StreamingQuery]:
        clean_query = start_clean(spark, source, warehouse, options)
        yield clean_query
        if options.interval is None:
            clean_query.awaitTermination()
        yield from start_curate(spark, warehouse.feed(CLEANED_FEED), warehouse, options)

    await_queries(start_queries())
