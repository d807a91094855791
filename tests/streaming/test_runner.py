from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cartwake.functions.clock import EPOCH, HOUR
from cartwake.schemas import TIMESTAMP
from cartwake.session import get_shuffle_partitions
from cartwake.streaming import sinks
from cartwake.streaming.runner import read_messages, start_query, await_queries
from cartwake.streaming.sinks import HourlyRowCounts, fan_out
from tests.support.plans import watching_plans
from tests.support.rows import at, make_df, values
from tests.support.streams import Crash


def consume(spark, inbox, options):
    """Consume the available messages and return their payloads keyed by batch name."""
    batches = {}

    def collect_batch(messages_df, batch):
        batches[batch] = values(messages_df, "msg_value")

    stream_df = read_messages(spark, inbox.feed, options)
    await_queries([start_query("consumer", stream_df, collect_batch, options)])
    return batches


def fail(rows, batch):
    raise Crash(batch)


def test_query_resumes_from_checkpoint(spark, inbox, options):
    assert consume(spark, inbox, options) == {}
    inbox.deliver(["a", "b"])
    assert list(consume(spark, inbox, options).values()) == [[b"a", b"b"]]
    inbox.deliver(["c"])
    assert list(consume(spark, inbox, options).values()) == [[b"c"]]
    assert consume(spark, inbox, options) == {}


def test_new_checkpoint_does_not_reuse_batch_names(spark, inbox, options, tmp_path):
    inbox.deliver(["a"])
    [first] = consume(spark, inbox, options)
    [second] = consume(spark, inbox, replace(options, progress=str(tmp_path / "fresh")))
    assert first != second


def test_query_starts_from_broker_timestamp(spark, inbox, options):
    inbox.deliver(["old"], arrival=at(4))
    inbox.deliver(["new"], arrival=at(5))
    assert list(consume(spark, inbox, replace(options, start=at(5))).values()) == [
        [b"new"]
    ]


def test_latest_skips_backlog_on_first_start_but_not_on_restart(spark, inbox, options):
    options = replace(options, start="latest")
    inbox.deliver(["backlog"])
    assert list(consume(spark, inbox, options).values()) == [[]]
    inbox.deliver(["while stopped"], arrival=datetime.now(UTC))
    assert list(consume(spark, inbox, options).values()) == [[b"while stopped"]]


def test_one_failing_query_stops_the_others(spark, inbox, options):
    options = replace(options, interval=timedelta(seconds=1))
    inbox.deliver(["a"])
    messages_df = read_messages(spark, inbox.feed, options)
    healthy_query = start_query("healthy", messages_df, fan_out(), options)
    with pytest.raises(StreamingQueryException, match="Crash"):
        await_queries(
            [healthy_query, start_query("failing", messages_df, fail, options)]
        )
    assert not healthy_query.isActive


def test_fan_out_writes_in_order_stops_on_failure_and_skips_empty_batches(spark):
    written = []

    def make_sink(name):
        return lambda rows, batch: written.append((name, batch, rows.count()))

    write = fan_out(make_sink("first"), make_sink("second"), fail, make_sink("never"))
    write(spark.range(0), "empty")
    with pytest.raises(Crash):
        write(spark.range(2), "full")
    assert written == [("first", "full", 2), ("second", "full", 2)]


def test_large_batch_uses_more_shuffle_partitions_than_state_partitions(
    spark, inbox, options, monkeypatch
):
    monkeypatch.setattr(sinks, "_MAX_SHUFFLED_ROWS_PER_TASK", 2, raising=False)
    observed = []

    def collect_batch(rows, batch):
        observed.append(
            (get_shuffle_partitions(rows.sparkSession), values(rows, "count"))
        )

    for payloads in ("abcdefghij", "a"):
        inbox.deliver(payloads)
        counts_df = (
            read_messages(spark, inbox.feed, options).groupBy("msg_value").count()
        )
        await_queries(
            [start_query("counts", counts_df, fan_out(collect_batch), options)]
        )
    assert observed == [(5, [1] * 10), (options.state_partitions, [2])]


def test_hourly_counts_use_all_partitions_and_exclude_null_timestamps_from_busy_hours(
    spark, monkeypatch
):
    monkeypatch.setattr(sinks, "_MIN_ROWS_PER_TASK", 2)
    df = make_df(
        spark,
        [(EPOCH,), (EPOCH,), (EPOCH - HOUR,), (None,), (None,)],
        {"time": TIMESTAMP},
    )
    hourly_counts = HourlyRowCounts("time")
    num_partitions = []
    with watching_plans(
        lambda counts_df: num_partitions.append(counts_df.rdd.getNumPartitions())
    ):
        assert (hourly_counts.count(df), hourly_counts.busy) == (5, {0: 2})
    assert num_partitions == [get_shuffle_partitions(spark)]
    assert (hourly_counts.count(df.limit(0)), hourly_counts.busy) == (0, {})
