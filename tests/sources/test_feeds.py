from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from cartwake import schemas
from cartwake.schemas import BINARY, TIMESTAMP, INT, LONG, TEXT
from cartwake.sources import capture
from cartwake.sources.feeds import FileFeed, KafkaFeed, feed_at
from tests.support.plans import get_physical_plan
from tests.support.rows import at, make_df, make_messages_df, collect_records, values

# Dummy broker address; no test connects to it.
TOPIC = KafkaFeed("broker.test:9092", "raw", {"kafka.security.protocol": "SSL"})
KAFKA_RECORD_COLUMNS = {
    "key": BINARY,
    "value": BINARY,
    "topic": TEXT,
    "partition": INT,
    "offset": LONG,
    "timestamp": TIMESTAMP,
}


@pytest.mark.parametrize(
    ("address", "feed"),
    [
        ("kafka://broker.test:9092/raw?kafka.security.protocol=SSL", TOPIC),
        ("kafka://a:1,b:2/raw", KafkaFeed("a:1,b:2", "raw")),
        ("/feeds/raw", FileFeed("/feeds/raw")),
        (
            "hdfs:///raw?maxFilesPerTrigger=5",
            FileFeed("hdfs:///raw", {"maxFilesPerTrigger": "5"}),
        ),
    ],
)
def test_parses_feed_address(address, feed):
    assert feed_at(address) == feed


def test_file_feed_publish_is_idempotent_and_preserves_offsets(spark, tmp_path):
    feed = FileFeed(str(tmp_path / "feed"))
    messages_df = make_messages_df(spark, ["a", None], 40)
    assert values(feed.read(spark)) == []
    feed.publish(messages_df, "only")
    feed.publish(messages_df, "only")
    assert values(feed.read(spark)) == values(messages_df)


def test_assigns_unique_partition_and_offset_when_missing(spark, tmp_path):
    feed = FileFeed(str(tmp_path / "feed"))
    feed.publish(
        make_messages_df(spark, ["same"] * 20).drop(*schemas.MESSAGE_METADATA), "only"
    )
    assert (
        len(set(values(feed.read(spark).dropna(), "msg_partition", "msg_offset"))) == 20
    )


def test_feed_read_does_not_shuffle(spark, large_capture):
    assert "Exchange" not in get_physical_plan(
        capture.messages(spark, large_capture, capture.RAW)
    )


def test_rate_limit_scales_with_cluster_unless_set_by_user():
    assert FileFeed("x").paced(8).options == {"maxBytesPerTrigger": str(2**30)}
    assert TOPIC.paced(8).options["maxOffsetsPerTrigger"] == "16000000"
    for address in ("x?maxFilesPerTrigger=1", "kafka://a:1/raw?maxOffsetsPerTrigger=1"):
        assert feed_at(address).paced(8) == feed_at(address)


@pytest.mark.parametrize(
    ("since", "start"),
    [
        (None, {"startingOffsets": "earliest"}),
        (5_000_000, {"startingTimestamp": "5000"}),
    ],
)
def test_kafka_stream_maps_records_to_message_schema(spark, since, start):
    mock_spark = MagicMock()
    mock_load = mock_spark.readStream.format.return_value.load
    mock_load.return_value = make_df(
        spark, [(b"k", b"v", "raw", 2, 40, at(1))], KAFKA_RECORD_COLUMNS
    )
    messages_df = TOPIC.stream(mock_spark, since)
    assert messages_df.schema == schemas.to_struct_type(schemas.MESSAGE)
    assert values(messages_df) == [(2, 40, at(1), b"k", b"v")]
    expected_options = {
        "subscribe": "raw",
        "failOnDataLoss": "false",
        **start,
        **TOPIC.options,
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()


def test_kafka_publish_adds_batch_name_header(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    TOPIC.publish(make_messages_df(spark, ["v"]), "b7")
    [(df, options)] = save_calls
    headers = [{"key": "batch", "value": b"b7"}]
    assert collect_records(df) == [{"key": b"key", "value": b"v", "headers": headers}]
    assert options == {
        "kafka.bootstrap.servers": TOPIC.servers,
        "topic": "raw",
        **TOPIC.options,
    }
