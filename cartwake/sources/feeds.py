"""File and Kafka message feeds. Both have the same five-column schema, so jobs can use either."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.selection import filter_time_range
from cartwake.schemas import MESSAGE, empty_dataframe, to_struct_type
from cartwake.session import rebind_to_session, clone_session, get_conf_bytes
from cartwake.sources import files
from cartwake.sources.batches import BatchDirectory

# Approximate input that one task slot should process per micro-batch.
_BYTES_PER_TASK = 128 * 2**20
_MESSAGES_PER_TASK = 2_000_000
# Decoded messages are about 10x their on-disk size, and a task caches its partition as one block.
_SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by a Parquet file or directory. `options` configure Spark's file stream."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, or return an empty DataFrame if nothing has been published."""
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, to_struct_type(MESSAGE))
        reader = spark.read.schema(to_struct_type(MESSAGE))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def paced(self, num_tasks: int) -> Self:
        """Return the feed with a per-trigger limit sized for `num_tasks`, unless one is set."""
        if "maxFilesPerTrigger" in self.options:
            return self
        rate_limit = {"maxBytesPerTrigger": str(num_tasks * _BYTES_PER_TASK)}
        return replace(self, options={**rate_limit, **self.options})

    def stream(self, spark: SparkSession, since: int | None = None) -> DataFrame:
        """Stream messages from the earliest available, or from `since` (epoch microseconds).

        Files are read in small splits, so a larger backlog increases task count, not task size.
        """
        split_bytes = min(get_conf_bytes(spark, _SPLIT_SETTING), _SPLIT_BYTES)
        # Every micro-batch uses the split size of the session that opened the stream.
        session = clone_session(spark, {_SPLIT_SETTING: str(split_bytes)})
        reader = session.readStream.schema(to_struct_type(MESSAGE)).options(
            **self.options
        )
        messages = reader.parquet(
            files.to_literal_glob(self.path), recursiveFileLookup=True
        )
        return filter_time_range(rebind_to_session(spark, messages), "broker_ts", since)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append a batch of messages exactly once.

        There is no broker, so each message keeps its source message's partition, offset and
        timestamp. Missing columns are filled with the current time and batch-local IDs.
        """
        defaults = {
            "msg_partition": F.spark_partition_id().cast("long"),
            "msg_offset": F.monotonically_increasing_id(),
            "broker_ts": F.current_timestamp(),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        BatchDirectory(self.path).write(
            messages.withColumns(missing).select(*MESSAGE), batch
        )


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires Spark's Kafka connector, configured by `options`."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return self._envelope(
            spark.read.format("kafka").load(**self._subscription(None))
        )

    def paced(self, num_tasks: int) -> Self:
        """Return the feed with a per-trigger limit sized for `num_tasks`, unless one is set."""
        rate_limit = {"maxOffsetsPerTrigger": str(num_tasks * _MESSAGES_PER_TASK)}
        return replace(self, options={**rate_limit, **self.options})

    def stream(self, spark: SparkSession, since: int | None = None) -> DataFrame:
        """Stream messages from the earliest available, or from `since` (epoch microseconds).

        Offsets that expired while the job was down are skipped instead of failing the query.
        """
        return self._envelope(
            spark.readStream.format("kafka").load(**self._subscription(since))
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish a batch at least once, with its name in a header for duplicate detection."""
        header = F.struct(
            F.lit("batch").alias("key"), F.lit(batch).cast("binary").alias("value")
        )
        records = messages.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(header).alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        records.write.format("kafka").mode("append").save(**options)

    def _subscription(self, since: int | None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if since is not None:
            start_options = {
                "startingTimestamp": str(since // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
            # Messages are keyed by session, so one busy session can heavily skew a partition.
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **start_options,
            **self.options,
        }

    @staticmethod
    def _envelope(records: DataFrame) -> DataFrame:
        partition = F.col("partition").cast("long")
        return records.select(partition, "offset", "timestamp", "key", "value").toDF(
            *MESSAGE
        )


Feed = FileFeed | KafkaFeed


def feed_at(address: str) -> Feed:
    """Open `kafka://host:port,host:port/topic` or a path; `?name=value` adds Spark options."""
    parts = urlsplit(address)
    options = dict(parse_qsl(parts.query))
    if parts.scheme == "kafka":
        return KafkaFeed(parts.netloc, parts.path.lstrip("/"), options)
    return FileFeed(address.partition("?")[0], options)
