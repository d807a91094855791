"""Helpers for publishing test batches to streams and injecting failures."""

from collections.abc import Callable, Iterable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cartwake.sources import files
from cartwake.sources.feeds import FileFeed
from tests.support.rows import START, make_messages_df


class FakeMessageSource:
    """A file-backed feed that tests publish messages to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.feed = FileFeed(path)
        self._spark = spark
        self._deliveries = 0

    def deliver(self, payloads: Iterable, arrival: datetime = START) -> None:
        """Publish payloads as a batch, with offsets after those of all earlier batches."""
        self.forward(
            make_messages_df(self._spark, payloads, self._deliveries * 1_000, arrival)
        )

    def forward(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages unchanged."""
        self._deliveries += 1
        self.feed.publish(messages_df, f"delivery-{self._deliveries}")


class Crash(RuntimeError):
    """A simulated failure injected by a test."""


def crash_before_commit(write_fn: Callable, *args) -> None:
    """Run `write_fn`, crashing after it writes its data but before it creates the commit marker."""

    def crash(spark: SparkSession, marker: str) -> int:
        raise Crash(marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
        patch.setattr(files, "touch", crash)
        write_fn(*args)


def run_with_crashes(run_job: Callable[[], None]) -> int:
    """Retry a job until it succeeds, crashing once per output between a write and its commit marker.

    Returns the number of crashes.
    """
    original_touch, crashed_dirs = files.touch, set()

    def crash_once(spark: SparkSession, marker: str) -> int:
        marker_dir = marker.rpartition("/")[0]
        if marker_dir not in crashed_dirs:
            crashed_dirs.add(marker_dir)
            raise Crash(marker)
        return original_touch(spark, marker)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "touch", crash_once)
        while True:
            try:
                run_job()
            except Crash:
                continue
            except StreamingQueryException as error:
                if Crash.__name__ not in str(error):
                    raise
            else:
                return len(crashed_dirs)
