"""Shared fixtures: the Spark session, capture datasets and empty warehouses."""

import os
from pathlib import Path

import pytest

from cartwake.functions.clock import HOUR, epoch_micros, duration_micros
from cartwake.operators.skew import MIN_HOT_ROWS_SETTING
from cartwake.session import build_session, overriding
from cartwake.sources.hours import HourlyPartitions
from cartwake.sources.warehouse import Warehouse
from cartwake.streaming.runner import RunOptions
from tests.support import captures
from tests.support.rows import START


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_capture(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_capture(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory):
    return captures.write_capture(
        tmp_path_factory.mktemp("odd"), captures.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory):
    return captures.write_capture(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "warehouse"))


@pytest.fixture
def options(tmp_path):
    return RunOptions(str(tmp_path / "progress"), state_partitions=2)


@pytest.fixture
def split_small_groups(spark):
    """Disable the minimum row count for hot keys, so small inputs trigger skew handling."""
    with overriding(spark, {MIN_HOT_ROWS_SETTING: "0"}):
        yield


@pytest.fixture
def hours_read(monkeypatch):
    """Record which hourly partitions of live tables are read, as hour offsets from `START`."""
    hours = set()
    original_read = HourlyPartitions.read
    start_hour = epoch_micros(START) // duration_micros(HOUR)

    def read_spy(self, spark, partitions, columns):
        hours.update(partition.hour - start_hour for partition in partitions)
        return original_read(self, spark, partitions, columns)

    monkeypatch.setattr(HourlyPartitions, "read", read_spy)
    return hours
