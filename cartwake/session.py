"""SparkSession creation, configuration and utilities."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Settings that cannot be changed once Spark has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression slows down every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch with several outputs exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolated class loaders, every stream would recompile and warm up the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no min/max statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "cartwake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName(name)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for setting, value in SQL_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's machine and share its local disk."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as "128m", in bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with `settings` overridden, without affecting the original's queries."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(name) != value:
            session.conf.set(name, value)
    return session


def rebind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to `session` so that it runs with that session's settings."""
    view_name = f"moving_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is kept, so lost blocks are recomputed.

    Each row is cached as a single struct, because encoding and compressing every column
    separately would cost more than reparsing the messages.
    """
    packed = rows.selectExpr("struct(*) AS row").persist()
    try:
        yield packed.select("row.*")
    finally:
        packed.unpersist()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently; wait for all and raise the first failure.

    The threads inherit the caller's job group, so stopping a stream cancels their jobs too.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
