"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartwake.session import runs_on_one_machine
from cartwake.sources import files

# Cleanup callbacks for the innermost `temporary_steps` block.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_shared_mounts: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cartwake-"))
    folder = configured_dir or sc.getCheckpointDir()
    require_shared_dir(spark, folder)
    return folder


def require_shared_dir(spark: SparkSession, folder: str) -> None:
    """Raise if cluster executors cannot read what the driver writes to a `file:` directory."""
    if (
        runs_on_one_machine(spark)
        or folder in _shared_mounts
        or not files.is_local(spark, folder)
    ):
        return
    probe_path = f"{folder}/probe-{uuid4().hex}"
    num_tasks = spark.sparkContext.defaultParallelism
    files.write_bytes(spark, probe_path, b"shared")
    num_reads = (
        spark.read.option("ignoreMissingFiles", True)
        .text([probe_path] * num_tasks)
        .count()
    )
    files.remove(spark, probe_path)
    if num_reads < num_tasks:
        raise RuntimeError(
            f"{folder} is on this machine's own disk, which executors cannot reach"
        )
    _shared_mounts.add(folder)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_dir(spark).rstrip('/')}/cartwake-{app_id}/{purpose}-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, partition: str | None = None, **options: int | str
) -> DataFrame:
    """Like `materialize`, but via Parquet, so later joins are planned with accurate size stats.

    Filters on the `partition` column benefit from partition pruning. `options` are passed to the
    DataFrameWriter.
    """
    spark = df.sparkSession
    folder = new_scratch_dir(spark, "step")
    df.write.options(**options).parquet(folder, partitionBy=partition)
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(files.remove, spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the files written by this block's `materialize_as_parquet` calls."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
