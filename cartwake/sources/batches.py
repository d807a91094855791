"""Idempotent writes of named batches to a directory."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.sources import files

BATCH_PARTITION = "batch"

_STREAM_BATCH_PATTERN = re.compile(r"([0-9a-f-]{36})-\d{9}")


def make_batch_name(query_id: str, batch_id: int) -> str:
    """Build a unique micro-batch name. A new checkpoint resets batch IDs but has a new query ID."""
    return f"{query_id}-{batch_id:09d}"


def get_writer_id(batch: str) -> str:
    """Return a micro-batch's streaming query ID, or the batch name for any other batch."""
    match = _STREAM_BATCH_PATTERN.fullmatch(batch)
    return match[1] if match else batch


@dataclass(frozen=True)
class BatchDirectory:
    """An output directory partitioned by batch name.

    A retry overwrites the partitions of an interrupted attempt. A successful write creates a
    commit marker, which makes further attempts no-ops.
    """

    path: str
    format: str = "parquet"

    def holds(self, spark: SparkSession, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(spark, self._marker(batch))

    def write(self, df: DataFrame, batch: str) -> None:
        """Write a batch unless it is already committed."""
        if self.holds(df.sparkSession, batch):
            return
        batch_df = df.withColumn(BATCH_PARTITION, F.lit(batch))
        overwrite_partitions(batch_df, self.path, self.format, [BATCH_PARTITION])
        files.touch(df.sparkSession, self._marker(batch))

    def _marker(self, batch: str) -> str:
        return f"{self.path}/_batches/{quote(batch, safe='')}.done"


def overwrite_partitions(
    df: DataFrame, path: str, file_format: str, partition_columns: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.format(file_format).partitionBy(*partition_columns)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
