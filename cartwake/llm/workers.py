"""Run NumPy and Arrow code in Spark's Python workers, on batch slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.shipping import ship_library

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array to another of the same length."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_batch(batch))

    return F.arrow_udf(process_batches, return_type)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each record batch slice of `df`. It may return any number of rows."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, _split_batch(batch))

    return df.mapInArrow(process_batches, schema)


def to_list_array(
    values: np.ndarray, lengths: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def _split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch until each slice is within the size limits or is a single row."""
    if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
        middle = len(batch) // 2
        yield from _split_batch(batch[:middle])
        yield from _split_batch(batch[middle:])
    elif len(batch):
        yield batch
