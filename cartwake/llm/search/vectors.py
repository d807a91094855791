"""Dense vector helpers for validation and conversion to matrices or term-weight maps."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid `vector` per integer `id`.

    Drops rows with a null id or vector, and vectors containing a null, NaN or infinity.
    Ids are deduplicated by keeping the lexicographically largest vector.
    """
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_rows = df.filter(F.isnotnull("id") & is_finite).select(
        F.col("id").cast("long"), "vector"
    )
    return valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))


def quantize_to_terms(vector: Column | str, scale: int) -> Column:
    """Quantize a vector to a map from dimension index to `floor(component * scale)`."""

    def to_map_entry(component: Column, dimension: Column) -> Column:
        return F.struct(dimension, F.floor(component.cast("double") * scale))

    return F.map_from_entries(F.transform(vector, to_map_entry))


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
