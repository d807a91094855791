"""Helpers for a corpus: a directory with one `<table>.parquet` file or directory per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the fold held out from training (25%). False for null IDs."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def row_digest() -> Column:
    """Hash a document's `text` and all its other columns, regardless of their types."""
    return F.xxhash64("text", F.to_json(F.struct("*").dropFields("text")))
