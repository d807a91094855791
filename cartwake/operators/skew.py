"""Hot key detection and salted joins for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.scratch import materialize_as_parquet
from cartwake.session import get_shuffle_partitions

# Groups of up to this many rows are never split, since that would cost more than it saves.
MIN_HOT_ROWS_SETTING = "spark.cartwake.skew.minRows"
MIN_HOT_ROWS = 10_000

SAMPLES_PER_TASK = 32
MAX_SAMPLE_SIZE = 65_536
# A key with this many samples has about a quarter of the average number of rows per task.
MIN_HOT_SAMPLES = SAMPLES_PER_TASK // 4
# Key hashes take 8 bytes each, regardless of key length.
MAX_BROADCAST_HASHES = 4_000_000

SAMPLE_COUNT_COL = "_sampled"
_SALT, _HOT_KEY = "_salt", "_hot_key"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column, stored: bool = False
) -> DataFrame | None:
    """Detect hot keys from a random sample, or return None if there are none.

    Each key has its sampled row count in `SAMPLE_COUNT_COL`, plus `extra_aggs` over those rows.

    The sample scales with the shuffle partition count, not the data size, and is capped at
    `MAX_SAMPLE_SIZE` rows, so the result is safe to broadcast. The result is materialized so that
    every plan branch and retried task sees the same keys, and only affects how work is partitioned.
    It is kept in memory, or in shared scratch storage if `stored` is set.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    if row_count <= min_hot_rows:
        return None
    sample_size = min(
        SAMPLES_PER_TASK * get_shuffle_partitions(spark), MAX_SAMPLE_SIZE // 2
    )
    fraction = min(sample_size / row_count, 1.0)
    sample = rows.sample(fraction, seed=0).limit(MAX_SAMPLE_SIZE)
    key_counts = sample.groupBy(*keys).agg(
        F.count("*").alias(SAMPLE_COUNT_COL), *extra_aggs
    )
    hot_keys = key_counts.filter(
        F.col(SAMPLE_COUNT_COL) >= max(MIN_HOT_SAMPLES, min_hot_rows * fraction)
    )
    if stored:
        hot_keys = materialize_as_parquet(hot_keys)
        return None if hot_keys.isEmpty() else hot_keys
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


class SaltedJoin:
    """A salted join between potentially skewed rows and a lookup table with one row per key.

    Adaptive execution cannot split a skewed join when the table comes directly from an aggregation
    on the join key. Instead, hot key rows are salted by a content hash, and only the lookup rows
    for those keys are replicated. Without hot keys, this is a regular join.

    Hot key detection reads `rows` twice, so it should be a scan or materialized. Null keys never
    match, but are salted like any other. If `stored` is set, the hot keys and the table are first
    written to shared scratch storage, so Spark knows the table size and may avoid shuffling `rows`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], stored: bool = False
    ) -> None:
        self._hot = find_hot_keys(rows, keys, stored=stored)
        self._unsalted, self._stored = list(keys), stored
        self.keys = self._unsalted if self._hot is None else [*keys, _SALT]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign a salt to each hot key row based on its content hash."""
        return self._salted(
            rows, lambda num_salts: F.pmod(_content_hash(rows), num_salts)
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        replicated = self._salted(
            table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return materialize_as_parquet(replicated) if self._stored else replicated

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to `table`. `how` must be inner, left, left_semi or left_anti."""
        return self.spread(rows).join(self.copied(table), self.keys, how).drop(_SALT)

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self._hot is None:
            return rows
        join_key = F.struct(*self._unsalted)
        hot_keys = self._hot.select(join_key.alias(_HOT_KEY), SAMPLE_COUNT_COL)
        joined = rows.join(F.broadcast(hot_keys), join_key == F.col(_HOT_KEY), "left")
        return joined.select(
            *rows.columns, salt_fn(F.coalesce(SAMPLE_COUNT_COL, F.lit(1))).alias(_SALT)
        )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `table` with one row per key, using `SaltedJoin` to handle hot keys."""
    return SaltedJoin(rows, keys).join(rows, table, how)


def stored_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup`, but materializes the table so Spark can choose a join strategy by size."""
    return SaltedJoin(rows, keys, stored=True).join(rows, table, how)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by the keys in `batch` before joining the two.

    Counts the batch and, if it is small enough, broadcasts its key hashes to filter the table
    during the scan. Otherwise the table is returned unfiltered for the join to shuffle.
    """
    if batch.count() > MAX_BROADCAST_HASHES:
        return table
    key_hashes = batch.select(F.xxhash64(*keys).alias("_key_hash"))
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so those columns are hashed as JSON."""

    def to_hashable(name: str, dtype: str) -> Column:
        return F.to_json(name) if "map<" in dtype or "variant" in dtype else F.col(name)

    return F.xxhash64(*(to_hashable(name, dtype) for name, dtype in rows.dtypes))
