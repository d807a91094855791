"""Exact streaming deduplication that keeps each event id's first message without scanning history.

The state store holds a delivery count per id. An id is new if all its deliveries are in the current
batch, so a batch only accesses state for its own ids. Spark's `dropDuplicates` would keep an
arbitrary message of a batch rather than the first, and would shuffle all of an id's duplicates to
one task.
"""

from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.skew import prefilter_by_keys
from cartwake.schemas import ARRIVAL_ORDER
from cartwake.sources import files
from cartwake.sources.batches import BatchDirectory, get_writer_id
from cartwake.sources.tables import BATCH, LogTable


def count_deliveries(
    events: DataFrame, known_ids: DataFrame | None = None
) -> DataFrame:
    """Union an event stream with the running delivery count per id, as input to `first_arrivals`.

    Ids in the optional `known_ids` stream are counted as already delivered.
    """
    ids = events.select("event_id")
    if known_ids is not None:
        ids = ids.union(known_ids)
    detail_cols = (name for name in events.columns if name not in ARRIVAL_ORDER)
    message = F.struct(*ARRIVAL_ORDER, *detail_cols).alias("message")
    counts = ids.groupBy("event_id").agg(F.count("*").alias("deliveries"))
    return events.select("event_id", message).unionByName(
        counts, allowMissingColumns=True
    )


def first_arrivals(tallied: DataFrame) -> DataFrame:
    """Return the first message of each previously unseen id in a `count_deliveries` batch."""
    # A count of 1 is implied by the id's only message, so drop it to avoid shuffling it again.
    filtered = tallied.filter(~F.col("deliveries").eqNullSafe(1))
    is_new = F.count("message") == F.coalesce(F.max("deliveries"), F.lit(1))
    per_id = filtered.groupBy("event_id").agg(
        F.min("message").alias("first"), is_new.alias("is_new")
    )
    return per_id.filter("is_new").select("first.*")


@dataclass(frozen=True)
class DedupStateSeeder:
    """Seeds a stream's deduplication state with ids that other writers added to its `table`.

    Other writers are merges, loads, and streams whose checkpoints were discarded. Each writer's
    ids are copied to `folder` once, with a receipt row, and the stream reads that directory
    alongside its feed. Until the receipt is acknowledged, batches are deduplicated against the
    table itself.
    """

    table: LogTable
    folder: str

    def tally(self, events: DataFrame) -> DataFrame:
        """Apply `count_deliveries` with the seed ids and union the result with the receipts."""
        reader = events.sparkSession.readStream.schema(
            "event_id string, receipt string"
        )
        # Files can go missing because a retry overwrites the output of an interrupted copy.
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        seeds = reader.parquet(files.to_literal_glob(self._copies.path))
        counted = count_deliveries(events, seeds.select("event_id").dropna())
        return counted.unionByName(
            seeds.select("receipt").dropna(), allowMissingColumns=True
        )

    def unstored(self, events: DataFrame, batch: str) -> DataFrame:
        """Drop events already stored by unacknowledged writers, and seed those writers' ids."""
        spark = events.sparkSession
        writers = self._unknown_writers(spark, batch)
        if not writers:
            return events
        existing = self.table.read(spark)
        for writer in writers:
            ids = existing.filter(F.col(BATCH).startswith(writer)).select("event_id")
            receipt = spark.range(1).select(F.lit(writer).alias("receipt"))
            self._copies.write(
                ids.unionByName(receipt, allowMissingColumns=True), writer
            )
        existing_ids = prefilter_by_keys(
            existing.select("event_id"), events, ["event_id"]
        )
        return events.join(existing_ids, "event_id", "left_anti")

    def acknowledge(self, tallied: DataFrame, batch: str) -> None:
        """Write a marker file for each receipt in a committed batch."""
        spark = tallied.sparkSession
        if self._unknown_writers(spark, batch):
            for (writer,) in tallied.select("receipt").dropna().collect():
                files.touch(
                    spark, f"{self.folder}/received/writer-{quote(writer, safe='')}"
                )

    @property
    def _copies(self) -> BatchDirectory:
        return BatchDirectory(f"{self.folder}/ids")

    def _unknown_writers(self, spark: SparkSession, batch: str) -> list[str]:
        acknowledged = map(
            unquote, files.names(spark, f"{self.folder}/received", "writer-")
        )
        return self.table.folders.writers(spark, [get_writer_id(batch), *acknowledged])
