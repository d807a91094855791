"""Assemble the WARC records of each transaction into one nested row.

A capture is a response or revisit plus the companion records linked to it by `WARC-Concurrent-To`.
Crawlers write that link in either direction, sometimes via a third record, and linked records may
be in different files. Captures are therefore built by joining on record IDs, never by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.warc.records import (
    METADATA,
    READ_COLUMNS,
    REQUEST,
    RESPONSE,
    REVISIT,
    make_record_id,
)
from cartwake.operators.graphs import connected_components
from cartwake.operators.skew import lookup, stored_lookup
from cartwake.scratch import materialize_as_parquet


def assemble_captures(records: DataFrame, max_records: int = 1000) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, `requests`, `metadata` and `others`.

    `capture_id` is the response's ID, `response` is its record, and the rest are arrays of records.
    A record linked to several responses is assigned to the one with the lowest ID. Records linked
    to no response form captures with a null `response`. Records are deduplicated by ID, and missing
    IDs are generated from a content hash. Error rows are dropped, payloads are never truncated,
    and columns outside `READ_COLUMNS` are ignored. Empty input gives empty output.

    Captures larger than `max_records` are split across rows, numbered by `part` from 0, which
    bounds row and task size without losing data. The response is in part 0.
    """
    record_struct = F.struct(
        *(name for name in READ_COLUMNS if name in records.columns)
    )
    keyed_records = materialize_as_parquet(
        records.filter(F.coalesce("record_type", "record_id").isNotNull()).select(
            F.coalesce("record_id", make_record_id(F.to_json(record_struct))).alias(
                "id"
            ),
            F.col("record_type")
            .isin(RESPONSE, REVISIT)
            .eqNullSafe(True)
            .alias("leads"),
            record_struct.alias("record"),
        )
    )
    deduped = (
        keyed_records.filter(~F.col("leads"))
        .groupBy("id")
        .agg(F.min("record").alias("companion"))
    )
    assigned = deduped.join(_resolve_capture_ids(keyed_records), "id", "left")
    companions = materialize_as_parquet(
        assigned.select(F.coalesce("owner", "id").alias("capture_id"), "companion")
    )
    responses = keyed_records.filter("leads").select(
        F.col("id").alias("capture_id"),
        F.lit(0).alias("part"),
        F.col("record").alias("response"),
    )
    captures = (
        responses.unionByName(
            _split_into_parts(companions, max_records), allowMissingColumns=True
        )
        .groupBy("capture_id", "part")
        .agg(
            F.min("response").alias("response"),
            F.collect_list("companion").alias("companions"),
        )
    )

    def filter_by_type(target_type: str | None) -> Column:
        def classify(companion: Column) -> Column:
            record_type = companion["record_type"]
            return F.when(record_type.isin(REQUEST, METADATA), record_type)

        return F.sort_array(
            F.filter("companions", lambda x: classify(x).eqNullSafe(target_type))
        )

    columns = {
        "requests": filter_by_type(REQUEST),
        "metadata": filter_by_type(METADATA),
        "others": filter_by_type(None),
    }
    return captures.withColumns(columns).drop("companions")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add `original`: the `response` and `metadata` of the capture that a revisit refers to.

    The column is null for non-revisits and when the referenced capture is missing. Revisits of a
    common payload are spread across tasks to avoid skew. `captures` is scanned several times, so
    it should be materialized first.
    """
    originals = captures.filter(F.col("response.record_type") == RESPONSE).select(
        F.col("capture_id").alias("refers_to"),
        F.struct("response", "metadata").alias("original"),
    )
    captures = captures.drop("original")
    is_revisit = F.col("response.record_type").eqNullSafe(REVISIT)
    revisits = captures.filter(is_revisit).select(
        "response.refers_to", F.struct("*").alias("row")
    )
    resolved = lookup(revisits, originals, ["refers_to"], "left").select(
        "row.*", "original"
    )
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the `id` of each linked record to its capture ID, returned as `owner`."""
    links = records.select(
        "id", "leads", F.explode("record.concurrent_to").alias("other")
    )
    responses = records.filter("leads").select(
        F.col("id").alias("other"), F.col("id").alias("owner")
    )
    outgoing = materialize_as_parquet(
        lookup(links.filter(~F.col("leads")), responses, ["other"], "left")
    )
    matched = outgoing.filter(F.isnotnull("owner")).select("id", "owner")
    direct = matched.union(links.filter("leads").select("other", "id"))
    direct = direct.groupBy("id").agg(F.min("owner").alias("owner"))

    indirect = (
        outgoing.filter(F.isnull("owner"))
        .select("id", "other")
        .toDF("source", "target")
    )
    if indirect.isEmpty():
        return direct
    nodes = connected_components(indirect).withColumnRenamed("node", "id")
    nodes = materialize_as_parquet(nodes.join(direct, "id", "left"))
    capture_ids = nodes.groupBy("component").agg(
        F.coalesce(F.min("owner"), F.min("id")).alias("name")
    )
    transitive = stored_lookup(
        nodes.filter(F.isnull("owner")), capture_ids, ["component"]
    )
    return direct.union(transitive.select("id", "name"))


def _split_into_parts(companions: DataFrame, max_records: int) -> DataFrame:
    oversized = (
        companions.groupBy("capture_id").count().filter(F.col("count") > max_records)
    )
    num_parts = F.ceil(F.col("count") / max_records)
    part = F.when(
        F.isnotnull("count"), F.pmod(F.xxhash64("companion"), num_parts)
    ).otherwise(0)
    with_counts = stored_lookup(companions, oversized, ["capture_id"], "left")
    return with_counts.select("capture_id", part.cast("int").alias("part"), "companion")
