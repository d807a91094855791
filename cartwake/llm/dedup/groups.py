"""Group near-duplicate documents and deduplicate each group to a single row.

Texts are scanned once to compute signatures. Documents with identical shingle sets then collapse
into a single node, and only nodes that share an LSH band are read again for verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.corpus import row_digest
from cartwake.llm.dedup.linking import assign_components, find_shared_buckets
from cartwake.llm.dedup.minhash import MinHash
from cartwake.llm.workers import make_arrow_udf
from cartwake.operators.skew import lookup, prefilter_by_keys
from cartwake.scratch import materialize_as_parquet, materialize, temporary_steps

_SKETCH_SCHEMA = "size long, fingerprint binary, bands array<long>"


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Compute `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    Shingles are word n-grams over the full text, with ASCII letters lowercased; a text with too
    few words forms a single shingle. `component_id` is the smallest `doc_id` in the connected
    component of verified similar pairs, and `kept` is true if that is the row's own id.

    A text that is null or has no words has no shingles and matches nothing. Each row is evaluated
    on its own text, so duplicate rows get identical results. Null ids sort last. Long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, minhash).select(
        F.col("key.doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return exactly one unmodified row for each group found by `group_near_duplicates`.

    The row with the smallest `doc_id` is kept. Ties are broken by a hash of the row's content.
    """
    canonical_keys = (
        _assign_groups(docs, minhash).select(F.col("keeper").alias("key")).distinct()
    )
    # The key types must match, including nullability, or the join would reshuffle all texts.
    join_key = _document_key().cast(canonical_keys.schema["key"].dataType).alias("key")
    keyed_docs = docs.select(
        join_key, F.struct("*").alias("row"), row_digest().alias("digest")
    )
    unique_docs = keyed_docs.groupBy("key").agg(F.min_by("row", "digest").alias("row"))
    return unique_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def _document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last."""
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `key`, its `size`, and its group's canonical document key (`keeper`).

    The intermediate signatures and shingle sets are about as large as the corpus, so they are
    cleaned up afterwards.
    """
    with temporary_steps():
        return materialize(_find_canonical_docs(docs, minhash))


def _find_canonical_docs(docs: DataFrame, minhash: MinHash) -> DataFrame:
    spark = docs.sparkSession
    sketch = make_arrow_udf(spark, minhash.sketch, _SKETCH_SCHEMA)("text").alias(
        "sketch"
    )
    sketches = materialize_as_parquet(
        docs.select(_document_key(), sketch).select("key", "sketch.*")
    )
    nodes = materialize_as_parquet(
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucket_members = find_shared_buckets(nodes)
    candidates = materialize_as_parquet(
        nodes.select("key", "node").join(bucket_members, "node", "left_semi")
    )
    texts = prefilter_by_keys(
        docs.select(_document_key(), "text"), candidates, ["key"]
    ).dropDuplicates(["key"])
    shingles = make_arrow_udf(spark, minhash.shingles, "array<long>")("text").alias(
        "shingles"
    )
    shingle_sets = materialize_as_parquet(
        texts.join(candidates, "key").select("node", shingles)
    )
    labels = assign_components(
        bucket_members, shingle_sets, Fraction(minhash.threshold).limit_denominator()
    )

    labelled_nodes = materialize_as_parquet(
        nodes.select("fingerprint", "key", "node").join(labels, "node")
    )
    canonical_keys = labelled_nodes.groupBy("component").agg(
        F.min("key").alias("keeper")
    )
    grouped_nodes = lookup(labelled_nodes, canonical_keys, ["component"]).select(
        "fingerprint", "keeper"
    )
    isolated_nodes = nodes.join(labels, "node", "left_anti").select(
        "fingerprint", "key"
    )
    grouped_docs = lookup(
        sketches.drop("bands"),
        grouped_nodes.union(isolated_nodes),
        ["fingerprint"],
        "left",
    )
    return grouped_docs.select(
        "key", "size", F.coalesce("keeper", "key").alias("keeper")
    )
