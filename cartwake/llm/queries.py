"""Queries that apply the LLM operators to the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.corpus import held_out, table
from cartwake.llm.dedup.groups import group_near_duplicates
from cartwake.llm.dedup.minhash import MinHash
from cartwake.llm.language import identify_languages, train_language_model
from cartwake.llm.mixing import MixConfig, plan_mix
from cartwake.llm.pieces.codec import encode_texts
from cartwake.llm.pieces.vocabulary import load_vocabulary
from cartwake.llm.search.maxscore import search_top_k
from cartwake.llm.search.one_bit import build_index, nearest_neighbours
from cartwake.llm.search.vectors import filter_valid_vectors, quantize_to_terms
from cartwake.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from cartwake.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from cartwake.scratch import materialize_as_parquet

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_DOC_ID_PATTERN = r"^[^?#]*/(\d{1,18})(?:\.\w+|/)?(?:[?#]|$)"


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the held-out set."""
    labels = table(spark, sf_dir, "labels").filter(~held_out())
    return train_toxicity_model(table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes built from the training split."""
    docs = table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the `MIX_CONFIG` data mix."""
    plan = plan_mix(table(spark, sf_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using MinHash over two-word shingles."""
    return group_near_duplicates(
        table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout and flag whether it decodes losslessly."""
    encoded = encode_texts(table(spark, sf_dir, "documents"), load_vocabulary())
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to its path template if no rule matches.

    Each URL path ends with the id of the page's document. A page is bad if that document is
    labelled toxic or low quality, and unlabelled if there is no such document.
    """
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = (
        table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    )
    doc_id = (
        F.regexp_extract("url", _DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    pages = table(spark, sf_dir, "pages").select("page_id", "url", doc_id)
    classified = filter_urls(
        materialize_as_parquet(
            pages.join(materialize_as_parquet(labels), "doc_id", "left")
        ),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = _load_embeddings(spark, sf_dir)
    neighbours = nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def embedding_top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 quantized inner products for each embedding whose id is divisible by 20."""
    vectors = filter_valid_vectors(_load_embeddings(spark, sf_dir))
    quantized = vectors.select(
        "id", quantize_to_terms("vector", scale=64).alias("terms")
    )
    top_hits = search_top_k(quantized, quantized.filter(F.col("id") % 20 == 0), k=20)
    return top_hits.withColumnRenamed("id", "vec_id")


def _load_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        table(spark, sf_dir, "embeddings")
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
