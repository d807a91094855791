"""Train the toxicity classifier on labelled documents and score full texts with it.

Abuse often targets identity groups, so a naive classifier learns that identity terms are toxic. To
counter this, each labelled sentence that mentions a group is rewritten to mention the others, and
training penalises any score difference (counterfactual logit pairing). Weights are non-negative,
so benign text around a toxic passage never lowers the score, regardless of document length.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.draws import uniform
from cartwake.llm.toxicity.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from cartwake.llm.toxicity.regression import SparseCountMatrix, Objective, sigmoid
from cartwake.llm.toxicity.terms import Terms
from cartwake.llm.workers import to_list_array, map_slices, make_arrow_udf
from cartwake.scratch import materialize_as_parquet

THRESHOLD = 0.3

# A candidate term must be at least twice as frequent in toxic texts as in clean ones, and its
# log-likelihood ratio must be significant at about 99% confidence.
_MIN_LOG_RATIO = math.log(2)
_MIN_Z_SCORE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    The model is fitted on the driver, using at most `max_examples` labelled documents sampled by
    id hash. Spark first reduces them to the `max_terms` most predictive terms, and their
    `identity_terms` swaps to the `max_swaps` most frequent term changes. `pairing` weights the
    counterfactual penalty; `sparsity` and `shrinkage` weight the L1 and L2 penalties.
    """

    max_examples: int = 20_000
    max_terms: int = 4096
    max_swaps: int = 100_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 1.0
    sparsity: float = 4.0
    shrinkage: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are `bias` plus the `weights` of the `terms` in a text."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        row_idx, term_idx = Terms(texts).find(self.terms)
        return pa.array(
            sigmoid(
                self.bias + np.bincount(row_idx, self.weights[term_idx], len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null ids and labels are ignored. Rows are deduplicated, and a document with conflicting labels
    is treated as toxic. If either class has no examples, the returned model scores every text
    as 0.
    """
    examples = materialize_as_parquet(_sample_examples(docs, labels, config))
    num_toxic, num_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not num_toxic or not num_clean:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)

    top_terms = (
        _select_predictive_terms(examples, num_toxic / (num_toxic + num_clean))
        .limit(config.max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks()
    log_ratios = top_terms["leaning"].to_numpy()
    extract_terms_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _extract_term_lists(texts, terms),
        "array<long>",
    )
    features = examples.select(
        "doc_id", "toxic", extract_terms_udf("text").alias("terms")
    )
    training_data = features.toArrow().sort_by("doc_id")
    swapper = IdentityTermSwapper(config.identity_terms)
    swaps = _count_swaps(examples, terms, swapper).limit(config.max_swaps).toArrow()

    # Terms strongly associated with toxicity are regularized less, so rare insults still count.
    bias, weights = Objective(
        examples=SparseCountMatrix(training_data["terms"], len(terms)),
        labels=training_data["toxic"].to_numpy(),
        lost=SparseCountMatrix(swaps["lost"], len(terms)),
        gained=SparseCountMatrix(swaps["gained"], len(terms)),
        swap_costs=config.pairing * swaps["count"].to_numpy(),
        linear_costs=config.sparsity / log_ratios**2,
        square_costs=config.shrinkage / log_ratios**2,
    ).minimise()
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` for each `text`, and `predicted` (1 if `score >= threshold`, else 0).

    Null or empty text gets the model's minimum score. Long texts are scored in full, with no
    weighting by position. Scoring is row-wise: duplicates are kept, empty input gives empty
    output, and there is no shuffle. Existing `score` and `predicted` columns are overwritten.
    """
    score = _score(docs, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_arrow_udf(docs.sparkSession, model.score, "double")(
        F.make_valid_utf8("text")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return one text and label per sampled id. The sample is capped, so broadcasting is safe."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_key = uniform(config.seed, "example", "doc_id")
    # Pre-filter with a wide margin, or every task would send a full sample to the final limit task.
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() < 2 * config.max_examples + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(config.max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(
        F.make_valid_utf8(F.max("text")).alias("text")
    )


def _select_predictive_terms(examples: DataFrame, toxic_fraction: float) -> DataFrame:
    """Select terms significantly overrepresented in toxic examples, most significant first."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(batch["text"])
        vocabulary = terms.distinct()
        row_idx, term_idx = terms.find(vocabulary, repeats=1)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
        toxic_counts = np.bincount(term_idx[is_toxic], minlength=len(vocabulary))
        clean_counts = np.bincount(term_idx[~is_toxic], minlength=len(vocabulary))
        return pa.record_batch(
            {"term": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )

    partial_counts = map_slices(
        examples, count_terms, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("clean")

    def compute_class_llr(observed: Column, prior: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / ((num_toxic + num_clean) * prior)
        )

    log_likelihood_ratio = compute_class_llr(
        num_toxic, toxic_fraction
    ) + compute_class_llr(num_clean, 1 - toxic_fraction)
    log_ratio = F.log(
        (1 + num_toxic / toxic_fraction) / (1 + num_clean / (1 - toxic_fraction))
    )
    return (
        counts.select(
            "term", log_likelihood_ratio.alias("evidence"), log_ratio.alias("leaning")
        )
        .filter(
            (F.col("leaning") >= _MIN_LOG_RATIO) & (F.col("evidence") >= _MIN_Z_SCORE)
        )
        .orderBy(F.desc("evidence"), "term")
    )


def _extract_term_lists(texts: pa.Array, terms: pa.Array) -> pa.Array:
    row_idx, term_idx = Terms(texts).find(terms)
    return to_list_array(term_idx, np.bincount(row_idx, minlength=len(texts)))


def _count_swaps(
    examples: DataFrame, terms: pa.Array, swapper: IdentityTermSwapper
) -> DataFrame:
    """Count counterfactual sentence pairs by the terms lost and gained, most frequent first."""

    def diff_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = [
            sentence for pair in swapper.pairs(batch["text"]) for sentence in pair
        ]
        term_lists = _extract_term_lists(pa.array(sentences, pa.string()), terms)
        term_counts = list(map(Counter, term_lists.to_pylist()))
        pairs = list(zip(term_counts[::2], term_counts[1::2], strict=True))
        lost = [sorted((original - swapped).elements()) for original, swapped in pairs]
        gained = [
            sorted((swapped - original).elements()) for original, swapped in pairs
        ]
        columns = [pa.array(column, pa.list_(pa.int64())) for column in (lost, gained)]
        return pa.record_batch(columns, ["lost", "gained"])

    changes = map_slices(examples, diff_terms, "lost array<long>, gained array<long>")
    return (
        changes.groupBy("lost", "gained")
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
    )
