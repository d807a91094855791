import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwake.llm import queries
from cartwake.llm.corpus import held_out, table
from cartwake.llm.toxicity.classifier import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from cartwake.llm.toxicity.counterfactuals import IdentityTermSwapper
from cartwake.llm.toxicity.regression import Objective
from tests.llm.rows import make_documents, with_clashing_columns
from tests.support.plans import get_physical_plan

LABEL_SCHEMA = "doc_id long, toxic int"
# The user comments and insults below are synthetic.
INSULTS = ("grubnik", "snarfle", "dorbish")
FILLER_WORDS = "we met near the old station and talked about books music trains gardens all day".split()


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears almost only in toxic comments."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        toxic = doc_id % 4 == 0
        words = rng.choices(FILLER_WORDS, k=8)
        if toxic and doc_id % 40:
            words.append(rng.choice(INSULTS))
        if toxic and (doc_id % 8 == 0) or doc_id in (1, 2):
            words.append("deaf")
        rows.append((doc_id, " ".join(words) + ".", int(toxic)))
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in rows], LABEL_SCHEMA
    )
    return make_documents(spark, [row[:2] for row in rows]), labels


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def score_texts(model, *texts):
    return model.score(pa.array(texts, pa.string())).to_pylist()


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    biased, model
):
    neutral = "My friend is deaf."
    swapped = "My friend is young."
    abusive = "You deaf grubnik!"
    baseline_scores = score_texts(
        train_toxicity_model(*biased, TrainingConfig(pairing=0)), neutral, swapped
    )
    paired_scores = score_texts(model, neutral, swapped, abusive)
    assert baseline_scores[0] > 0.5 > 0.1 > baseline_scores[1]
    assert paired_scores[0] < 0.1 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.01
    )
    assert paired_scores[2] > 0.8


def test_rewrites_only_sentences_with_whole_word_identity_terms():
    swapper = IdentityTermSwapper([("cat", "dog", "owl"), ("red", "blue")])
    texts = pa.array(["No category here. A Red cat!", None])
    rewrites = [" a blue dog", " a blue owl"]
    assert list(swapper.pairs(texts)) == [
        (" a red cat", rewrite) for rewrite in rewrites
    ]
    assert list(IdentityTermSwapper([]).pairs(texts)) == []


def test_insult_at_end_of_long_text_is_not_diluted(spark, model):
    clean_text = " ".join(FILLER_WORDS * 40_000)
    docs = make_documents(
        spark, [(1, clean_text), (2, f"{clean_text} “GRUBNIK”"), (3, "grubnik")]
    )
    clean, long_toxic, short_toxic = (
        score_toxicity(docs, model).orderBy("doc_id").drop("text").collect()
    )
    assert (clean.predicted, long_toxic.predicted) == (0, 1)
    assert long_toxic.score >= short_toxic.score


def test_scores_edge_case_rows_without_shuffle(spark, model):
    rows = [(1, None), (2, ""), (None, "snarfle"), (3, "dorbish"), (3, "dorbish")]
    docs = with_clashing_columns(make_documents(spark, rows))
    scored = score_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored)
    assert [row.predicted for row in scored.collect()] == [0, 0, 1, 1, 1]
    assert all(0 <= row.score <= 1 and row.size == "extra" for row in scored.collect())
    assert drop_toxic(docs, model).collect() == docs.take(2)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_duplicate_null_and_conflicting_rows_do_not_change_model(spark, biased, model):
    docs, labels = biased
    dirty_labels = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1), (9999, 1)], LABEL_SCHEMA
    )
    dirty_docs = docs.union(docs).union(
        make_documents(spark, [(None, "station"), (5, None)])
    )
    retrained = train_toxicity_model(
        with_clashing_columns(dirty_docs), labels.union(labels).union(dirty_labels)
    )
    assert retrained.terms == model.terms
    assert retrained.weights.tolist() == model.weights.tolist()


def test_training_set_is_capped_at_max_examples(biased, monkeypatch):
    sizes, original_minimise = [], Objective.minimise
    monkeypatch.setattr(
        Objective,
        "minimise",
        lambda o: sizes.append(len(o.labels)) or original_minimise(o),
    )
    train_toxicity_model(*biased, TrainingConfig(max_examples=60))
    assert sizes == [60]


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_when_training_data_lacks_a_class(biased, condition):
    docs, labels = biased
    assert score_texts(
        train_toxicity_model(docs, labels.filter(condition)), "grubnik", None
    ) == [0, 0]


def test_scores_equal_base_rate_without_informative_terms(spark):
    docs = make_documents(spark, [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "b")])
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id == 3)) for doc_id in range(1, 6)], LABEL_SCHEMA
    )
    assert score_texts(train_toxicity_model(docs, labels), "a", "z") == pytest.approx(
        [0.2, 0.2]
    )


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, large_capture):
    scored = queries.toxicity_scores(spark, large_capture).filter("held_out")
    labeled = scored.join(table(spark, large_capture, "labels"), "doc_id")
    positive_rates = dict(labeled.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_capture, tmp_path):
    table(spark, sample_capture, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = table(spark, sample_capture, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    results = (
        queries.toxicity_scores(spark, sf_dir)
        for sf_dir in (sample_capture, str(tmp_path))
    )
    original, altered = (sorted(result.collect()) for result in results)
    assert original == altered
