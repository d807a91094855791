import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwake.llm import language, queries
from cartwake.llm.corpus import table
from cartwake.llm.language import (
    NgramVectorSpace,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.rows import make_documents, random_words, with_clashing_columns
from tests.support.plans import get_physical_plan

# Synthetic training sentences.
EXAMPLES = {
    "en": "the weather is fine and the children are playing in the garden with their friends",
    "de": "das Wetter ist schön und die Kinder spielen im Garten mit ihren Freunden",
    "ru": "погода хорошая и дети играют в саду со своими друзьями",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in EXAMPLES.items()]
    invalid_rows = [(2, None, "xx"), (3, "123 !!", "yy"), (4, "some words", None)]
    return train_language_model(
        with_clashing_columns(make_documents(spark, rows + invalid_rows))
    )


def reference_profile(space, text):
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = f" {' '.join(letters.split())} ".ljust(space.order)
    ngram_counts = Counter(
        padded[i : i + space.order] for i in range(len(padded) - space.order + 1)
    )
    profile = np.zeros(space.dimensions)
    for ngram, count in ngram_counts.items():
        vectors = space.letter_vectors(np.array([ord(letter) for letter in ngram]))
        rotated = [np.roll(vector, shift) for shift, vector in enumerate(vectors[::-1])]
        profile += count.bit_length() * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("order", [1, 3, 4])
def test_profiles_match_reference_implementation(order):
    space = NgramVectorSpace(dimensions=200, order=order)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5300)))
    texts = [*EXAMPLES.values(), "a", "Ab, ab;  AB\nab 7 - ab", cjk_text]
    profiles = space.profiles(pa.array(texts), np.arange(len(texts)), len(texts))
    assert profiles.tolist() == [
        reference_profile(space, text).tolist() for text in texts
    ]


def test_chunking_long_text_counts_each_ngram_once(monkeypatch):
    text = "abcdefghijklmnopqrstuvwxyz"
    monkeypatch.setattr(language, "_PASSAGE_LETTERS", 5)
    profiles = NgramVectorSpace().profiles(pa.array([text, "xy"]), np.arange(2), 2)
    assert profiles[0].tolist() == reference_profile(NgramVectorSpace(), text).tolist()


def test_training_ignores_rows_without_language_or_letters(model):
    assert model.languages == ("de", "en", "ru")


def test_classifies_edge_case_rows_without_shuffle(spark, model):
    texts = [
        None,
        "",
        "12 ... 34",
        "ДЕТИ ИГРАЮТ",
        "die Kinder spielen",
        "die Kinder spielen",
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text, "en") for text in texts])
    )
    predictions = identify_languages(docs, model)
    assert "Exchange" not in get_physical_plan(predictions)
    rows = predictions.collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "ru", "de", "de"]
    assert [0 < row.score <= 1 for row in rows] == [False] * 3 + [True] * 3


def test_long_text_is_not_truncated(spark, model):
    docs = make_documents(spark, [(1, "q " * 1_500_000 + f"{EXAMPLES['ru']} " * 50)])
    assert identify_languages(docs, model).select("lang_pred").first()[0] == "ru"


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert identify_languages(docs, train_language_model(docs)).first().lang_pred == "a"


def test_filter_drops_unknown_languages(spark, model):
    gibberish = " ".join(random_words(random.Random(0), 500, string.ascii_lowercase))
    texts = ["the garden", "καλημέρα σε όλους τους φίλους", gibberish, "404", None]
    docs = with_clashing_columns(make_documents(spark, list(enumerate(texts))))
    assert filter_known_languages(docs, model).collect() == docs.take(1)


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "words"), (2, "7")])
    model = train_language_model(make_documents(spark, []))
    assert [row.lang_pred for row in identify_languages(docs, model).collect()] == [
        "und",
        "und",
    ]
    assert filter_known_languages(docs, model).collect() == docs.take(1)


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_accuracy_is_high_on_held_out_documents(spark, large_capture):
    predictions = queries.document_languages(spark, large_capture).filter("held_out")
    labeled = predictions.join(table(spark, large_capture, "documents"), "doc_id")
    assert (
        labeled.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
        > 0.97
    )


def test_filter_keeps_all_high_quality_documents(spark, large_capture):
    docs = table(spark, large_capture, "documents")
    quality_docs = docs.join(
        table(spark, large_capture, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        filter_known_languages(quality_docs, train_language_model(docs)).count()
        == quality_docs.count()
    )
