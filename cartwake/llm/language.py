"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. An n-gram vector is the elementwise product of its
letter vectors, each rotated by its position. A text's profile is the sum of its n-gram vectors,
and a language's prototype is the sum of its texts' profiles. A text is assigned to the prototype
with the highest cosine similarity.

Letter vectors are derived from a hash, so any script works and only the prototypes are learned.
All sums are integers, so results do not depend on how rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.hashing import GOLDEN_GAMMA, mix64
from cartwake.llm.workers import to_list_array, map_slices, make_arrow_udf

UNDETERMINED = "und"

_NON_LETTER_PATTERN = r" ?[^\pL\pM ][^\pL\pM]*|  [^\pL\pM]*"
_PASSAGE_LETTERS = 1 << 20
_NGRAM_BATCH_SIZE = 512
# Approximate length at which a text starts to repeat its language's common n-grams.
_SHORT_TEXT_LENGTH = 1000.0


@dataclass(frozen=True)
class NgramVectorSpace:
    """Vector space for text profiles, defined by `dimensions`, n-gram `order` and `seed`."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 1 or self.order < 1:
            raise ValueError("dimensions and order must be positive")

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return the pseudorandom +1/-1 vector for each code point."""
        keys = mix64(code_points.astype(np.uint64) + np.uint64(self.seed % 2**32 << 32))
        block_offsets = (
            np.arange(1, self.dimensions // 64 + 2, dtype=np.uint64) * GOLDEN_GAMMA
        )
        random_bytes = mix64(keys[:, None] + block_offsets).view(np.uint8)
        return (
            np.unpackbits(random_bytes, axis=1, count=self.dimensions).view(np.int8) * 2
            - 1
        )

    def profiles(
        self, texts: pa.Array, profile_ids: np.ndarray, count: int
    ) -> np.ndarray:
        """Build `count` profiles, summing the n-grams of `texts[i]` into profile `profile_ids[i]`.

        An n-gram that occurs k times has weight 1 + floor(log2 k), so that a frequently repeated
        line does not dominate the rest of its text.
        """
        profiles = np.zeros((count, self.dimensions))
        for row_indices, chunks in _iter_normalized_chunks(texts, self.order):
            alphabet, ngrams, sparse_counts = _count_ngrams(chunks, self.order)
            letter_vectors = self.letter_vectors(alphabet)
            rotated = [
                np.roll(letter_vectors, shift, axis=1)
                for shift in reversed(range(self.order))
            ]
            for batch_start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
                batch = ngrams[batch_start : batch_start + _NGRAM_BATCH_SIZE]
                ngram_vectors = rotated[0][batch[:, 0]]
                for offset in range(1, self.order):
                    ngram_vectors *= rotated[offset][batch[:, offset]]
                start, end = np.searchsorted(
                    sparse_counts[0], [batch_start, batch_start + len(batch)]
                )
                ngram_ids, chunk_ids, frequencies = sparse_counts[:, start:end]
                flat_indices = (
                    profile_ids[row_indices[chunk_ids]] * len(batch)
                    + ngram_ids
                    - batch_start
                )
                weights = np.bincount(
                    flat_indices, np.frexp(frequencies)[1], count * len(batch)
                )
                weights = weights.reshape(count, -1).astype(np.float32)
                nonzero_rows = np.flatnonzero(weights.any(axis=1))
                profiles[nonzero_rows] += weights[nonzero_rows] @ ngram_vectors.astype(
                    np.float32
                )
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype for each of the sorted `languages`."""

    space: NgramVectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest language and its cosine similarity for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.profiles(texts, np.arange(len(texts)), len(texts))
            similarities = np.einsum(
                "td,ld->tl", _l2_normalize(profiles), self.prototypes
            )
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            labels[has_letter] = np.array(self.languages, object)[
                similarities[has_letter].argmax(axis=1)
            ]
            scores[has_letter] = similarities[has_letter].max(axis=1).clip(0, 1)
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def train_language_model(
    examples: DataFrame,
    space: NgramVectorSpace = NgramVectorSpace(),
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model by aggregating the `text` of all examples into one prototype per `lang`.

    Rows with a null `lang` or no letters are ignored; duplicate rows are each counted. Tasks
    pre-aggregate their rows, so a dominant language shuffles no more data than a rare one. To
    bound the model's size, raises `ValueError` if there are more than `max_languages` languages.
    """

    def sum_profiles_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(_has_letter(batch["text"]))
        languages = batch["lang"].dictionary_encode()
        n_languages = len(languages.dictionary)
        partial_sums = space.profiles(
            batch["text"], languages.indices.to_numpy(), n_languages
        )
        profiles = to_list_array(
            partial_sums.astype(np.int64).ravel(),
            np.full(n_languages, space.dimensions),
        )
        return pa.record_batch({"lang": languages.dictionary, "profile": profiles})

    labelled_examples = examples.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    profile_totals = (
        map_slices(
            labelled_examples,
            sum_profiles_by_language,
            "lang string, profile array<long>",
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"])
    )
    profiles_by_language = dict(profile_totals.orderBy("lang").take(max_languages + 1))
    if len(profiles_by_language) > max_languages:
        raise ValueError(f"the examples hold more than {max_languages} languages")
    profile_matrix = np.array(list(profiles_by_language.values()), float).reshape(
        -1, space.dimensions
    )
    return LanguageModel(
        space, tuple(profiles_by_language), _l2_normalize(profile_matrix)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`) of each `text` and a cosine `score` in [0, 1].

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties go to the first language by name. Rows are scored independently, so
    duplicates are preserved, empty input produces empty output, and there is no shuffle. Long
    texts are processed in chunks without truncation. Existing columns with either output name
    are replaced.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the unmodified rows whose `text` matches one of the model's languages.

    Long texts must reach `min_score`. Short texts contain too few of their language's n-grams to
    do so, so the threshold scales down with the square root of the length, as cosine similarity
    does. Texts with no letters are always dropped. A model with no languages keeps all other texts.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    length = F.length("text")
    threshold = min_score * F.sqrt(length / (length + _SHORT_TEXT_LENGTH))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= threshold)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    predict_udf = make_arrow_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return predict_udf(F.make_valid_utf8("text"))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _iter_normalized_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Normalize texts to lowercase letters with a single space around each word.

    Yields row indices and one chunk for each of those rows. Very long texts are split into
    multiple chunks, which overlap so that each n-gram falls in exactly one.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_LETTER_PATTERN, " "
    )
    padded = [f" {text.strip()} ".ljust(order) for text in normalized.to_pylist()]
    ngram_counts = np.array([len(text) - order + 1 for text in padded], np.int64)
    for start in range(0, ngram_counts.max(initial=0), _PASSAGE_LETTERS):
        row_indices = np.flatnonzero(ngram_counts > start)
        yield row_indices, [
            padded[row][start : start + _PASSAGE_LETTERS + order - 1]
            for row in row_indices
        ]


def _count_ngrams(
    chunks: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams in each chunk.

    Returns the alphabet; the distinct n-grams, as rows of alphabet indices; and sparse counts in
    COO format, as three rows (n-gram index, chunk index, frequency) sorted by n-gram.
    """
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    is_present = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_present)
    letter_ids = (np.cumsum(is_present) - 1)[code_points]
    if len(alphabet) ** order * len(chunks) >= 2**63:
        raise ValueError(
            f"n-grams of {order} letters are too long for so large an alphabet"
        )

    lengths = np.array([len(chunk) for chunk in chunks])
    n_windows = len(code_points) - order + 1
    keys = letter_ids[:n_windows].copy()
    for offset in range(1, order):
        keys *= len(alphabet)
        keys += letter_ids[offset : offset + n_windows]
    keys *= len(chunks)
    keys += np.repeat(np.arange(len(chunks), dtype=np.int32), lengths)[:n_windows]
    cross_chunk_indices = (np.cumsum(lengths)[:-1, None] - np.arange(1, order)).ravel()
    keys[cross_chunk_indices] = -1
    keys, frequencies = np.unique(keys, return_counts=True)

    ngram_codes, chunk_ids = np.divmod(keys[keys >= 0], len(chunks))
    is_new = np.diff(ngram_codes, prepend=-1) > 0
    ngrams = np.column_stack(
        np.unravel_index(ngram_codes[is_new], (len(alphabet),) * order)
    )
    return (
        alphabet,
        ngrams,
        np.stack([np.cumsum(is_new) - 1, chunk_ids, frequencies[keys >= 0]]),
    )
