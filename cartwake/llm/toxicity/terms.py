"""Extract the classifier's features: the words and word prefixes that occur in a text.

Whole words have a trailing space to distinguish them from prefixes. Prefixes let the model
generalise to word forms that it did not see in training.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.words import split_words

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Cap on term frequency per text, so an incidental word cannot dominate the score of a long text.
REPEATS = 3

_PUNCTUATION_PATTERN = r"[^\pL\pM\pN ]+"


class Terms:
    """The words and prefixes in a batch of texts, ignoring case and punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " "
        )
        self._words = split_words(normalised)
        words = self._words.vocabulary
        lengths = pc.utf8_length(words)
        prefixes = (
            pc.if_else(
                pc.less(lengths, length),
                None,
                pc.utf8_slice_codeunits(words, 0, length),
            )
            for length in STEM_LENGTHS
        )
        self._forms = pa.concat_arrays(
            [pc.binary_join_element_wise(words, " ", ""), *prefixes]
        )

    def distinct(self) -> pa.Array:
        """Return the distinct terms across all texts."""
        return self._forms.drop_null().unique()

    def find(
        self, vocabulary: pa.Array, repeats: int = REPEATS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and `vocabulary` indices of matches, at most `repeats` of each pair."""
        form_term_ids = pc.index_in(self._forms, vocabulary).fill_null(-1).to_numpy()
        packed_pairs = []
        for word_to_term in form_term_ids.reshape(1 + len(STEM_LENGTHS), -1):
            term_ids = word_to_term[self._words.codes]
            matches = np.flatnonzero(term_ids >= 0)
            packed_pairs.append(self._words.rows[matches] << 32 | term_ids[matches])
        sorted_pairs = np.sort(np.concatenate(packed_pairs))
        lagged_pairs = np.append(np.full(repeats, -1), sorted_pairs)[
            : len(sorted_pairs)
        ]
        return np.divmod(sorted_pairs[sorted_pairs != lagged_pairs], 1 << 32)
