"""Split text into words on ASCII whitespace, and count them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    For each token, `codes` holds its index in `vocabulary` and `rows` holds the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, treating nulls as empty.

    Words are dictionary-encoded so that downstream work runs once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )
