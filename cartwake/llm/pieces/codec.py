"""Encode a DataFrame's texts to token ids and decode them back."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.hashing import GOLDEN_GAMMA
from cartwake.llm.pieces.agenda import ABSORBED, apply_bpe_merges
from cartwake.llm.pieces.vocabulary import NO_PIECE, Vocabulary
from cartwake.llm.workers import to_list_array, make_arrow_udf

# The smallest code points that require two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and `lossless` (whether it round-trips).

    Each candidate merge is skipped with probability `dropout`, based on a hash of `seed`, `doc_id`,
    the merge and its position. A word can therefore be segmented in many ways, while reruns and
    task retries produce the same ids; use a new seed for each epoch. Without dropout the ids match
    SentencePiece's, except that a literal U+2581 is encoded as bytes, because it would otherwise
    decode to a space.

    A null text gets null ids and an empty text gets an empty array. A null `doc_id` is a valid key,
    and duplicate rows get identical ids. There is no length limit, empty input produces empty
    output, and existing columns with the three output names are replaced. There is no shuffle.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_check(batch: pa.StructArray) -> pa.StructArray:
        texts = batch.field("text")
        keys = batch.field("key").to_numpy().view(np.uint64)
        ids = encode(broadcast_vocab.value, texts, keys, dropout)
        round_trips = pc.equal(
            decode(broadcast_vocab.value, ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trips], ["token_ids", "same"])

    encode_udf = make_arrow_udf(
        docs.sparkSession, encode_and_check, "token_ids array<int>, same boolean"
    )
    dropout_key = F.xxhash64(F.lit(seed), "doc_id")
    encoded = encode_udf(
        F.struct(F.make_valid_utf8("text").alias("text"), dropout_key.alias("key"))
    )
    lossless = encoded["same"] & F.coalesce(F.is_valid_utf8("text"), F.lit(True))
    ids = encoded["token_ids"]
    return docs.withColumns(
        {"token_ids": ids, "n_tokens": F.array_size(ids), "lossless": lossless}
    )


def decode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    Control pieces decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. The text
    is null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: decode(broadcast_vocab.value, ids), "binary"
    )
    return df.withColumn(
        "text", F.make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


def encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    """Encode each text to token ids, seeding its dropout with the matching entry in `keys`."""
    prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in prefixed_texts], np.int64)
    text_starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    position_keys = np.repeat(
        keys - text_starts.astype(np.uint64) * GOLDEN_GAMMA, lengths
    )
    position_keys += np.arange(len(code_points), dtype=np.uint64) * GOLDEN_GAMMA
    pieces = apply_bpe_merges(
        vocabulary, code_points, text_starts, position_keys, dropout
    )

    positions = np.flatnonzero(pieces != ABSORBED)
    ids = pieces[positions]
    oov_code_points = code_points[positions[ids == NO_PIECE]]
    tokens_per_piece = np.ones(len(ids), np.int64)
    tokens_per_piece[ids == NO_PIECE] += np.searchsorted(
        _UTF8_LENGTH_BOUNDARIES, oov_code_points, side="right"
    )
    positions = np.repeat(positions, tokens_per_piece)
    ids = np.repeat(ids, tokens_per_piece)
    oov_bytes = np.frombuffer(
        oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == NO_PIECE] = vocabulary.byte_pieces[oov_bytes]
    token_counts = np.diff(np.searchsorted(positions, text_starts), append=len(ids))
    return to_list_array(ids, token_counts, texts.is_null())


def decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, stripping the leading space added by `encode`."""
    flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    piece_bytes = to_list_array(
        vocabulary.spellings.take(masked_ids), lengths, ids.is_null()
    )
    joined = pc.binary_join(piece_bytes, b"")
    trimmed = pc.binary_replace_slice(joined, 0, 1, "")
    return pc.if_else(pc.starts_with(joined, " "), trimmed, joined)
