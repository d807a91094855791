"""Load a SentencePiece BPE model into lookup tables for encoding and decoding."""

import os
import sys
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Sentinel for an out-of-vocabulary character, which is encoded using byte fallback.
NO_PIECE = -1

# Detects normalization: every rule that SentencePiece supports would change this text.
_NORMALIZATION_PROBE = " ﬁ  A\t"


class Merge(NamedTuple):
    """A BPE merge rule: its index in `Vocabulary.pairs`, its rank and the resulting piece id."""

    pair: int
    rank: int
    result: int


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE vocabulary, with pieces represented by id.

    `characters` maps code points to pieces, `byte_pieces` bytes to pieces, and `spellings` pieces
    to bytes. `neighbours` holds the adjacent character pairs that occur within a piece; no merge
    can cross any other pair. `pairs` holds the mergeable piece pairs, `results` their merged
    pieces, and `ranks` their merge order, lowest first; pairs with equal scores share a rank.
    """

    characters: np.ndarray
    byte_pieces: np.ndarray
    spellings: pa.Array
    neighbours: pd.Index
    pairs: pd.Index
    results: np.ndarray
    ranks: np.ndarray

    @cached_property
    def merges(self) -> dict[tuple[int, int], Merge]:
        """Merge rules keyed by (left, right) piece ids, for scalar lookups."""
        rules = enumerate(
            zip(self.pairs, self.ranks.tolist(), self.results.tolist(), strict=True)
        )
        return {
            divmod(key, 1 << 32): Merge(pair_id, *rest)
            for pair_id, (key, *rest) in rules
        }


def pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
    """Pack each pair of piece ids or code points into a single 64-bit key."""
    return np.int64(left) << 32 | right


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `$TOKENIZER_DIR` directory.

    Only the driver needs the file. For lossless decoding, the model must use byte fallback and
    must not normalize text, apart from adding a leading space.
    """
    path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = SentencePieceProcessor(model_file=path)
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{path} does not fall back on bytes")
    if model.normalize(_NORMALIZATION_PROBE) != f" {_NORMALIZATION_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(f"{path} alters text before encoding it")

    special_piece_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_piece_checks)
    }
    characters = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
    id_to_bytes = [b""] * len(model)
    for byte, piece_id in enumerate(byte_pieces):
        id_to_bytes[piece_id] = bytes([byte])
    adjacent_pairs, merge_results = set(), {}
    for text, piece_id in piece_to_id.items():
        id_to_bytes[piece_id] = text.encode()
        if len(text) == 1:
            characters[ord(text)] = piece_id
        for split in range(1, len(text)):
            adjacent_pairs.add(pair_keys(ord(text[split - 1]), ord(text[split])))
            if text[:split] in piece_to_id and text[split:] in piece_to_id:
                merge_results[
                    pair_keys(piece_to_id[text[:split]], piece_to_id[text[split:]])
                ] = piece_id

    scores = np.array(
        [model.get_score(piece_id) for piece_id in merge_results.values()]
    )
    return Vocabulary(
        characters=characters,
        byte_pieces=np.array(byte_pieces, np.int32),
        spellings=pa.array(id_to_bytes, pa.binary()),
        neighbours=pd.Index(sorted(adjacent_pairs), np.int64),
        pairs=pd.Index(list(merge_results), np.int64),
        results=np.array(list(merge_results.values()), np.int32),
        ranks=np.unique(-scores, return_inverse=True)[1],
    )
