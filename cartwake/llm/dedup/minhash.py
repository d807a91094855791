"""Circulant MinHash (Li and Li, 2022), which derives a full signature from two permutations.

The first permutation maps a set's shingles to positions in a circular hash space. Signature value
k is the minimum, over those positions, of the second permutation shifted by k. All shifts of a
position are adjacent in memory, so a shingle costs one contiguous read, not hundreds of hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cartwake.llm.hashing import mix64
from cartwake.llm.words import split_words
from cartwake.llm.workers import to_list_array

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. Each band has `band_rows` signature values, and there are
    enough bands that a pair exactly at the threshold has a false negative probability of at most
    `miss_chance`. `places` is the size of the circular hash space.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss_chance: float = 1e-5
    places: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles and bands cannot be empty")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(math.log(self.miss_chance, 1 - self.threshold**self.band_rows))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of hashed shingles."""
        length = self.bands * self.band_rows
        permutation, shifts = _generate_permutations(self.places, length, self.seed)
        positions = permutation[shingles % self.places]
        min_hashes = np.full(length, self.places, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch_hashes = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, batch_hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit shingle set fingerprint and band keys."""
        shingle_sets = list(self._sets(texts))
        banded_signatures = np.stack(list(map(self.signature, shingle_sets))).reshape(
            len(shingle_sets), self.bands, -1
        )
        band_keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            band_keys = mix64(band_keys + banded_signatures[:, :, row])
        fields = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "bands": to_list_array(
                band_keys.view(np.int64).ravel(), np.full(len(shingle_sets), self.bands)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as 64-bit hashes."""
        shingle_sets = list(self._sets(texts))
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array(list(map(len, shingle_sets))),
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[words.codes]
        for word_hashes in np.split(
            hashes, np.searchsorted(words.rows, range(1, len(texts)))
        ):
            shingle_length = min(self.shingle_words, len(word_hashes))
            shingles = word_hashes[: len(word_hashes) - shingle_length + 1]
            for offset in range(1, shingle_length):
                shingles = (
                    mix64(shingles) + word_hashes[offset : offset + len(shingles)]
                )
            sorted_shingles = np.sort(shingles)
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )


@lru_cache(maxsize=1)
def _generate_permutations(
    places: int, length: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and, per position, `length` circular shifts of the second."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(places, dtype=np.uint32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.pad(second, (0, length - 1), mode="wrap"), length
    )
