"""Byte-pair encoding merge queue with seeded dropout (Provilkov, Emelianenko and Voita, 2020).

The priority queue holds every mergeable pair of adjacent pieces. The best-ranked pair is popped
first, with ties going to the leftmost. A hash of its position key and its two pieces determines
whether it is permanently dropped; otherwise it is merged, and the resulting pairs are enqueued.

Text is split into runs that no merge can cross, usually words. Short runs are processed together,
one vectorized queue step at a time. That is quadratic in the run length, so long runs use a heap
instead. Both paths produce the same pieces.
"""

import heapq
from itertools import pairwise

import numpy as np

from cartwake.llm.hashing import mix64
from cartwake.llm.pieces.vocabulary import Vocabulary, pair_keys

ABSORBED = -2

_LONG_RUN_LENGTH = 96
_SECTION_SIZE = 1 << 17
_NO_MERGE = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1


def apply_bpe_merges(
    vocabulary: Vocabulary,
    code_points: np.ndarray,
    text_starts: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Apply BPE merges to concatenated texts, given one random value per position in `keys`.

    Returns the piece id starting at each position, or `ABSORBED` where an earlier piece covers it.
    """
    size = len(code_points)
    adjacent_pairs = pair_keys(code_points[:-1], code_points[1:])
    is_run_start = np.ones(size + 1, bool)
    is_run_start[1:size] = vocabulary.neighbours.get_indexer(adjacent_pairs) < 0
    is_run_start[text_starts] = True
    run_bounds = np.flatnonzero(is_run_start)
    section_bounds = sorted(
        {*run_bounds[np.searchsorted(run_bounds, range(0, size, _SECTION_SIZE))], size}
    )

    pieces = vocabulary.characters[code_points]
    for start, end in pairwise(section_bounds):
        section = pieces[start:end], is_run_start[start : end + 1], keys[start:end]
        _MergeQueue(vocabulary, *section, dropout).work_off()
    return pieces


class _MergeQueue:
    """Priority queue that merges `pieces` in place. The input must consist of complete runs."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        pieces: np.ndarray,
        is_run_start: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._pieces = pieces
        self._starts_run = is_run_start
        self._keys = keys
        self._skip_below = int(dropout * 2**53)
        self._next = np.arange(1, len(pieces) + 1)
        self._previous = np.arange(-1, len(pieces))
        # Per position: the id of its pair with the next piece, and a packed (rank, position) entry.
        self._pairs = np.zeros(len(pieces), np.int32)
        self._entries = np.full(len(pieces) + 1, _NO_MERGE)

    def work_off(self) -> None:
        run_bounds = np.flatnonzero(self._starts_run)
        runs = np.column_stack([run_bounds[:-1], run_bounds[1:]])
        is_long = np.diff(run_bounds) > _LONG_RUN_LENGTH
        self._offer(np.flatnonzero(~self._starts_run[1:]))
        for start, end in runs[is_long].tolist():
            self._pieces[start:end] = self._merge_long(start, end)
        runs = runs[~is_long]
        while len(runs):
            best_entries = np.minimum.reduceat(self._entries, runs.ravel())[::2]
            active_indices = np.flatnonzero(best_entries != _NO_MERGE)
            runs = runs.take(active_indices, axis=0)
            self._take(best_entries[active_indices] & _POSITION_MASK)

    def _survives(
        self, keys: np.ndarray | int, pair_ids: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(keys ^ pair_ids) >> 11 >= self._skip_below

    def _take(self, positions: np.ndarray) -> None:
        """Pop one entry per run and apply its merge unless dropout skips it."""
        self._entries[positions] = _NO_MERGE
        positions = positions[
            self._survives(
                self._keys[positions], self._pairs[positions].astype(np.uint64)
            )
        ]
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._pieces[positions] = self._vocabulary.results[self._pairs[positions]]
        self._pieces[right_positions], self._entries[right_positions] = (
            ABSORBED,
            _NO_MERGE,
        )
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions[~self._starts_run[positions]]]
        self._offer(
            np.concatenate([predecessors, positions[~self._starts_run[successors]]])
        )

    def _offer(self, positions: np.ndarray) -> None:
        keys = pair_keys(self._pieces[positions], self._pieces[self._next[positions]])
        self._pairs[positions] = pair_ids = self._vocabulary.pairs.get_indexer(keys)
        entries = self._vocabulary.ranks[pair_ids] << 32 | positions
        self._entries[positions] = np.where(pair_ids >= 0, entries, _NO_MERGE)

    def _merge_long(self, start: int, end: int) -> list[int]:
        # Append a sentinel that never merges and acts as the neighbour of both ends.
        pieces = [*self._pieces[start:end].tolist(), ABSORBED]
        keys = self._keys[start:end]
        successors = list(range(1, len(pieces)))
        predecessors = list(range(-1, len(pieces)))
        merges, heap = self._vocabulary.merges, []

        def enqueue_pair(left: int, right: int) -> None:
            if merge := merges.get((pieces[left], pieces[right])):
                heapq.heappush(heap, (merge.rank, left, merge))

        for position in range(end - start):
            enqueue_pair(position, position + 1)
        while heap:
            _, left, merge = heapq.heappop(heap)
            right = successors[left]
            is_current = merges.get((pieces[left], pieces[right])) is merge
            if is_current and self._survives(int(keys[left]), merge.pair):
                successor = successors[right]
                pieces[left], pieces[right] = merge.result, ABSORBED
                successors[left], predecessors[successor] = successor, left
                enqueue_pair(predecessors[left], left)
                enqueue_pair(left, successor)
        return pieces[:-1]
