"""Logistic regression with counterfactual logit pairing (Garg et al., 2019)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ITERATIONS = 300
_FIRST_STEP, _LARGEST_STEP = 0.05, 0.5
_SPEED_UP, _SLOW_DOWN = 1.2, 0.5


class SparseCountMatrix:
    """A sparse count matrix built from per-row lists of column indices, one per occurrence."""

    def __init__(self, index_lists: pa.ChunkedArray, width: int) -> None:
        index_lists = index_lists.combine_chunks()
        self._rows = pc.list_parent_indices(index_lists).to_numpy()
        self._columns = index_lists.flatten().to_numpy()
        self._height = len(index_lists)
        self._width = width

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self._rows, column_values[self._columns], self._height)

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self._columns, row_values[self._rows], self._width)


@dataclass(frozen=True)
class Objective:
    """The training loss, as a function of a bias and one weight per term.

    The loss is the sum of:

    - the log loss on `examples`;
    - a logit pairing penalty for each identity term swap: `swap_costs` times half the squared
      change in log odds caused by its `lost` and `gained` terms;
    - an elastic net penalty with per-weight coefficients `linear_costs` (L1) and
      `square_costs` (L2).
    """

    examples: SparseCountMatrix
    labels: np.ndarray
    lost: SparseCountMatrix
    gained: SparseCountMatrix
    swap_costs: np.ndarray
    linear_costs: np.ndarray
    square_costs: np.ndarray

    def gradient(self, bias: float, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to the bias, followed by the weights."""
        errors = sigmoid(bias + self.examples.row_sums(weights)) - self.labels
        deltas = self.swap_costs * (
            self.lost.row_sums(weights) - self.gained.row_sums(weights)
        )
        pairing_grad = self.lost.column_sums(deltas) - self.gained.column_sums(deltas)
        reg_grad = self.linear_costs + self.square_costs * weights
        return np.append(
            errors.sum(), self.examples.column_sums(errors) + pairing_grad + reg_grad
        )

    def minimise(self) -> tuple[float, np.ndarray]:
        """Fit the bias and non-negative weights with Rprop (sign-based adaptive step sizes)."""
        params = np.zeros(1 + len(self.linear_costs))
        step_sizes = np.full_like(params, _FIRST_STEP)
        prev_signs = np.zeros_like(params)
        for _ in range(_ITERATIONS):
            signs = np.sign(self.gradient(params[0], params[1:]))
            signs[1:][(params[1:] == 0) & (signs[1:] > 0)] = 0
            agreement = signs * prev_signs
            step_sizes *= np.select(
                [agreement > 0, agreement < 0], [_SPEED_UP, _SLOW_DOWN], 1.0
            )
            step_sizes = np.minimum(step_sizes, _LARGEST_STEP)
            prev_signs = np.where(agreement < 0, 0, signs)
            params -= prev_signs * step_sizes
            params[1:] = np.maximum(params[1:], 0)
        return float(params[0]), params[1:]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
