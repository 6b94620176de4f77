"""Sparse feature vectors and probability calibration for model scores."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm import arrays


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        keys, counts = arrays.count_values(rows << 32 | columns)
        return cls(
            np.searchsorted(keys, np.arange(n_rows + 1) << 32),
            keys & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def stacked(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        sizes, columns, values = zip(
            *((np.diff(m.offsets), m.columns, m.values) for m in matrices)
        )
        return cls(
            arrays.lengths_to_offsets(np.hstack(sizes)),
            np.hstack(columns),
            np.hstack(values),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            yield self.columns[start:end], self.values[start:end]

    def rows(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return arrays.lengths_to_run_ids(np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            arrays.lengths_to_offsets(sizes),
            self.columns[indices],
            self.values[indices],
        )

    def slice(self, start_row: int, n_rows: int) -> "SparseRows":
        offsets = self.offsets[start_row : start_row + n_rows + 1]
        start, end = offsets[0], offsets[-1]
        return SparseRows(
            offsets - start, self.columns[start:end], self.values[start:end]
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter the stored values by a boolean mask, preserving the number of rows."""
        offsets = arrays.lengths_to_offsets(self.sums(mask).astype(np.int64))
        return SparseRows(offsets, self.columns[mask], self.values[mask])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `values`, which has one element per stored value."""
        sums = np.zeros(len(self))
        for start_row, batch in self.portions():
            batch_values = values[self.offsets[start_row] :][: len(batch.values)]
            sums[start_row : start_row + len(batch)] = np.bincount(
                batch.rows(), batch_values, len(batch)
            )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """For each column, sum the weights of the rows that have a stored value in it."""
        sums = np.zeros(n_columns)
        for start_row, batch in self.portions():
            sums += np.bincount(
                batch.columns, row_weights[start_row + batch.rows()], n_columns
            )
        return sums

    def dot(self, row_a: int, row_b: int) -> float:
        """Return the dot product of two rows."""
        a, b = self.slice(row_a, 1), self.slice(row_b, 1)
        _, a_indices, b_indices = np.intersect1d(
            a.columns, b.columns, True, return_indices=True
        )
        return a.values[a_indices] @ b.values[b_indices]

    def portions(self) -> Iterator[tuple[int, "SparseRows"]]:
        """Iterate over `(start_row, batch)` pairs. Batching keeps temporary arrays small."""
        return (
            (start_row, self.slice(start_row, 1024))
            for start_row in range(0, max(len(self), 1), 1024)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the slope and intercept. The scores must come from held-out rows.

        Targets are smoothed away from 0 and 1, so the coefficients stay finite on separable scores.
        """
        n_positive = np.count_nonzero(labels)
        targets = np.where(
            labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(50):
            fitted = sigmoid(inputs @ weights)
            hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
