"""Leading eigenpairs of a symmetric matrix, computed by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, `A - shift * I = L D L'` has as many positive eigenvalues as `D`, so
one factorisation counts the eigenvalues of `A` above the shift. Bisection on these counts isolates
an eigenvalue, Rayleigh quotient iteration refines it with cubic convergence, and two final counts
verify that it has the requested rank.
"""

import math
from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# Pivot threshold that minimises element growth during elimination (Bunch and Kaufman, 1977).
_PIVOT_THRESHOLD = (1 + math.sqrt(17)) / 8

_MAX_ITERATIONS = 200


class Factorisation:
    """Factorisation `P M P' = L D L'` of a symmetric `M` of norm near 1; `D` has 1x1/2x2 blocks."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._factors = matrix.copy()
        self._order = np.arange(len(matrix))
        self._blocks: list[tuple[slice, np.ndarray]] = []
        self.n_positive = start = 0
        while start < len(matrix):
            end = start + self._bring_pivot_to(start)
            self._eliminate(slice(start, end))
            start = end

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve `M x = rhs`. If `M` is singular, the solution is very large but finite."""
        x = rhs[self._order]
        for block, inverse in self._blocks:
            x[block.stop :] -= self._factors[block.stop :, block] @ x[block]
            x[block] = inverse @ x[block]
        for block, _ in reversed(self._blocks):
            x[block] -= x[block.stop :] @ self._factors[block.stop :, block]
        return x[np.argsort(self._order)]

    def _bring_pivot_to(self, start: int) -> int:
        """Swap a numerically stable pivot into place and return its block size (1 or 2)."""
        submatrix = self._factors[start:, start:]
        column = np.abs(submatrix[:, 0])
        max_row = column.argmax()
        if column[0] >= _PIVOT_THRESHOLD * column[max_row]:
            return 1
        max_off_diagonal = np.delete(np.abs(submatrix[:, max_row]), max_row).max()
        if column[0] * max_off_diagonal >= _PIVOT_THRESHOLD * column[max_row] ** 2:
            return 1
        size = (
            1
            if abs(submatrix[max_row, max_row]) >= _PIVOT_THRESHOLD * max_off_diagonal
            else 2
        )
        swap_indices = [start + size - 1, start + max_row]
        for array in (self._factors, self._factors.T, self._order):
            array[swap_indices] = array[swap_indices[::-1]]
        return size

    def _eliminate(self, block: slice) -> None:
        pivot = self._factors[block, block]
        below_pivot = self._factors[block.stop :, block]
        # A 2x2 pivot is only chosen if it has one eigenvalue of each sign.
        self.n_positive += int(len(pivot) == 2 or pivot[0, 0] > 0)
        is_singular = np.abs(pivot).max() < _EPSILON**2
        inverse = (
            np.eye(len(pivot)) / _EPSILON**2 if is_singular else np.linalg.inv(pivot)
        )
        multipliers = below_pivot @ inverse
        self._factors[block.stop :, block.stop :] -= multipliers @ below_pivot.T
        below_pivot[:] = multipliers
        self._blocks.append((block, inverse))


@dataclass(frozen=True)
class Eigenpairs:
    """Descending eigenvalues and unit eigenvectors (rows, largest-magnitude entry positive)."""

    values: np.ndarray
    vectors: np.ndarray


def leading_eigenpairs(covariance: np.ndarray, n_pairs: int) -> Eigenpairs:
    """Return up to `n_pairs` leading eigenpairs, excluding numerically zero eigenvalues.

    Repeated eigenvalues cannot be isolated, so they get an arbitrary orthonormal basis of their
    eigenspace.
    """
    trace = np.trace(covariance)
    size = len(covariance)
    values, vectors = np.empty(0), np.empty((0, size))
    if not 0 < trace < math.inf:
        return Eigenpairs(values, vectors)

    slicer = _SpectrumSlicer(covariance / trace)
    for rank in range(1, min(n_pairs, slicer.count_above(slicer.resolution)) + 1):
        value, vector = slicer.refine(rank, slicer.isolate(rank), vectors)
        values = np.append(values, value * trace)
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return Eigenpairs(values, vectors)


class _SpectrumSlicer:
    """Eigensolver for a matrix with eigenvalues in [0, 1]; caches inertia counts across ranks."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._counts = {-1.0: len(matrix), 2.0: 0}
        self.resolution = (
            16 * math.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
        )

    def count_above(self, shift: float) -> int:
        return self._factorise(shift).n_positive

    def isolate(self, rank: int) -> float:
        """Return the midpoint of an interval holding only this rank's eigenvalue and any ties."""
        while True:
            low, high = self._slice(rank)
            if (
                self._counts[low] - self._counts[high] == 1
                or high - low <= self.resolution
            ):
                return (low + high) / 2
            self._factorise((low + high) / 2)

    def refine(
        self, rank: int, shift: float, prev_vectors: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run Rayleigh quotient iteration from `shift`, bisecting when it leaves the interval."""
        rng = np.random.default_rng(rank)
        vector = rng.standard_normal(len(self._matrix))
        was_converged = False
        # Orthogonalising against the previous vectors propagates their errors, so scale by rank.
        tolerance = 4 * rank * self.resolution
        for _ in range(_MAX_ITERATIONS):
            vector = _orthonormalize(self._factorise(shift).solve(vector), prev_vectors)
            product = self._matrix @ vector
            value = vector @ product
            is_converged = np.linalg.norm(product - value * vector) <= tolerance
            if is_converged and was_converged:
                if self._has_rank(value, rank, margin=2 * tolerance):
                    return value, vector
                vector = rng.standard_normal(len(vector))
                is_converged = False
            low, high = self._slice(rank)
            slack = 2 * tolerance if high - low <= self.resolution else self.resolution
            in_interval = low - slack <= value <= high + slack
            shift = value if in_interval else (low + high) / 2
            was_converged = is_converged
        raise ArithmeticError(f"Eigenvalue {rank} could not be certified.")

    def _has_rank(self, value: float, rank: int, margin: float) -> bool:
        return (
            self.count_above(value + margin) < rank <= self.count_above(value - margin)
        )

    def _slice(self, rank: int) -> tuple[float, float]:
        low = max(shift for shift, n_above in self._counts.items() if n_above >= rank)
        return low, min(shift for shift in self._counts if shift > low)

    def _factorise(self, shift: float) -> Factorisation:
        factors = Factorisation(self._matrix - shift * np.eye(len(self._matrix)))
        self._counts[shift] = factors.n_positive
        return factors


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise `vector` against the rows of `basis`; a second pass reduces rounding error."""
    for _ in range(2):
        vector = vector - basis @ vector @ basis
    return vector / np.linalg.norm(vector)
