"""Non-negative least squares for a wide, sparse matrix with few non-zero entries per column."""

import numpy as np

_TOLERANCE = 1e-7
_LINEAR_DEPENDENCE_TOLERANCE = 1e-9
_SHORTLIST, _STEPS_PER_SHORTLIST = 4096, 32
_UPDATES_PER_FLUSH = 64


def solve_nnls(rows: np.ndarray, weights: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes the L2 norm of ``weights * (A @ x - target)``.

    Column ``j`` of ``A`` counts how often each row index occurs in ``rows[:, j]``. This uses the
    active-set method of Lawson and Hanson (1974), with entering columns chosen from a shortlist
    that is refreshed until no column reduces the error. The solution has no more non-zero entries
    than ``A`` has rows, so rounding it introduces little error.
    """
    basis = _Basis(rows, weights**2, target)
    min_gain = _TOLERANCE * max(basis.pull().max(), 1)
    error = np.inf
    while (new_error := basis.error()) < error:
        error = new_error
        gains = basis.pull()[rows].sum(axis=0)
        shortlist = np.argpartition(-gains, min(_SHORTLIST, len(gains) - 1))[
            :_SHORTLIST
        ]
        entries = rows.take(shortlist, axis=1)
        for _ in range(_STEPS_PER_SHORTLIST):
            gains = basis.pull()[entries].sum(axis=0)
            if gains.max() <= min_gain:
                break
            basis.admit(shortlist[gains.argmax()], gains.max())
    return np.bincount(basis.columns, basis.values, rows.shape[1])


class _Basis:
    """The passive set: columns allowed a non-zero coefficient, one per slot, and their values."""

    def __init__(
        self, rows: np.ndarray, squared_weights: np.ndarray, target: np.ndarray
    ) -> None:
        self._rows = rows
        self._squares = squared_weights
        self._target = target
        num_slots = len(target) + 1
        self.columns = np.zeros(num_slots, int)
        self.values = np.zeros(num_slots)
        self._entries = np.zeros((len(rows), num_slots), int)
        self._used = np.zeros(num_slots, bool)
        self._inverse = _InverseGram(num_slots)

    def _residual(self) -> np.ndarray:
        coeffs = np.tile(self.values, len(self._entries))
        return self._target - np.bincount(
            self._entries.ravel(), coeffs, len(self._target)
        )

    def error(self) -> float:
        """Return the weighted sum of squared residuals."""
        return self._squares @ self._residual() ** 2

    def pull(self) -> np.ndarray:
        """Return each row's per-entry contribution to a column's gain (its negative gradient)."""
        return self._squares * self._residual()

    def admit(self, column: int, gain: float) -> None:
        """Add a column and refit the coefficients, unless it is linearly dependent on the basis."""
        counts = np.bincount(self._rows[:, column], minlength=len(self._target))
        gram_col = (self._squares * counts)[self._entries].sum(axis=0) * self._used
        coeffs = self._inverse.times(gram_col) * self._used
        sq_norm = self._squares @ counts**2
        if (
            schur_complement := sq_norm - gram_col @ coeffs
        ) > _LINEAR_DEPENDENCE_TOLERANCE * sq_norm:
            slot = self._used.argmin()
            self.columns[slot], self._entries[:, slot] = column, self._rows[:, column]
            self._used[slot], coeffs[slot] = True, -1
            self._inverse.add(coeffs, 1 / schur_complement)
            self._move_to(self.values - coeffs * gain / schur_complement)

    def _move_to(self, optimum: np.ndarray) -> None:
        """Step toward the unconstrained optimum, dropping columns whose coefficients reach zero."""
        while len(blocking := np.flatnonzero(optimum < 0)):
            step_sizes = self.values[blocking] / (
                self.values[blocking] - optimum[blocking]
            )
            self.values += step_sizes.min() * (optimum - self.values)
            slot = blocking[step_sizes.argmin()]
            row = self._inverse.times(np.arange(len(optimum)) == slot) * self._used
            self._inverse.add(row, -1 / row[slot])
            self._used[slot] = False
            optimum = (optimum - row * optimum[slot] / row[slot]) * self._used
        self.values = optimum


class _InverseGram:
    """The inverse Gram matrix of a basis. Rank-one updates are buffered and applied in batches."""

    def __init__(self, size: int) -> None:
        self._folded = np.zeros((size, size))
        self._count = 0
        self._vectors, self._scaled = np.zeros((2, _UPDATES_PER_FLUSH, size))

    def add(self, vector: np.ndarray, factor: float) -> None:
        """Add ``factor`` times the vector's outer product with itself."""
        if self._count == _UPDATES_PER_FLUSH:
            self._folded += self._vectors.T @ self._scaled
            self._count = 0
        self._vectors[self._count], self._scaled[self._count] = vector, factor * vector
        self._count += 1

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with few non-zero entries."""
        nonzero = np.flatnonzero(vector)
        pending = slice(self._count)
        coeffs = np.append(
            vector[nonzero], self._vectors[pending, nonzero] @ vector[nonzero]
        )
        return np.einsum(
            "i,ij", coeffs, np.vstack([self._folded[nonzero], self._scaled[pending]])
        )
