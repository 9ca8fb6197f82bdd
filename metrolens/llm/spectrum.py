"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

An LDLᵀ factorisation of the matrix minus a shift has as many positive pivots as there
are eigenvalues above the shift. Such counts close in on each leading eigenvalue until no
other is near it, Rayleigh quotient iteration then finds it to full precision, and two
more counts prove which number it has.
"""

from __future__ import annotations

import numpy as np

#: Largest growth of the factors is least for this ratio of a pivot to the entries beside it.
_PIVOT_RATIO = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift: the positive pivots of LDLᵀ of the shifted matrix.

    Pivots are single entries or blocks of two, whichever keeps the factors small. A block
    of two always has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = len(rest)
        diagonal = int(np.argmax(np.abs(np.diagonal(rest))))
        pivot = rest[diagonal, diagonal]
        beside = np.abs(np.tril(rest, -1))
        row, column = np.unravel_index(np.argmax(beside), beside.shape)
        largest = beside[row, column]
        if pivot == 0 and largest == 0:
            break
        if abs(pivot) >= _PIVOT_RATIO * largest:
            above += int(pivot > 0)
            kept = np.delete(np.arange(size), diagonal)
            line = rest[kept, diagonal]
            rest = rest[np.ix_(kept, kept)] - np.outer(line, line / pivot)
        else:
            above += 1
            pair = [row, column]
            kept = np.delete(np.arange(size), pair)
            lines = rest[np.ix_(kept, pair)]
            rest = rest[np.ix_(kept, kept)] - lines @ np.linalg.solve(rest[np.ix_(pair, pair)], lines.T)
        rest = (rest + rest.T) / 2
    return above


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, tiny: float) -> np.ndarray:
    """One step of inverse iteration; a shift that is an eigenvalue to the last bit is moved by a hair."""
    unit = np.eye(len(matrix))
    for nudge in (0.0, tiny, 4 * tiny, 16 * tiny):
        try:
            found = np.linalg.solve(matrix - (shift + nudge) * unit, vector)
        except np.linalg.LinAlgError:
            continue
        length = np.linalg.norm(found)
        if np.isfinite(length) and length > 0:
            return found / length
    return vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues above zero, falling, and their unit eigenvectors as rows.

    Fewer are returned if the matrix has fewer that rounding can tell from zero. Each vector's
    largest entry is positive. Vectors of equal eigenvalues are any orthogonal ones of their space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    tiny = scale * np.finfo(float).eps * max(size, 1)
    if scale == 0:
        return np.empty(0), np.empty((0, size))
    count = min(count, size, eigenvalues_above(matrix, tiny))
    values, vectors = np.empty(0), np.empty((0, size))
    random = np.random.default_rng(11)
    for number in range(1, count + 1):
        # Between `low` and `high` lies the eigenvalue of this number: at least so many are above `low`, fewer above `high`.
        low, high = 0.0, scale + tiny
        above_low, above_high = size, 0
        start = random.standard_normal(size)
        while True:
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= 8 * tiny:
                found = _refined(matrix, low, high, start, vectors, tiny)
                if found is not None:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        value, vector = found
        margin = 8 * tiny
        if not eigenvalues_above(matrix, value - margin) >= number > eigenvalues_above(matrix, value + margin):
            raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _refined(matrix: np.ndarray, low: float, high: float, vector: np.ndarray, others: np.ndarray, tiny: float) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval, or None if it leaves the interval."""

    def beside_others(x: np.ndarray) -> np.ndarray:
        x = x - others.T @ (others @ x)
        return x / np.linalg.norm(x)

    vector, shift = beside_others(vector), (low + high) / 2
    narrow = high - low <= 8 * tiny
    for step in range(40):
        vector = beside_others(_solve(matrix, shift, vector, tiny))
        value = float(vector @ matrix @ vector)
        inside = low - tiny <= value <= high + tiny
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * tiny:
            if not inside and not narrow:
                return None
            return value, vector * np.sign(vector[np.argmax(np.abs(vector))])
        # The first steps keep the middle as their shift, so that the quotient starts near the right eigenvalue.
        if step >= 2 and not narrow:
            if not inside:
                return None
            shift = value
    return (value, vector * np.sign(vector[np.argmax(np.abs(vector))])) if narrow else None
