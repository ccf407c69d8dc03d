"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The LDL' factors of a shifted matrix have as many positive pivots as the matrix has
eigenvalues above the shift. Such counts halve intervals until each wanted eigenvalue
has one of its own; Rayleigh quotient iteration then finds it and its vector, and is
accepted only if it ends inside that interval, which certifies the eigenvalue's number.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for i in range(len(a) - 2):
        below = a[i + 1 :, i].copy()
        below[0] += np.copysign(np.linalg.norm(below), below[0])
        size = np.linalg.norm(below)
        if size == 0:
            continue
        mirror = below / size
        a[i + 1 :] -= 2 * np.outer(mirror, mirror @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix's LDL' factors.

    Entries are expected to be around 1; a pivot nearer to zero than their rounding counts as negative.
    """
    least = EPSILON**2
    count = np.zeros(len(shifts), int)
    pivot = np.ones(len(shifts))
    for i, value in enumerate(diagonal):
        coupling = beside[i - 1] ** 2 if i else 0.0
        pivot = value - shifts - coupling / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def isolate(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Intervals (low, high], the k-th holding the k-th largest eigenvalue.

    They are halved until each holds one eigenvalue and is narrow against its distance
    from its neighbours, or is as narrow as rounding allows, where eigenvalues coincide.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    bottom, top = (diagonal - reach).min(), (diagonal + reach).max()
    margin = 4 * EPSILON * max(abs(bottom), abs(top))
    number = np.arange(1, wanted + 1)
    low, high = np.full(wanted, bottom - margin), np.full(wanted, top + margin)
    while True:
        alone = (eigenvalues_above(diagonal, beside, low) == number) & (eigenvalues_above(diagonal, beside, high) == number - 1)
        gap = np.minimum(np.append(np.inf, low[:-1] - high[1:]), np.append(low[:-1] - high[1:], np.inf))
        wide = (high - low > 2 * margin) & ~(alone & (high - low < gap))
        if not wide.any():
            return low, high
        middle = (low + high) / 2
        beyond = eigenvalues_above(diagonal, beside, middle) >= number
        low, high = np.where(wide & beyond, middle, low), np.where(wide & ~beyond, middle, high)


def _orthogonal(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
    return vector / np.linalg.norm(vector)


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, nudge: float) -> np.ndarray:
    """(matrix - shift) ** -1 times vector; a shift that is an eigenvalue to the last bit is moved a little."""
    while True:
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift, nudge = shift + nudge, 2 * nudge


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors as rows."""
    size = len(matrix)
    wanted = min(wanted, size)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(wanted), np.eye(wanted, size)
    matrix = matrix / scale
    low, high = isolate(*tridiagonal(matrix), min(wanted + 1, size))  # one more, to keep off the last one's neighbour
    close = 16 * EPSILON * size
    values, vectors = np.zeros(wanted), np.zeros((wanted, size))
    start = np.random.default_rng(1).standard_normal((wanted, size))
    for k in range(wanted):
        vector = _orthogonal(start[k], vectors[:k])
        for steps in (1, 2, 4, 8, 16, 32, 64):
            for _ in range(steps):  # with a fixed shift, to settle on this interval's eigenvalue
                vector = _orthogonal(_solve(matrix, (low[k] + high[k]) / 2, vector, close), vectors[:k])
            value = vector @ matrix @ vector
            for _ in range(6):
                if np.linalg.norm(matrix @ vector - value * vector) <= close / 4:
                    break
                vector = _orthogonal(_solve(matrix, value, vector, close), vectors[:k])
                value = vector @ matrix @ vector
            exact = np.linalg.norm(matrix @ vector - value * vector) <= close
            if exact and low[k] - close <= value <= high[k] + close:
                break
        else:
            raise ArithmeticError(f"eigenvalue {k + 1} lies in ({low[k] * scale}, {high[k] * scale}] but was not found there")
        values[k], vectors[k] = value * scale, vector
    return values, vectors
