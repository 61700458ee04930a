"""Leading eigenpairs of a small symmetric matrix by slicing its spectrum.

How many eigenvalues lie below a shift is the number of negative pivots of the
shifted matrix's LDL' factorisation (Sylvester's law of inertia).  Bisecting on
that count isolates one eigenvalue after another; Rayleigh quotient iteration
then finds it, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

#: Pivots of one row are used while they are at least so large against the largest entry (Bunch and Parlett).
_PIVOT = (1 + 17 ** 0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of the symmetric ``matrix`` below ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p, q = np.unravel_index(np.argmax(np.abs(a)), a.shape)
        r = int(np.argmax(diagonal))
        if diagonal[r] >= _PIVOT * abs(a[p, q]):
            if a[r, r] == 0:  # only zeros are left
                break
            below += int(a[r, r] < 0)
            rest = np.delete(np.arange(len(a)), r)
            a = a[np.ix_(rest, rest)] - np.outer(a[rest, r], a[r, rest] / a[r, r])
        else:  # a block of two rows, which has one negative eigenvalue
            below += 1
            rest = np.delete(np.arange(len(a)), [p, q])
            block = a[np.ix_([p, q], [p, q])]
            a = a[np.ix_(rest, rest)] - a[np.ix_(rest, [p, q])] @ np.linalg.solve(block, a[np.ix_([p, q], rest)])
        a = (a + a.T) / 2
    return below


def leading_eigenpairs(matrix: np.ndarray, most: int, least: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues below ``least`` times the largest possible one count as zero and
    are left out.  Equal eigenvalues get orthogonal vectors.
    """
    d = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if d else 0.0
    values, vectors = [], np.zeros((0, d))
    start = np.random.default_rng(d)
    tiny = 4e-15 * bound

    def above(shift: float) -> int:
        return d - count_below(matrix, shift)

    def own_part(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - vectors.T @ (vectors @ v)
        return v / np.linalg.norm(v)

    low_limit = least * bound
    for number in range(1, min(most, d) + 1):
        if bound == 0 or above(low_limit) < number:
            break
        low, high = low_limit, bound * (1 + 1e-12)
        isolated = False
        value, vector = None, own_part(start.standard_normal(d))
        while value is None:
            while not isolated and high - low > tiny:
                middle = (low + high) / 2
                if above(middle) >= number:
                    low = middle
                else:
                    high = middle
                isolated = above(low) == number and above(high) == number - 1
            shift = (low + high) / 2
            for _ in range(50):
                try:
                    vector = own_part(np.linalg.solve(matrix - shift * np.eye(d), vector))
                except np.linalg.LinAlgError:  # the shift is an eigenvalue
                    shift += tiny
                    continue
                quotient = float(vector @ matrix @ vector)
                if np.linalg.norm(matrix @ vector - quotient * vector) <= tiny or high - low <= tiny:
                    break
                # The quotient can be trusted once it lies between the bounds.
                shift = quotient if low < quotient < high else (low + high) / 2
            margin = max(1e-12 * bound, tiny)
            if high - low <= tiny or (above(quotient - margin) >= number > above(quotient + margin)):
                value = quotient
            else:
                isolated = False
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
