"""Leading eigenpairs of a symmetric matrix by contour integration.

The resolvent ``(z - A)^-1``, integrated around an interval of the real axis,
projects any block of vectors onto the eigenvectors whose eigenvalues lie inside.
Few quadrature points suffice when the projection is repeated; Rayleigh-Ritz then
reads the eigenpairs from the projected block.  The signs of the pivots of ``A - s``
count the eigenvalues above any ``s``, which places the interval and proves that
none inside it was missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
MAX_ROUNDS = 60


def count_above(matrix: np.ndarray, cut: float) -> int:
    """Eigenvalues greater than ``cut``, by Sylvester's law of inertia."""
    scale = max(np.abs(matrix).max(initial=0.0), abs(cut), np.finfo(float).tiny)
    while True:
        rest = matrix - cut * np.eye(len(matrix))
        positive = 0
        for i in range(len(rest)):
            pivot = rest[i, i]
            if abs(pivot) < 1e-11 * scale:
                break
            positive += pivot > 0
            rest[i + 1 :, i + 1 :] -= np.outer(rest[i + 1 :, i], rest[i, i + 1 :] / pivot)
        else:
            return positive
        # A pivot next to zero says nothing sure; a neighbouring cut has others.
        cut += 1e-10 * scale


def _eigenvalue(matrix: np.ndarray, number: int, top: float) -> float:
    """The ``number``-th largest eigenvalue to ten digits of ``top``, by halving; all lie within ``-top`` and ``top``."""
    low, high = -top, top
    while high - low > 1e-10 * top:
        middle = (low + high) / 2
        if count_above(matrix, middle) >= number:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the largest ``wanted`` eigenvalues, or more where equal ones cannot be parted, and their number."""
    bound = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    top, last = _eigenvalue(matrix, 1, bound), _eigenvalue(matrix, wanted, bound)
    for inside in range(wanted, len(matrix)):
        following = _eigenvalue(matrix, inside + 1, bound)
        if last - following > 1e-8 * bound:
            return (last + following) / 2, top + (last - following) / 2, inside
        last = following
    return last - 0.1 * bound, top + 0.1 * bound, len(matrix)


def _project(matrix: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """Integrate the resolvent applied to ``block`` around ``[low, high]``, along the upper half of a circle."""
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(block)
    for angle in np.pi * (np.arange(POINTS) + 0.5) / POINTS:
        step = radius * np.exp(1j * angle)
        out += (step * np.linalg.solve((centre + step) * np.eye(len(matrix)) - matrix, block.astype(complex))).real / POINTS
    return out


def leading_eigenpairs(matrix: np.ndarray, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues in falling order and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out, so fewer may
    come back, and none for a matrix of zeros.
    """
    matrix = np.asarray(matrix, dtype=float)
    size, scale = len(matrix), np.abs(matrix).max(initial=0.0)
    floor = 16 * size * np.finfo(float).eps * scale
    wanted = min(wanted, count_above(matrix, floor)) if scale else 0
    if wanted < 1:
        return np.empty(0), np.empty((size, 0))
    low, high, inside = _interval(matrix, wanted)
    width = min(size, 2 * inside + 4)
    rng = np.random.default_rng(seed)
    block = rng.standard_normal((size, width))
    for _ in range(MAX_ROUNDS):
        block, _ = np.linalg.qr(_project(matrix, block, low, high))
        values, turns = np.linalg.eigh(block.T @ matrix @ block)
        block = block @ turns
        held = values > low
        error = np.abs(matrix @ block[:, held] - block[:, held] * values[held]).max(initial=0.0)
        if held.sum() == inside and error <= 1e-13 * size * scale:
            order = np.flatnonzero(held)[::-1][:wanted]
            return values[order], block[:, order]
        if held.sum() < inside:
            # Some eigenvector has no share in the block yet.
            block = np.hstack([block, rng.standard_normal((size, min(size - block.shape[1], inside)))])
    raise RuntimeError(f"{inside} eigenvalues lie in the interval, but {int(held.sum())} were found to an error of {error:.1e}")
