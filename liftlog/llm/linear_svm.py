"""A linear support vector machine for bounded training samples, and probabilities from its margins."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: np.ndarray | list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, cost: float = 1.0, epochs: int = 20) -> np.ndarray:
    """Weights of a hinge-loss SVM by dual coordinate descent; the last weight is the bias.

    ``rows`` is a dense matrix, or a list of (columns, values).  Each dual
    variable stays between 0 and ``cost``, scaled so that both classes weigh the
    same.
    """
    rng = np.random.default_rng(0)
    y = np.where(labels > 0, 1.0, -1.0)
    upper = np.where(y > 0, len(y) / max(2 * (y > 0).sum(), 1), len(y) / max(2 * (y < 0).sum(), 1)) * cost
    weights, dual = np.zeros(width + 1), np.zeros(len(y))
    sparse = isinstance(rows, list)
    norms = 1.0 + np.array([v @ v for _, v in rows] if sparse else np.einsum("ij,ij->i", rows, rows))
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            at, x = rows[i] if sparse else (slice(0, width), rows[i])
            gradient = y[i] * (weights[at] @ x + weights[width]) - 1.0
            new = min(max(dual[i] - gradient / norms[i], 0.0), upper[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weights[at] += step * x
                weights[width] += step
                dual[i] = new
    return weights


def fit_probability(margins: np.ndarray, labels: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to probabilities (Platt scaling)."""
    positive, negative = int((labels > 0).sum()), int((labels <= 0).sum())
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    slope, offset = 1.0, float(np.log((positive + 1) / (negative + 1)))
    for _ in range(rounds):
        p = probability(margins, slope, offset)
        gradient = np.array([((p - target) * margins).sum() + 1e-3 * slope, (p - target).sum()])
        v = p * (1 - p) + 1e-9
        hessian = np.array([[(v * margins**2).sum() + 1e-3, (v * margins).sum()], [(v * margins).sum(), v.sum() + 1e-6]])
        step = np.linalg.solve(hessian, gradient)
        step *= min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(float(slope), 0.0), float(offset)


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(slope * np.asarray(margins, dtype=np.float64) + offset, -30, 30)))
