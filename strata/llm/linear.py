"""A logistic scorer over hashed, present-or-absent features, fitted on a bounded sample of rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS = 20
BATCH_ROWS = 128
RATE = 0.5
PENALTY = 1e-4
ERRORS = 2


class Scorer(NamedTuple):
    """Weight of each feature and the score of a row without features, in log odds."""

    weight: np.ndarray
    base: float

    def log_odds(self, features: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """For rows whose distinct features are listed as (feature, row) pairs."""
        return self.base + np.bincount(row, self.weight[features], rows) / np.sqrt(np.maximum(np.bincount(row, minlength=rows), 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def log_count_ratios(features: list[np.ndarray], target: np.ndarray, size: int) -> np.ndarray:
    """Logarithm of each feature's share among positive rows over that among others, as far as it is certain.

    One is added to each count, and ``ERRORS`` standard errors are taken off, so that features met in few
    rows count for nothing.
    """
    counts = np.ones((2, size))
    for own, label in zip(features, target):
        counts[0, own] += 1 - label
        counts[1, own] += label
    rows = np.array([1 + (1 - target).sum(), 1 + target.sum()])[:, None]
    ratio = np.log(counts[1] / rows[1]) - np.log(counts[0] / rows[0])
    error = np.sqrt((1 / counts - 1 / rows).clip(0).sum(axis=0))
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - ERRORS * error)


def fit(features: list[np.ndarray], target: np.ndarray, scale: np.ndarray, prior: float) -> Scorer:
    """Fit by batches with step sizes adapted per feature; ``target`` may lie between 0 and 1.

    ``prior`` is the score of a row without telling features.  ``scale`` multiplies each feature, so that
    the penalty on weights is light where it is large.  Each row's features have unit length together, and
    positive and other rows weigh the same in all.
    """
    weight, squares = np.zeros(len(scale)), np.full(len(scale), 1e-8)
    base = float(np.log(prior / (1 - prior)))
    positive = np.clip(target.mean() if len(target) else 0.5, 0.01, 0.99)
    importance = 0.5 * target / positive + 0.5 * (1 - target) / (1 - positive)
    order = np.random.default_rng(7)
    lengths = np.sqrt([max(1, len(own)) for own in features])
    features = [own[scale[own] != 0] for own in features]
    for _ in range(ROUNDS if features else 0):
        for rows in np.array_split(order.permutation(len(features)), -(-len(features) // BATCH_ROWS)):
            own = np.concatenate([features[k] for k in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[k]) for k in rows])
            value = scale[own] / lengths[rows][row]
            error = importance[rows] * (sigmoid(base + np.bincount(row, weight[own] * value, len(rows))) - target[rows])
            touched, number = np.unique(own, return_inverse=True)
            slope = np.bincount(number, value * error[row], len(touched)) / len(rows) + PENALTY * weight[touched]
            squares[touched] += slope**2
            weight[touched] -= RATE * slope / np.sqrt(squares[touched])
    return Scorer(weight * scale, base)
