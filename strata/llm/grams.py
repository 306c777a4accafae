"""Distinct hashed n-grams of whole texts, as features of linear scorers."""

from __future__ import annotations

import numpy as np

from strata.llm.words import mix

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS


def distinct_grams(text: np.ndarray, offsets: np.ndarray, size: int, times: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(feature, row), rows ascending, of the runs of ``size`` bytes (up to 8) within each row of ``text``.

    A run that occurs twice in a row is another feature besides, and so on up to ``times``.
    """
    text, count = text.astype(np.uint64), max(0, len(text) - size + 1)
    code = np.zeros(count, np.uint64)
    for k in range(size):
        code = (code << np.uint64(8)) | text[k: k + count]
    hashed = (mix(code) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    latest, features = np.empty(FEATURES, np.int64), []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own, found = hashed[a: max(a, b - size + 1)], []
        for k in range(times):
            place = np.arange(len(own))
            latest[own] = place
            last = latest[own] == place
            found.append((own[last] * (2 * k + 1) + k) % FEATURES)
            own = own[~last]
        features.append(np.concatenate(found))
    return np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])


def by_row(features: np.ndarray, row: np.ndarray, rows: int) -> list[np.ndarray]:
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return [features[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
