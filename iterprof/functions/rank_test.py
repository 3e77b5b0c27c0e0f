"""Comparing two samples by ranks."""

from __future__ import annotations

from math import erfc, sqrt

import numpy as np


def rank_test(values: np.ndarray, baseline: np.ndarray) -> tuple[float, float]:
    """(u, p): how many pairs have the larger number in ``values``, ties counting
    half, and the two-sided probability of a ``u`` as far from even by chance,
    from the normal distribution with ties allowed for."""
    a, b = len(values), len(baseline)
    ordered = np.sort(baseline)
    u = float(np.searchsorted(ordered, values, "left").sum() + np.searchsorted(ordered, values, "right").sum()) / 2
    k = a + b
    _, ties = np.unique(np.concatenate([values, baseline]), return_counts=True)
    if len(ties) == 1:
        return u, 1.0
    ties = ties.astype(float)
    spread = sqrt(a * b / 12 * (k + 1 - (ties**3 - ties).sum() / (k * (k - 1))))
    return u, erfc(abs(u - a * b / 2) / spread / sqrt(2))
