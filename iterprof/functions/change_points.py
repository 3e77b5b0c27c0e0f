"""Lasting changes of level in short series."""

from __future__ import annotations

import numpy as np

# A cut must save this many times the series' scatter, per unit of log length.
PENALTY = 3.0
TIE = 1e-9
FLAT = 1e-12
# Values cut up at once.
AT_ONCE = 1 << 19


def change_points(series: np.ndarray) -> list[list[int]]:
    """Where each row of ``series`` (rows by time) moves to a new level.

    The rows are cut into stretches so that the squared distances from the
    stretch means, plus a penalty for each cut, are least.  The penalty follows
    the scatter between neighbouring values.  Of equally good cuts the fewest
    count, then the earliest.  Returns the first place of each new stretch.

    Memory grows with the series' length, not with its square.
    """
    rows, n = series.shape
    step = max(1, AT_ONCE // max(1, n))
    if rows > step:
        return [places for start in range(0, rows, step) for places in change_points(series[start : start + step])]
    if n < 3:
        return [[] for _ in range(rows)]
    flat = np.ptp(series, axis=1) <= FLAT * np.abs(series).max(axis=1)
    penalty = PENALTY * np.log(n) * (np.diff(series, axis=1) ** 2).sum(axis=1) / (2 * (n - 1))
    centred = series - series.mean(axis=1, keepdims=True)
    first, second = np.zeros((2, rows, n + 1))
    first[:, 1:], second[:, 1:] = np.cumsum(centred, axis=1), np.cumsum(centred**2, axis=1)

    least = np.zeros((rows, n + 1))
    least[:, n] = -penalty

    def costs(i: int) -> np.ndarray:
        """The least cost from place ``i`` on, for every place at which the
        next stretch could begin.  Computed anew when needed again."""
        size = np.arange(1, n - i + 1)
        apart = second[:, i + 1 :] - second[:, [i]] - (first[:, i + 1 :] - first[:, [i]]) ** 2 / size
        return np.maximum(apart, 0) + penalty[:, None] + least[:, i + 1 :]

    for i in reversed(range(n)):
        least[:, i] = costs(i).min(axis=1)
    cuts, following = np.zeros((rows, n + 1)), np.full((rows, n + 1), n)
    cuts[:, n] = -1
    for i in reversed(range(n)):
        as_good = costs(i) <= least[:, [i]] + TIE * least[:, [0]]
        number = np.where(as_good, cuts[:, i + 1 :] + 1, np.inf)
        following[:, i] = i + 1 + number.argmin(axis=1)
        cuts[:, i] = number.min(axis=1)

    found = []
    for row in range(rows):
        places, at = [], 0
        while not flat[row] and (at := int(following[row, at])) < n:
            places.append(at)
        found.append(places)
    return found
