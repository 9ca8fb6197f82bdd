"""Cutting a series into stretches with a straight trend each."""

from __future__ import annotations

import numpy as np


class TrendFits:
    """Least-squares lines over any stretch of a series, each in constant time from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        # Centred values keep the sums small, so that their differences stay exact enough.
        x, y = x - x.mean(), y - y.mean()
        self._sums = np.cumsum(np.vstack([np.zeros(6), np.column_stack([np.ones_like(x), x, y, x * x, x * y, y * y])]), axis=0)

    def _spread(self, start: np.ndarray | int, end: int) -> tuple[np.ndarray, ...]:
        n, x, y, xx, xy, yy = np.moveaxis(self._sums[end] - self._sums[start], -1, 0)
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def residual(self, start: np.ndarray, end: int) -> np.ndarray:
        """Sum of squared residuals of the stretches from each start up to, not including, `end`."""
        xx, xy, yy = self._spread(start, end)
        return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros_like(xx), where=xx > 0), 0)

    def slope(self, start: int, end: int) -> float | None:
        """Slope of one stretch's line; None for a single point."""
        if end - start < 2:
            return None
        xx, xy, _ = self._spread(start, end)
        return float(xy / xx)


def best_cut(fits: TrendFits, size: int, least: int, penalty: float) -> list[int]:
    """Starts of the stretches, each of at least `least` points, with the smallest residuals plus `penalty` per stretch.

    All cuts are considered: the best cut up to each point builds on the best ones before it. Equal
    totals go to fewer stretches. A series too short for two stretches is one.
    """
    if size < 2 * least:
        return [0]
    total, parts, last = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    total[0] = 0
    for end in range(least, size + 1):
        starts = np.append(0, np.arange(least, end - least + 1))
        totals = total[starts] + fits.residual(starts, end) + penalty
        ties = starts[totals <= totals.min() * (1 + 1e-12)]
        last[end] = ties[np.argmin(parts[ties])]
        total[end], parts[end] = totals.min(), parts[last[end]] + 1
    cuts = [size]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[:0:-1]
