"""Seasonal-trend decomposition of evenly spaced series by local regression (STL; Cleveland et al., 1990)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=4096)
def smoother(size: int, span: int, beyond: int = 0) -> np.ndarray:
    """Weights that give the local line's value at each of `size` points, and at `beyond` more points on either side.

    The line at a point is fitted to the `span` points nearest to it, weighted by the cube of one minus
    the cubed distance. Points are evenly spaced, so one table serves all series of a length.
    """
    at = np.arange(-beyond, size + beyond)[:, None]
    points = np.arange(size)[None, :]
    near = min(span, size)
    first = np.clip(at - near // 2, 0, size - near)
    reach = np.maximum(at - first, first + near - 1 - at) + max(span - size, 0) // 2
    distance = np.abs(points - at) / np.maximum(reach, 1)
    weights = np.where((points >= first) & (points < first + near) & (distance < 1), (1 - np.minimum(distance, 1) ** 3) ** 3, 0)
    weights /= weights.sum(axis=1, keepdims=True)
    mean = (weights * points).sum(axis=1, keepdims=True)
    spread = (weights * (points - mean) ** 2).sum(axis=1, keepdims=True)
    tilt = np.divide((at - mean) * (points - mean), spread, out=np.zeros_like(weights), where=spread > 1e-6 * size)
    return weights * (1 + tilt)


def _moving_mean(values: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(values, np.full(width, 1 / width), mode="valid")


def decompose(
    values: np.ndarray, period: int = 12, seasonal_span: int = 7, trend_span: int = 23, low_span: int = 13, passes: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """The seasonal part and the trend of a series of at least two periods without gaps."""
    size = len(values)
    trend, seasonal = np.zeros(size), np.zeros(size)
    for _ in range(passes):
        # Each month's own series, smoothed and continued by one year on either side.
        cycle = np.empty(size + 2 * period)
        for month in range(period):
            own = (values - trend)[month::period]
            cycle[month::period] = smoother(len(own), seasonal_span, beyond=1) @ own
        low = _moving_mean(_moving_mean(_moving_mean(cycle, period), period), 3)
        seasonal = cycle[period : period + size] - smoother(size, low_span) @ low
        trend = smoother(size, trend_span) @ (values - seasonal)
    return seasonal, trend
