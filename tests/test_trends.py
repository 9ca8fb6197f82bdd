"""Rent breaks and seasonal adjustment against plain versions of the same definitions."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from metrolens.operators.seasonal import decompose
from metrolens.operators.segments import TrendFits, best_cut
from metrolens.plans import trends


def month(i):
    return dt.date(2008 + i // 12, i % 12 + 1, 1)


def cheapest_cut(x, y, least, penalty):
    """The best of all cuts, each stretch fitted on its own."""
    best = None
    for count in range(max(1, len(x) // least)):
        for inner in combinations(range(1, len(x)), count):
            starts = [0, *inner]
            parts = list(zip(starts, [*inner, len(x)], strict=True))
            if count and min(b - a for a, b in parts) < least:
                continue
            residuals = sum(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2) for a, b in parts)
            total = residuals + penalty * len(parts)
            if best is None or total < best[0] - 1e-12:
                best = total, starts
    return best


@pytest.mark.parametrize("seed", range(12))
def test_cut_is_the_best_of_all(seed):
    random = np.random.default_rng(seed)
    size = int(random.integers(5, 15))
    x = np.cumsum(random.integers(1, 3, size)).astype(float) + 24_000
    y = np.cumsum(random.normal(0, 0.1, size)) + 7
    total, starts = cheapest_cut(x, y, 3, 0.01)
    fits = TrendFits(x, y)
    found = best_cut(fits, size, 3, 0.01)
    assert found == starts
    assert sum(fits.residual(np.array([a]), b)[0] + 0.01 for a, b in zip(found, [*found[1:], size], strict=True)) == pytest.approx(total, abs=1e-9)


def test_rent_breaks_of_made_up_markets(spark):
    broken = [("b", month(i), 1000 * 1.01 ** min(i, 30) * 0.995 ** max(i - 30, 0)) for i in range(60) if i != 7]
    rows = [*broken, ("once", month(3), 900.0), *(("short", month(i), 800 * 1.02**i) for i in range(23)), *((m.replace("b", "scaled"), d, v * 3) for m, d, v in broken)]
    found = {}
    for r in trends.find_rent_breaks(spark.createDataFrame(rows, "market_id string, date date, value double").repartition(3)).collect():
        found.setdefault(r.market_id, []).append(tuple(r)[1:])
    assert [s[:4] for s in found["b"]] == [(1, month(0), month(30), 30), (2, month(31), month(59), 29)] or [s[:4] for s in found["b"]] == [(1, month(0), month(29), 29), (2, month(30), month(59), 30)]
    assert [s[4] for s in found["b"]] == pytest.approx([1.01**12 - 1, 0.995**12 - 1])
    assert [s[:4] for s in found["scaled"]] == [s[:4] for s in found["b"]]
    assert found["once"] == [(1, month(3), month(3), 1, None)]
    assert len(found["short"]) == 1 and found["short"][0][3:] == (23, pytest.approx(1.02**12 - 1))


def plain_line(points, values, at, span):
    """The local line at one place, by NumPy's weighted fit over the nearest points."""
    near = sorted(range(len(points)), key=lambda i: (abs(points[i] - at), points[i]))[:span]
    reach = max(abs(points[i] - at) for i in near)
    weights = np.array([(1 - (abs(points[i] - at) / reach) ** 3) ** 3 for i in near])
    kept = weights > 0
    x, y = np.array([points[i] for i in near], float)[kept], np.array([values[i] for i in near])[kept]
    return np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights[kept])), at)


def plain_decomposition(values, passes=5):
    """The published steps, one point at a time."""
    size = len(values)
    trend = [0.0] * size
    for _ in range(passes):
        cycle = {}
        for first in range(12):
            own = list(range(first, size, 12))
            left = [values[i] - trend[i] for i in own]
            for place in range(-1, len(own) + 1):
                cycle[first + 12 * place] = plain_line(list(range(len(own))), left, place, 7)
        low = [cycle[i] for i in range(-12, size + 12)]
        for width in (12, 12, 3):
            low = [sum(low[i : i + width]) / width for i in range(len(low) - width + 1)]
        seasonal = [cycle[i] - plain_line(list(range(size)), low, i, 13) for i in range(size)]
        trend = [plain_line(list(range(size)), [v - s for v, s in zip(values, seasonal, strict=True)], i, 23) for i in range(size)]
    return np.array(seasonal), np.array(trend)


@pytest.mark.parametrize("size", [84, 91])
def test_decomposition_follows_the_published_steps(size):
    random = np.random.default_rng(size)
    values = 200 + np.arange(size) + 40 * np.sin(np.arange(size) / 6 * np.pi) + random.normal(0, 10, size)
    found, expected = decompose(values), plain_decomposition(values)
    assert found[0] == pytest.approx(expected[0], abs=1e-7) and found[1] == pytest.approx(expected[1], abs=1e-7)


def test_permits_lose_their_season(spark):
    season = [30 * (i % 12 == 5) - 10 * (i % 12 == 0) for i in range(120)]
    rows = [("a", month(i), 500 + i + season[i]) for i in range(120) if i not in (17, 40)]
    rows += [("higher", d, v + 1000) for _, d, v in rows] + [("short", month(i), i) for i in range(83)]
    found = {}
    for r in trends.adjust_for_season(spark.createDataFrame(rows, "cbsa string, month date, units long").repartition(3)).collect():
        found.setdefault(r.cbsa, {})[r.month] = r
    assert {c: len(months) for c, months in found.items()} == {"a": 118, "higher": 118, "short": 83}
    assert all((r.seasonal, r.trend, r.adjusted) == (None, None, None) for r in found["short"].values())
    for day, r in found["a"].items():
        other = found["higher"][day]
        assert r.adjusted == pytest.approx(r.units - r.seasonal)
        assert (other.seasonal, other.trend - 1000) == pytest.approx((r.seasonal, r.trend))
    spread = np.std([r.adjusted - r.trend for r in found["a"].values()])
    assert spread < 0.3 * np.std(season)
