"""Groups of like points: k-means that gives the same groups for the same points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Starting centres are sought among so many points at most; all points then decide where the centres end up.
SEED_POINTS = 10_000
STARTS = 40
ROUNDS = 100


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _settle(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Centres after moving each to the mean of its points until nothing changes, and the sum of squared distances."""
    for _ in range(ROUNDS):
        nearest = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        if not counts.all():
            return centres, np.inf
        moved = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1) / counts[:, None]
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    return centres, float(squared_distances(points, centres).min(axis=1).sum())


def seed_centres(points: np.ndarray, groups: int) -> np.ndarray:
    """The best of STARTS k-means runs, each from spread-out random points; fewer centres if fewer points differ."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= groups:
        return distinct
    random = np.random.default_rng(7)
    best, least = distinct[:groups], np.inf
    for _ in range(STARTS):
        chosen = [distinct[random.integers(len(distinct))]]
        while len(chosen) < groups:
            far = squared_distances(points, np.array(chosen)).min(axis=1)
            chosen.append(points[random.choice(len(points), p=far / far.sum())])
        centres, total = _settle(points, np.array(chosen))
        if total < least:
            best, least = centres, total
    return best


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Struct of the squared distance to the nearest centre and the centre's number, in Spark expressions."""
    table = F.lit(np.asarray(centres).tolist()) if len(centres) else F.array()
    squared = lambda centre: F.aggregate(F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return F.array_min(F.transform(table, lambda centre, i: F.struct(squared(centre).alias("squared"), i.alias("group"))))


def group_points(points: DataFrame, key: str, groups: int) -> DataFrame:
    """`key`, `group` (from 1, the largest first, ties by smallest key) and `distance` from the group's mean.

    `points` has `key` and `point`, an array of doubles of one length. Sums are taken over whole
    billionths, which makes them independent of the order of the rows.
    """
    sample = points.orderBy(F.xxhash64(key), key).limit(SEED_POINTS).collect()
    if not sample:
        return points.select(key, F.lit(0).alias("group"), F.lit(0.0).alias("distance"))
    centres = seed_centres(np.array([r["point"] for r in sorted(sample, key=lambda r: r[key])]), groups)
    size = centres.shape[1]
    for _ in range(ROUNDS):
        placed = points.select(key, "point", nearest_centre(F.col("point"), centres)["group"].alias("_group"))
        sums = [F.sum(F.round(F.col("point")[i] * 1e9).cast("long")).alias(f"_{i}") for i in range(size)]
        found = placed.groupBy("_group").agg(F.count("*").alias("_size"), F.min(key).alias("_first"), *sums).collect()
        means = centres.copy()
        for r in found:
            means[r["_group"]] = [r[f"_{i}"] / 1e9 / r["_size"] for i in range(size)]
        settled = np.allclose(means, centres, rtol=0, atol=1e-8)
        centres = means
        if settled:
            break
    order = sorted(found, key=lambda r: (-r["_size"], r["_first"]))
    numbers = [0] * len(centres)
    for number, r in enumerate(order, 1):
        numbers[r["_group"]] = number
    centre = F.lit(centres.tolist())[F.col("_group")]
    distance = F.sqrt(F.aggregate(F.zip_with("point", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))
    return placed.select(key, F.lit(numbers)[F.col("_group")].alias("group"), distance.alias("distance"))
