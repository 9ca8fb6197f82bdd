"""The nearest other points of every point, exactly and without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points per cell, on average.
CELL_POINTS = 2000


def nearest_neighbours(points: DataFrame, key: str, count: int) -> DataFrame:
    """`key`, `neighbour`, `position` (from 1) and Euclidean `distance` of each point's nearest others, ties to the smaller key.

    `points` has `key` (text, unique) and `point`, an array of doubles. Some points serve as
    pivots, and every point belongs to the cell of its nearest pivot. It first searches its own
    cell; the distance of the last neighbour found then tells which other cells can hold a nearer
    one: a point of another cell is no nearer than half the difference between the two pivots' distances.
    """
    total = points.count()
    pivots = points.orderBy(F.xxhash64(key), key).limit(max(1, -(-total // CELL_POINTS))).select("point").collect()
    table = F.lit([list(p["point"]) for p in pivots]) if pivots else F.array(F.array(F.lit(0.0)))
    apart = lambda pivot: F.sqrt(F.aggregate(F.zip_with("point", pivot, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    placed = points.select(key, "point", F.transform(table, apart).alias("_apart"))
    placed = placed.withColumn("_cell", (F.array_position("_apart", F.array_min("_apart")) - 1).cast("int"))
    members = placed.select("_cell", key, "point")
    found_columns = f"{key} string, neighbour string, distance double"

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        queries, others = cell[cell["_asks"]], cell[~cell["_asks"]]
        others = others.sort_values(key, ignore_index=True)
        names, held = others[key].to_numpy(object), np.array(others["point"].tolist())
        rows: list[tuple] = []
        # The cell of a pivot that equals another one is empty.
        for name, point in zip(queries[key], queries["point"], strict=True) if len(others) else ():
            distances = np.sqrt(((held - point) ** 2).sum(axis=1))
            distances[names == name] = np.inf
            nearest = np.argsort(distances, kind="stable")[:count]
            rows += [(name, names[i], distances[i]) for i in nearest if distances[i] < np.inf]
        return pd.DataFrame(rows, columns=[key, "neighbour", "distance"], dtype=object)

    asking = lambda rows, asks: rows.select("_cell", key, "point", F.lit(asks).alias("_asks"))
    inside = lambda queries: asking(queries, True).union(asking(members, False)).groupBy("_cell").applyInPandas(search, found_columns)
    own = inside(members)
    if len(pivots) > 1:
        reach = own.groupBy(key).agg(F.when(F.count("*") == count, F.max("distance")).alias("_reach"))
        cells = F.transform("_apart", lambda d, i: F.struct(i.alias("cell"), ((d - F.array_min("_apart")) / 2).alias("least")))
        near = F.filter(cells, lambda c: (c["cell"] != F.col("_cell")) & (F.col("_reach").isNull() | (c["least"] <= F.col("_reach"))))
        visits = placed.join(reach, key, "left").select(key, "point", F.explode(near).alias("_near")).select(F.col("_near.cell").alias("_cell"), key, "point")
        own = own.unionByName(inside(visits))
    ranked = own.withColumn("position", F.row_number().over(Window.partitionBy(key).orderBy("distance", "neighbour")))
    return ranked.where(F.col("position") <= count).select(key, "neighbour", "position", "distance")
