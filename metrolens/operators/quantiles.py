"""Quantile edges and bucket scores.

A value's bucket is the number of inner quantile edges strictly below it, so
equal values share a bucket, buckets never decrease as values grow, and null
stays null. Edge ``k`` of ``q`` buckets is the value at 0-based position
``k (n - 1) / q`` of the group's sorted non-null values, interpolated linearly
between the two neighbouring order statistics.

Exact edges never hold a whole group in one task: equal values are counted
together, and the distinct ones get their positions from a range-partitioned
running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.ranking import running_totals

# Rank error of the approximate summaries is about n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000
# Approximate quantiles asked for; those nearest to the edges' positions are picked once a group's size is known.
APPROX_GRID = 1000


def exact_quantile_edges(df: DataFrame, group_cols: Sequence[str], value_col: str, q: int = 10) -> DataFrame:
    """Exact inner quantile edges per group: columns ``group_cols`` and ``edges`` (array of q-1 doubles)."""
    g = list(group_cols)
    counted = (
        df.select(*g, F.col(value_col).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*g, "_v")
        .agg(F.count("*").alias("_c"))
    )
    placed = running_totals(counted, g, [F.asc("_v")], weight=F.col("_c"))

    def holds(position: Column) -> Column:
        return (F.col("_end") - F.col("_c") <= position) & (position < F.col("_end"))

    hits = []
    for k in range(1, q):
        position = F.lit(k) * (F.col("_n") - 1)
        low = F.floor(position / q)
        high = F.least(low + 1, F.col("_n") - 1)
        hits.append(
            F.struct(
                F.lit(k).alias("_k"),
                F.when(holds(low), F.col("_v")).alias("_low"),
                F.when(holds(high), F.col("_v")).alias("_high"),
                ((position % q).cast("double") / q).alias("_frac"),
            )
        )
    edge_values = placed.select(*g, F.inline(F.filter(F.array(*hits), lambda h: h["_low"].isNotNull() | h["_high"].isNotNull())))
    edges = edge_values.groupBy(*g, "_k").agg(
        (F.max("_low") + (F.max("_high") - F.max("_low")) * F.max("_frac")).alias("_edge")
    )
    return edges.groupBy(*g).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_k", "_edge"))), lambda s: s["_edge"]).alias("edges")
    )


def approx_quantile_edges(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: int = 10,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Approximate inner quantile edges per group in one aggregate pass.

    Edge ``k`` is the value at 0-based position ``floor(k (n - 1) / q)``, exact for
    groups below ``APPROX_GRID`` values and off by ``n / APPROX_GRID`` positions at
    most above. Splitting the group there or between this value and the next gives
    the same buckets.
    """
    grid = [i / APPROX_GRID for i in range(APPROX_GRID + 1)]
    found = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_n"), F.percentile_approx(F.col(value_col).cast("double"), grid, accuracy).alias("_q"))
    )
    # The summary answers a fraction f with the value of rank ceil(f n); the pick stays just below the wanted rank.
    ranks = [F.floor(F.lit(k) * (F.col("_n") - 1) / q) + 1 for k in range(1, q)]
    picks = [F.greatest(F.ceil(r * APPROX_GRID / F.col("_n")) - 1, F.lit(0)).cast("int") for r in ranks]
    return found.select(*group_cols, F.array(*[F.col("_q")[i] for i in picks]).alias("edges"))


def bucket_by_edges(value: Column, edges: Column) -> Column:
    """Number of edges strictly below ``value``; null for a null value."""
    return F.when(value.isNotNull(), F.size(F.filter(edges, lambda e: value > e)))


def assign_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: int = 10,
    exact: bool = True,
    out_col: str = "decile",
) -> DataFrame:
    """Add the 0..q-1 bucket of ``value_col`` within its group.

    Groups without any non-null value get null buckets.
    """
    g = list(group_cols)
    edges = (exact_quantile_edges if exact else approx_quantile_edges)(df, g, value_col, q)
    return (
        df.join(edges, g, "left")
        .withColumn(out_col, bucket_by_edges(F.col(value_col), F.col("edges")).cast("int"))
        .drop("edges")
    )


def exact_median(df: DataFrame, value_col: str) -> DataFrame:
    """One row: ``count`` of non-null values and their exact ``median`` (mean of the middle two when even).

    The count and the median edge (one row, or none without values) are
    stacked and folded by one global aggregate, so no join is needed.
    """
    keyed = df.select(F.lit(0).alias("_all"), F.col(value_col))
    edges = exact_quantile_edges(keyed, ["_all"], value_col, q=2)
    counts = keyed.select(F.col(value_col).isNotNull().cast("long").alias("count"), F.lit(None).cast("double").alias("median"))
    medians = edges.select(F.lit(0).cast("long").alias("count"), F.col("edges")[0].alias("median"))
    return counts.unionByName(medians).agg(
        F.coalesce(F.sum("count"), F.lit(0).cast("long")).alias("count"), F.max("median").alias("median")
    )
