"""Leaderboards and composite scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import half_even_count
from metrolens.workspace import checkpointed


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_end``, the running total of ``weight`` (1 by default) in each group's order, and ``_n``, the group's total.

    ``order`` must be a total order within a group. Rows are range-partitioned on
    group and order, so no task holds a whole group. Range boundaries are sampled
    anew whenever a plan runs, so the partitioned rows are written once; the
    per-partition totals and the positions inside a partition then fit together.
    """
    g = list(group_cols)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = df.withColumn("_w", F.lit(1).cast("long") if weight is None else weight.cast("long"))
    ranged = checkpointed(
        weighted.repartitionByRange(n_parts, *[F.asc(c) for c in g], *order).withColumn("_p", F.spark_partition_id())
    )
    parts = ranged.groupBy("_p", *g).agg(F.sum("_w").alias("_part"))
    before = Window.partitionBy(*g).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_p",
        *g,
        F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part").over(Window.partitionBy(*g)).alias("_n"),
    )
    within = Window.partitionBy("_p", *g).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_inside", F.sum("_w").over(within))
        .join(offsets, ["_p", *g])
        .withColumn("_end", F.col("_offset") + F.col("_inside"))
        .drop("_p", "_w", "_inside", "_offset")
    )


def top_fraction_boards(
    df: DataFrame,
    metric_col: str,
    value_col: str,
    key_col: str,
    fraction: float = 0.10,
    directions: Sequence[str] = ("top", "bottom"),
    partitions: int | None = None,
) -> DataFrame:
    """Top and bottom ``round(n * fraction)`` rows of every metric (ties to even).

    ``df`` holds one row per candidate and metric, with a unique ``key_col``
    per metric; ``n`` counts a metric's candidates, null values included.
    Null values sort last in both directions and ties go to the smaller key.
    Returns the input columns plus ``direction`` and ``position`` (1-based).
    """
    value = F.col(value_col).cast("double")
    tagged = df.withColumn("direction", F.explode(F.array(*[F.lit(d) for d in directions]))).withColumn(
        "_s", F.when(F.col("direction") == "top", -value).otherwise(value)
    )
    ranked = running_totals(
        tagged, [metric_col, "direction"], [F.asc_nulls_last("_s"), F.asc(key_col)], partitions=partitions
    )
    return ranked.where(F.col("_end") <= half_even_count(F.col("_n"), fraction)).select(
        *df.columns, "direction", F.col("_end").cast("int").alias("position")
    )


def invert_rank(rank_col: str, q: int = 10):
    """Flip a 0..q-1 bucket where a high value is bad; null stays null."""
    return F.lit(q - 1) - F.col(rank_col)


def composite_sum(
    long_ranks: DataFrame,
    key_cols: Sequence[str],
    parts: Mapping[str, Sequence[tuple]],
    match_cols: Sequence[str],
    rank_col: str = "decile",
) -> DataFrame:
    """Sum selected ranks per key into named scores; a null or absent rank counts as 0.

    ``parts`` maps a score name to the tuples of ``match_cols`` values whose
    ranks it sums, for example ``{"growth_score": [("pop_change", 3), ...]}``.
    """
    aggs = []
    for name, members in parts.items():
        cond = None
        for m in members:
            c = None
            for col_name, v in zip(match_cols, m):
                e = F.col(col_name) == F.lit(v)
                c = e if c is None else c & e
            cond = c if cond is None else cond | c
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col(rank_col))), F.lit(0)).cast("int").alias(name))
    return long_ranks.groupBy(*key_cols).agg(*aggs)
