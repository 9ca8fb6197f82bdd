"""Per-entity time-series operators: calendar lags, latest values and trailing windows.

Every window is partitioned by the entity key and ordered by the period, so
rows of one entity (a bounded history of periods) are the largest unit any
task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import safe_ratio


def calendar_lag(value: str, key_cols: Sequence[str], period_col: str, step: int = 1) -> Column:
    """``value`` of the period exactly ``step`` units earlier within the entity, else null.

    The period column is an integer (a year, or a month number); a gap in the
    periods gives null rather than the previous row's value.
    """
    w = Window.partitionBy(*key_cols).orderBy(period_col).rangeBetween(-step, -step)
    return F.max(F.col(value)).over(w)


def calendar_change(value: str, key_cols: Sequence[str], period_col: str, step: int = 1) -> Column:
    """``value[p] / value[p - step] - 1``; null across a gap or on a zero base."""
    return safe_ratio(F.col(value), calendar_lag(value, key_cols, period_col, step)) - F.lit(1.0)


def latest_row(df: DataFrame, key_cols: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values on the row with the largest ``order_col`` (nulls on that row kept)."""
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col))
    return (
        df.groupBy(*key_cols)
        .agg(F.max(order_col).alias(order_col), picked.alias("_latest"))
        .select(*key_cols, order_col, *[F.col("_latest")[c].alias(c) for c in value_cols])
    )


def nth_latest_change(
    df: DataFrame, key_cols: Sequence[str], period_col: str, value_col: str, back: int
) -> DataFrame:
    """Per key: latest period and value, and ``value / value back rows earlier - 1``.

    Rows, not calendar periods, are counted, so gaps are skipped. Null if the
    key has ``back`` rows or fewer, or the base is zero.
    """
    w = Window.partitionBy(*key_cols).orderBy(F.desc(period_col))
    ranked = df.withColumn("_rn", F.row_number().over(w)).withColumn("_base", F.lead(value_col, back).over(w))
    return ranked.where(F.col("_rn") == 1).select(
        *key_cols,
        period_col,
        value_col,
        (safe_ratio(F.col(value_col), F.col("_base")) - F.lit(1.0)).alias("growth"),
    )
