"""Generic DataFrame operators: quantile buckets, leaderboards, reshaping and time series."""

from metrolens.operators.quantiles import (
    approx_quantile_edges,
    assign_buckets,
    bucket_by_edges,
    exact_median,
    exact_quantile_edges,
)
from metrolens.operators.ranking import composite_sum, invert_rank, top_fraction_boards
from metrolens.operators.reshape import (
    filter_complete_rows,
    melt,
    normalize_names,
    project_columns,
    spread,
    union_batches,
)
from metrolens.operators.timeseries import calendar_change, calendar_lag, latest_row, nth_latest_change

__all__ = [
    "approx_quantile_edges",
    "assign_buckets",
    "bucket_by_edges",
    "calendar_change",
    "calendar_lag",
    "composite_sum",
    "exact_median",
    "exact_quantile_edges",
    "filter_complete_rows",
    "invert_rank",
    "latest_row",
    "melt",
    "normalize_names",
    "nth_latest_change",
    "project_columns",
    "spread",
    "top_fraction_boards",
    "union_batches",
]
