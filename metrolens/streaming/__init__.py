"""Incremental loads: file streams upserted into partitioned tables."""

from metrolens.streaming.upserts import (
    load_series_stream,
    load_survey_stream,
    merge_series_batch,
    merge_survey_batch,
    read_series_table,
    read_survey_table,
    series_revision_merge,
    survey_incremental_load,
)

__all__ = [
    "load_series_stream",
    "load_survey_stream",
    "merge_series_batch",
    "merge_survey_batch",
    "read_series_table",
    "read_survey_table",
    "series_revision_merge",
    "survey_incremental_load",
]
