"""Scans of landed inputs and writers of result tables."""

from metrolens.sources.sinks import write_and_reload, write_report_bundle, write_table
from metrolens.sources.tables import (
    INPUT_TABLES,
    flatten_labor_series,
    read_table,
    scan_business_patterns,
    scan_employment_csv,
    scan_json_records,
    scan_labor_series,
    scan_population_csv,
    scan_typed_table,
    select_by_catalog,
    table_path,
)

__all__ = [
    "INPUT_TABLES",
    "flatten_labor_series",
    "read_table",
    "scan_business_patterns",
    "scan_employment_csv",
    "scan_json_records",
    "scan_labor_series",
    "scan_population_csv",
    "scan_typed_table",
    "select_by_catalog",
    "table_path",
    "write_and_reload",
    "write_report_bundle",
    "write_table",
]
