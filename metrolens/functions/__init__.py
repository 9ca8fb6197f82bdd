"""Column-level building blocks: keys, safe arithmetic, code decoding and date parsing."""

from metrolens.functions.columns import (
    OWNERSHIP_LABELS,
    coerce_numeric,
    county_key,
    decode_codes,
    half_even_count,
    is_estimate_code,
    list_literal_items,
    month_label_to_date,
    period_code_to_month,
    quarter_end_date,
    quarter_label,
    safe_change,
    safe_ratio,
    split_measure_year,
    survey_value,
    variable_table_group,
)

__all__ = [
    "OWNERSHIP_LABELS",
    "coerce_numeric",
    "county_key",
    "decode_codes",
    "half_even_count",
    "is_estimate_code",
    "list_literal_items",
    "month_label_to_date",
    "period_code_to_month",
    "quarter_end_date",
    "quarter_label",
    "safe_change",
    "safe_ratio",
    "split_measure_year",
    "survey_value",
    "variable_table_group",
]
