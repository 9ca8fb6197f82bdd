"""Column expressions shared by every job.

Each function returns a ``Column`` built from Spark SQL built-ins, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ownership codes of the annual employment file and their published labels.
OWNERSHIP_LABELS = {
    "1": "Federal Government",
    "2": "State Government",
    "3": "Local Government",
    "5": "Private",
}

# A decimal number with an optional sign, fraction and exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Survey sentinel that the publisher uses for "no estimate".
SURVEY_MISSING_SENTINEL = -666666666.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def county_key(state: Column | str, county: Column | str) -> Column:
    """Five-character county code: the state code followed by the county code, both as given."""
    return F.concat(_col(state), _col(county))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when either side is null or the denominator is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_change(current: Column | str, base: Column | str) -> Column:
    """Relative change ``current / base - 1``; null on a missing or zero base."""
    return safe_ratio(current, base) - F.lit(1.0)


def coerce_numeric(c: Column | str) -> Column:
    """Text to double; text that is not a decimal number, and numbers too large for a double, become null.

    The text is matched first because a cast also reads suffixed text such as ``12d``.
    """
    text = F.trim(_col(c).cast("string"))
    d = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def survey_value(c: Column | str) -> Column:
    """Survey estimate text to double; the publisher's missing sentinel becomes null as well."""
    d = coerce_numeric(c)
    return F.when(d == F.lit(SURVEY_MISSING_SENTINEL), F.lit(None).cast("double")).otherwise(d)


def decode_codes(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their labels; unknown codes pass through unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), _col(c))


def split_measure_year(name: Column | str) -> tuple[Column, Column]:
    """``<measure><yyyy>`` to (measure, year): the last four digits are the year."""
    pattern = r"^(.*?)(\d{4})$"
    return (
        F.regexp_extract(_col(name), pattern, 1),
        F.regexp_extract(_col(name), pattern, 2).cast("int"),
    )


def month_label_to_date(label: Column | str) -> Column:
    """``mon_yy`` or ``Mon-yy`` labels to the first day of the month.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx. Anything else is null.
    """
    text = F.lower(_col(label))
    parts = F.regexp_extract(text, r"^([a-z]{3})[_\- ](\d{2})$", 1)
    yy = F.regexp_extract(text, r"^([a-z]{3})[_\- ](\d{2})$", 2)
    months = F.create_map(
        *[
            F.lit(x)
            for kv in zip(
                ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
                range(1, 13),
            )
            for x in kv
        ]
    )
    month = F.try_element_at(months, parts)
    yy_int = F.when(yy != "", yy.cast("int"))
    year = F.when(yy_int >= 69, yy_int + 1900).otherwise(yy_int + 2000)
    return F.when(month.isNotNull() & yy_int.isNotNull(), F.make_date(year, month, F.lit(1)))


def quarter_label(period: Column | str) -> Column:
    """A quarter label with every blank removed, for example ``2020 Q1`` to ``2020Q1``."""
    return F.regexp_replace(_col(period), r"\s+", "")


def quarter_end_date(period: Column | str) -> Column:
    """``YYYY Qn`` (blanks optional) to the last day of that quarter; null if it does not parse."""
    label = quarter_label(period)
    pattern = r"^(\d{4})[Qq]([1-4])$"
    y = F.regexp_extract(label, pattern, 1)
    q = F.regexp_extract(label, pattern, 2)
    return F.when(y != "", F.last_day(F.make_date(y.cast("int"), q.cast("int") * 3, F.lit(1))))


def period_code_to_month(code: Column | str) -> Column:
    """Labor-series period codes ``M01``..``M12`` to the month name; other codes give null."""
    m = F.regexp_extract(_col(code), r"^M(0[1-9]|1[0-2])$", 1)
    return F.when(m != "", F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMMM"))


# Survey estimate codes: a table id of letters and digits, an underscore, three or four digits and 'E'.
ESTIMATE_CODE_PATTERN = r"^[A-Za-z0-9]+_\d{3,4}E$"


def variable_table_group(code: Column | str) -> Column:
    """The table group of a survey variable: its code before the first underscore."""
    return F.substring_index(_col(code), "_", 1)


def is_estimate_code(code: Column | str) -> Column:
    """True for a survey estimate code: letters and digits, an underscore, three or four digits and 'E'."""
    return _col(code).rlike(ESTIMATE_CODE_PATTERN)


def half_even_count(n: Column | str, fraction: float) -> Column:
    """``round(n * fraction)`` with ties to the even integer, as an int."""
    return F.bround(_col(n).cast("double") * F.lit(fraction), 0).cast("int")


def list_literal_items(c: Column | str, encoding: str | None = None) -> Column:
    """Items of a list literal such as ``['06037', '06059']`` as an array of strings.

    Single or double quotes are accepted; ``encoding`` first decodes a binary
    payload (for example ``'UTF-8'``). Text that is not a list gives null.
    Expand the result with ``posexplode`` to get one row per item.
    """
    text = F.decode(_col(c), encoding) if encoding else _col(c)
    return F.from_json(text, "array<string>", {"allowSingleQuotes": "true"})
