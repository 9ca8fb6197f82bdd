"""Scans of the landed input tables.

Every input is one Parquet dataset per table under a data folder
(``<data_dir>/<table>.parquet``). Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The raw inputs this library reads, by table name.
INPUT_TABLES = (
    "state_codes",
    "survey_catalog",
    "county_metro_map",
    "population_estimates",
    "survey_payloads",
    "employment_annual",
    "building_permits",
    "rent_monthly_wide",
    "rent_quarterly",
    "macro_series",
    "series_catalog",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_typed_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Load a stored table with a declared schema, so codes stay text with their leading zeros."""
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def select_by_catalog(
    df: DataFrame,
    catalog: DataFrame,
    key_cols: Sequence[str],
    years: Sequence[int] | None = None,
    year_col: str = "year",
) -> DataFrame:
    """Rows of ``df`` whose key is listed in ``catalog`` and, if given, whose year is listed.

    The year list is a plain filter that reaches the scan (and prunes year
    partitions); the catalog is a semi join, so only the rows of listed
    variables or series are read further.
    """
    rows = df if years is None else df.where(F.col(year_col).isin(list(years)))
    return rows.join(catalog.select(*key_cols).distinct(), list(key_cols), "left_semi")


# Nested layout of a labor-statistics series response: Results.series[].data[].
LABOR_SERIES_SCHEMA = StructType(
    [
        StructField(
            "Results",
            StructType(
                [
                    StructField(
                        "series",
                        ArrayType(
                            StructType(
                                [
                                    StructField("seriesID", StringType()),
                                    StructField(
                                        "data",
                                        ArrayType(
                                            StructType(
                                                [
                                                    StructField("year", StringType()),
                                                    StructField("period", StringType()),
                                                    StructField("periodName", StringType()),
                                                    StructField("value", StringType()),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def flatten_labor_series(responses: DataFrame) -> DataFrame:
    """(series_id, year, period, value) rows from parsed series responses; unparsable values become null."""
    series = responses.select(F.explode("Results.series").alias("s"))
    points = series.select(F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("d"))
    return points.select(
        "series_id",
        F.col("d.year").try_cast("int").alias("year"),
        F.col("d.period").alias("period"),
        F.col("d.value").try_cast("double").alias("value"),
    )


def scan_labor_series(spark: SparkSession, path: str) -> DataFrame:
    """Landed series responses (one JSON document per file) flattened to one row per series and period."""
    return flatten_labor_series(spark.read.schema(LABOR_SERIES_SCHEMA).option("multiLine", True).json(path))


# Key columns of the metro business-patterns file; every other column without a noise-flag suffix is a count.
BUSINESS_PATTERN_KEYS = ("msa", "naics")


def scan_business_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Metro-by-industry establishment file: keys and noise flags as text, counts as numbers.

    The file is read as text so codes keep their leading zeros. Count cells
    holding a marker such as ``N`` (not available) become null. Names are
    lower case, with ``<`` spelled ``lt`` (``N<5`` becomes ``n_lt5``).
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    out = []
    for c in raw.columns:
        name = c.strip().lower().replace("<", "_lt")
        col = F.col(f"`{c}`")
        if name in BUSINESS_PATTERN_KEYS or name.endswith("_nf"):
            out.append(F.trim(col).alias(name))
        else:
            out.append(F.trim(col).try_cast("long").alias(name))
    return raw.select(*out)


# Columns of the annual employment file, in file order, with their types. Codes are text; counts and
# wages are whole numbers; location quotients and percentage changes are decimals.
EMPLOYMENT_CSV_SCHEMA = (
    "area_fips string, own_code string, industry_code string, agglvl_code string, size_code string, "
    "year int, qtr string, disclosure_code string, "
    "annual_avg_estabs bigint, annual_avg_emplvl bigint, total_annual_wages bigint, taxable_annual_wages bigint, "
    "annual_contributions bigint, annual_avg_wkly_wage bigint, avg_annual_pay bigint, "
    "lq_disclosure_code string, lq_annual_avg_estabs double, lq_annual_avg_emplvl double, "
    "lq_total_annual_wages double, lq_taxable_annual_wages double, lq_annual_contributions double, "
    "lq_annual_avg_wkly_wage double, lq_avg_annual_pay double, "
    "oty_disclosure_code string, oty_annual_avg_estabs_chg bigint, oty_annual_avg_estabs_pct_chg double, "
    "oty_annual_avg_emplvl_chg bigint, oty_annual_avg_emplvl_pct_chg double, "
    "oty_total_annual_wages_chg bigint, oty_total_annual_wages_pct_chg double, "
    "oty_taxable_annual_wages_chg bigint, oty_taxable_annual_wages_pct_chg double, "
    "oty_annual_contributions_chg bigint, oty_annual_contributions_pct_chg double, "
    "oty_annual_avg_wkly_wage_chg bigint, oty_annual_avg_wkly_wage_pct_chg double, "
    "oty_avg_annual_pay_chg bigint, oty_avg_annual_pay_pct_chg double"
)


def scan_employment_csv(
    spark: SparkSession,
    path: str,
    area: str | None = None,
    size: str | None = None,
) -> DataFrame:
    """Landed annual employment CSV files (quoted, with a header) under ``path``, typed by the declared schema.

    One scan covers any number of yearly or per-industry files; folders
    named like ``year=2018`` are pruned by filters on ``year``. ``area``
    keeps one area (codes are upper case) and ``size`` one establishment-size
    slice (first quarter only, as that slice is published); both are
    filters pushed to the reader.
    """
    df = spark.read.schema(EMPLOYMENT_CSV_SCHEMA).option("header", True).option("quote", '"').csv(path)
    if area is not None:
        df = df.where(F.col("area_fips") == area.upper())
    if size is not None:
        df = df.where((F.col("size_code") == size) & (F.col("qtr") == "1"))
    return df


_POPULATION_COUNT = r"^[a-z_]+\d{4}$|^census2010pop$|^estimatesbase2010$"


def scan_population_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The wide population file as published (Latin-1 CSV with a header): codes as text, counts as numbers.

    Every column is read as text first, so state, county and metro codes keep
    their leading zeros; names are lower-cased, and the base counts and
    ``<measure><yyyy>`` columns become whole numbers (an empty cell is null).
    The same reader serves the county file and the metro file, whose area
    codes (metro, division, county) stay text as well.
    """
    import re

    raw = spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False).csv(path)
    out = []
    for c in raw.columns:
        name = c.strip().lower()
        col = F.col(f"`{c}`")
        out.append((col.try_cast("long") if re.match(_POPULATION_COUNT, name) else col).alias(name))
    return raw.select(*out)


def scan_json_records(spark: SparkSession, path: str, schema: StructType | str, record_path: str) -> DataFrame:
    """One row per record of an array nested in landed JSON documents (one document per file).

    ``schema`` declares the documents (so nothing is inferred from data) and
    ``record_path`` is the dotted path to an array of structs, for example
    ``"Results.Data"`` for regional GDP responses. The record fields become
    the columns; typing them further is left to the caller.
    """
    docs = spark.read.schema(schema).option("multiLine", True).json(path)
    return docs.select(F.inline(F.col(record_path)))
