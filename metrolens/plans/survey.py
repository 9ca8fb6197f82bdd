"""Household survey: fetched JSON matrices to long rows, county reports and metro summaries.

Each fetched payload holds one variable for one vintage and every county, as
a JSON matrix whose first row is a header. The newest fetch of each variable
and vintage wins; it is chosen on the small metadata columns, and only the
winning payloads are parsed, so bodies of superseded fetches are never
shuffled or exploded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import (
    county_key,
    is_estimate_code,
    safe_change,
    safe_ratio,
    survey_value,
    variable_table_group,
)
from metrolens.operators.timeseries import latest_row, nth_latest_change
from metrolens.plans.geography import county_metros, load_crosswalk
from metrolens.sources import read_table, write_and_reload

# Survey variables behind the metro summary columns.
METRO_MEANS = {
    "households": "B11001_001E",
    "household_size": "B25010_001E",
    "median_income": "B19013_001E",
    "median_age": "B01002_001E",
    "occupied_units": "B25003_001E",
    "bachelors": "B15003_022E",
    "masters": "B15003_023E",
}
INCOME = "B19013_001E"
HOUSEHOLDS = "B11001_001E"

# Default ratio spec: name -> [numerator, denominator, operation].
DEFAULT_RATIOS = {
    "renter_share": ["B25003_003E", "B25003_001E", "divide"],
    "bachelors_share": ["B15003_022E", "B01003_001E", "divide"],
}
SUPPORTED_OPERATIONS = {"divide"}


def latest_fetches(payloads: DataFrame) -> DataFrame:
    """Payload rows that are the newest fetch (latest fetched_at, then larger fetch_id) of their variable and year.

    The choice is made on metadata only; the winners (one per variable and
    vintage) feed a semi join, which Spark broadcasts when their measured
    size is under its broadcast threshold.
    """
    winners = (
        payloads.select("fetch_id", "variable", "year", "fetched_at")
        .groupBy("variable", "year")
        .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
        .select("fetch_id")
    )
    return payloads.join(winners, "fetch_id", "left_semi")


def parse_payloads(payloads: DataFrame, keep: Sequence[str] = (), with_header: bool = False) -> DataFrame:
    """One row per data row of each payload: (geo_id, year, variable, name, value).

    With ``with_header`` the header row is kept as well, with a null
    ``geo_id``, so that a payload without data rows still leaves a trace.
    """
    # The outer form keeps a row for a body without any array.
    explode = F.posexplode_outer if with_header else F.posexplode
    cells = payloads.select(
        "variable",
        F.col("year").cast("int").alias("year"),
        *keep,
        explode(F.from_json("body", "array<array<string>>")).alias("_pos", "_row"),
    )
    if with_header:
        cells = cells.withColumn("_row", F.when(F.col("_pos") > 0, F.col("_row")))
    else:
        cells = cells.where(F.col("_pos") > 0)
    return cells.select(
        county_key(F.col("_row")[2], F.col("_row")[3]).alias("geo_id"),
        "year",
        "variable",
        F.col("_row")[0].alias("name"),
        survey_value(F.col("_row")[1]).alias("value"),
        *keep,
    )


def survey_rows(payloads: DataFrame) -> DataFrame:
    """Long survey rows from the newest fetch of each variable and vintage."""
    return parse_payloads(latest_fetches(payloads))


# Column layout of the county survey report: population, households, household size, income, age,
# occupied and renter-occupied units, bachelor's and master's degrees, gross rent.
REPORT_LAYOUT = [
    "B01003_001E",
    "B11001_001E",
    "B25010_001E",
    "B19013_001E",
    "B01002_001E",
    "B25003_001E",
    "B25003_003E",
    "B15003_022E",
    "B15003_023E",
    "B25064_001E",
]


def catalog_variables(survey_catalog: DataFrame) -> list[str]:
    """Variable codes of the catalog (a small, fixed metadata table) in report order.

    Variables of the standard layout come first in layout order, any others
    follow sorted by code, so the column order never depends on file order.
    """
    codes = {r[0] for r in survey_catalog.select("variable").distinct().collect()}
    known = [v for v in REPORT_LAYOUT if v in codes]
    return known + sorted(codes - set(known))


def report_table(long: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row per county and year, one lower-case column per variable."""
    rows = long.where(F.col("variable").isin(list(variables)))
    return rows.groupBy("geo_id", "year").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v.lower()) for v in variables]
    )


def metro_means(long: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Unweighted county means of the metro survey variables per metro and year."""
    members = county_metros(crosswalk).withColumnRenamed("county_fips", "geo_id")
    joined = long.join(members, "geo_id")
    return joined.groupBy("cbsa", "year").agg(
        *[F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(name) for name, v in METRO_MEANS.items()]
    )


def weighted_income_table(long: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Household-weighted mean of county median income per metro and year, over counties with both values."""
    pairs = (
        long.where(F.col("variable").isin(INCOME, HOUSEHOLDS))
        .groupBy("geo_id", "year")
        .agg(
            F.max(F.when(F.col("variable") == INCOME, F.col("value"))).alias("_income"),
            F.max(F.when(F.col("variable") == HOUSEHOLDS, F.col("value"))).alias("_households"),
        )
        .where(F.col("_income").isNotNull() & F.col("_households").isNotNull())
    )
    members = county_metros(crosswalk).withColumnRenamed("county_fips", "geo_id")
    return (
        pairs.join(members, "geo_id")
        .groupBy("cbsa", "year")
        .agg(F.sum(F.col("_income") * F.col("_households")).alias("_weighted"), F.sum("_households").alias("households"))
        .select("cbsa", "year", safe_ratio("_weighted", "households").alias("income"), "households")
    )


def variable_labels(survey_catalog: DataFrame) -> DataFrame:
    """``universe, title(code)``; the title loses '(Dollars)' and is blank when it repeats the universe."""
    u = F.trim(F.col("universe"))
    t = F.replace(F.trim(F.col("table_title")), F.lit("(Dollars)"), F.lit(""))
    t = F.when(t == u, F.lit("")).otherwise(t)
    label = F.concat(u, F.lit(", "), t, F.lit("("), F.col("variable"), F.lit(")"))
    return survey_catalog.select(
        "variable", F.when(is_estimate_code("variable"), label).otherwise(F.col("variable")).alias("label")
    )


def incomplete_groups(payloads: DataFrame, survey_catalog: DataFrame) -> DataFrame:
    """Per vintage, catalog variables of table groups with at least one variable missing that vintage."""
    vintages = payloads.agg(F.sort_array(F.collect_set("year"))).scalar()
    grid = survey_catalog.select(
        "variable", variable_table_group("variable").alias("table_group"), F.explode(vintages).alias("year")
    )
    present = payloads.select("variable", "year").distinct().withColumn("_present", F.lit(True))
    flagged = grid.join(present, ["variable", "year"], "left").withColumn("missing", F.col("_present").isNull())
    w = Window.partitionBy("year", "table_group")
    return (
        flagged.withColumn("_any", F.max(F.col("missing").cast("int")).over(w))
        .where(F.col("_any") == 1)
        .select(F.col("year").cast("int"), "variable", "table_group", "missing")
    )


def validate_ratio_spec(spec: Mapping[str, Sequence[str]]) -> None:
    """Reject a spec entry that is not ``[numerator, denominator, 'divide']`` with non-empty fields."""
    for name, entry in spec.items():
        if not name or entry is None or len(entry) != 3 or any(not x for x in entry):
            raise ValueError(f"ratio {name!r} needs a numerator, a denominator and an operation: {entry!r}")
        if entry[2] not in SUPPORTED_OPERATIONS:
            raise ValueError(f"ratio {name!r} has unsupported operation {entry[2]!r}")


def ratio_rows(long: DataFrame, spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per county, year and spec ratio where either of its variables has a row; the spec is validated first."""
    validate_ratio_spec(spec)
    needed = sorted({v for entry in spec.values() for v in entry[:2]})
    aggs = []
    for v in needed:
        aggs += [
            F.max(F.when(F.col("variable") == v, F.col("value"))).alias(f"v_{v}"),
            F.max(F.when(F.col("variable") == v, F.lit(1))).alias(f"p_{v}"),
        ]
    wide = long.where(F.col("variable").isin(needed)).groupBy("geo_id", "year").agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("ratio"),
            F.coalesce(F.col(f"p_{num}"), F.col(f"p_{den}")).alias("_present"),
            safe_ratio(f"v_{num}", f"v_{den}").alias("value"),
        )
        for name, (num, den, _) in spec.items()
    ]
    return (
        wide.select("geo_id", "year", F.inline(F.array(*structs)))
        .where(F.col("_present").isNotNull())
        .select("geo_id", "year", "ratio", "value")
    )


def vintage_delta_table(long: DataFrame, start: int = 2010, end: int = 2019) -> DataFrame:
    """Per county and variable, values in the ``start`` and ``end`` vintages and their relative change."""
    rows = long.where(F.col("year").isin(start, end))
    wide = rows.groupBy("geo_id", "variable").agg(
        F.max(F.when(F.col("year") == start, F.col("value"))).alias("start_value"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias("end_value"),
    )
    return wide.withColumn("delta", safe_change("end_value", "start_value"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_rows(read_table(spark, data_dir, "survey_payloads"))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    variables = catalog_variables(read_table(spark, data_dir, "survey_catalog"))
    return report_table(_long(spark, data_dir), variables)


def _metro_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return metro_means(_long(spark, data_dir), load_crosswalk(spark, data_dir, ["cbsa"]))


def survey_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched survey matrices as (county, year, variable) rows from the newest fetch, written as a table."""
    return write_and_reload(spark, _long(spark, data_dir), "survey")


def survey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county and year with a column per catalog variable."""
    return _report(spark, data_dir)


def metro_survey_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted county means of seven survey variables per metro and year."""
    return _metro_means(spark, data_dir)


def weighted_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted mean of county median income per metro and year."""
    return weighted_income_table(_long(spark, data_dir), load_crosswalk(spark, data_dir, ["cbsa"]))


def latest_metro_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cbsa, income): mean county income in each metro's latest year with a value."""
    rows = _metro_means(spark, data_dir).where(F.col("median_income").isNotNull())
    return latest_row(rows, ["cbsa"], "year", ["median_income"]).select("cbsa", F.col("median_income").alias("income"))


def metro_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metro income against the fifth-latest year with a value."""
    rows = _metro_means(spark, data_dir).where(F.col("median_income").isNotNull()).select(
        "cbsa", "year", F.col("median_income").alias("income")
    )
    return nth_latest_change(rows, ["cbsa"], "year", "income", 4)


def label_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label for every catalog variable."""
    return variable_labels(read_table(spark, data_dir, "survey_catalog"))


def missing_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog variables of table groups that are incomplete in a vintage."""
    return incomplete_groups(read_table(spark, data_dir, "survey_payloads"), read_table(spark, data_dir, "survey_catalog"))


def derived_ratios(
    spark: SparkSession, data_dir: str, spec: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Spec-defined ratio columns per county and year; bad specs are rejected before any work."""
    spec = DEFAULT_RATIOS if spec is None else spec
    validate_ratio_spec(spec)
    return ratio_rows(_long(spark, data_dir), spec)


def vintage_deltas(spark: SparkSession, data_dir: str, start: int = 2010, end: int = 2019) -> DataFrame:
    """Relative change of every county variable between two vintages, matched on the county."""
    return vintage_delta_table(_long(spark, data_dir), start, end)


def survey_with_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer alignment of the county survey report with county employment totals."""
    from metrolens.plans.employment import county_totals, clean_employment
    from metrolens.plans.geography import population_county_codes

    report = _report(spark, data_dir).select(
        F.col("geo_id").alias("county_fips"),
        "year",
        F.col(INCOME.lower()).alias("median_income"),
        F.col(HOUSEHOLDS.lower()).alias("households"),
    )
    codes = population_county_codes(read_table(spark, data_dir, "population_estimates"))
    emp = county_totals(clean_employment(read_table(spark, data_dir, "employment_annual")), codes).select(
        "county_fips", "year", "annual_avg_emplvl", "avg_annual_pay"
    )
    return report.join(emp, ["county_fips", "year"], "full").select(
        "county_fips", "year", "median_income", "households", "annual_avg_emplvl", "avg_annual_pay"
    )
