"""Building permits and the two rent feeds: ingest, latest values, trends and affordability.

Permits are one row per metro and month, so a metro's whole history is a
bounded group (a few hundred months). The monthly rent export is wide (a
column per month) and is melted with a narrow generator; the quarterly feed's
labels become quarter-end dates. "Latest" always means the largest date,
never a row's position in a file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import (
    month_label_to_date,
    quarter_end_date,
    quarter_label,
    safe_change,
    safe_ratio,
)
from metrolens.operators.timeseries import latest_row
from metrolens.plans.geography import list_metros, load_crosswalk, metro_division_codes
from metrolens.sources import read_table, write_and_reload

PERMIT_UNITS = ["units_total", "units_1", "units_2", "units_3_4", "units_5plus"]
# Sheet names of the monthly export and the metric each one carries.
SHEET_METRICS = {"Effective Rents": "rent", "Occupancy": "occupancy"}
_MONTH_COLUMN = r"^[a-z]{3}_\d{2}$"


# --- permits --------------------------------------------------------------------------


def merge_permit_months(building_permits: DataFrame) -> DataFrame:
    """One row per metro and month; a repeated month keeps the non-null multifamily count.

    Repeated months are merged where they are read, before any row is shuffled.
    """
    return building_permits.groupBy("cbsa", "period").agg(
        F.max("units_total").alias("units_total"),
        F.max("units_1").alias("units_1"),
        F.max("units_2").alias("units_2"),
        F.max("units_3_4").alias("units_3_4"),
        F.max("units_5_or_more").alias("units_5plus"),
    )


def permits_per_year(monthly: DataFrame) -> DataFrame:
    """Permits per metro and calendar year: each units column summed over months, with the months present."""
    return monthly.groupBy("cbsa", F.year("period").alias("year")).agg(
        *[F.sum(c).cast("long").alias(c) for c in PERMIT_UNITS], F.count("*").alias("months")
    )


def latest_year_permits(yearly: DataFrame) -> DataFrame:
    """Yearly rows of the largest year in the whole table (a scalar subquery, no join)."""
    latest = yearly.agg(F.max("year")).scalar()
    return yearly.where(F.col("year") == latest).select("cbsa", "year", *PERMIT_UNITS, "months")


def recent_average(yearly: DataFrame, years: int = 6) -> DataFrame:
    """Mean annual totals over the ``years`` years ending the year before the latest."""
    m = yearly.agg(F.max("year") - 1).scalar()
    window = yearly.where(F.col("year").between(m - years + 1, m))
    return window.groupBy("cbsa").agg(
        F.count("*").alias("years"),
        F.avg("units_total").alias("avg_units_total"),
        F.avg("units_5plus").alias("avg_units_5plus"),
    )


def multifamily_trend(monthly: DataFrame, lookback: int = 36) -> DataFrame:
    """Annualised 5+ unit permits over the latest ``lookback`` months and over the months before them."""
    w = Window.partitionBy("cbsa").orderBy(F.desc("period"))
    numbered = monthly.withColumn("_rn", F.row_number().over(w))
    return numbered.groupBy("cbsa").agg(
        F.count("*").alias("months"),
        (F.avg(F.when(F.col("_rn") <= lookback, F.col("units_5plus"))) * 12).alias("recent"),
        (F.avg(F.when(F.col("_rn") > lookback, F.col("units_5plus"))) * 12).alias("history"),
    )


# --- monthly rent feed ----------------------------------------------------------------


def melt_monthly_feed(rent_monthly_wide: DataFrame) -> DataFrame:
    """(market_id, metric, date, value) for every non-empty month cell, repeated rows once."""
    import re

    months = [c for c in rent_monthly_wide.columns if re.match(_MONTH_COLUMN, c)]
    metric = F.create_map(*[F.lit(x) for kv in SHEET_METRICS.items() for x in kv])
    rows = rent_monthly_wide.dropDuplicates(["market_id", "sheet"])
    long = rows.select(
        "market_id",
        F.try_element_at(metric, F.col("sheet")).alias("metric"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in months])),
    )
    return long.where(F.col("value").isNotNull() & F.col("metric").isNotNull()).select(
        "market_id", "metric", month_label_to_date("label").alias("date"), "value"
    )


def latest_monthly(long: DataFrame) -> DataFrame:
    """Each market's value of each metric at its latest month with a value."""
    return latest_row(long, ["market_id", "metric"], "date", ["value"])


def rent_growth(long: DataFrame, months: int = 12) -> DataFrame:
    """Rent at each market's latest month against the same market ``months`` calendar months earlier."""
    rent = long.where(F.col("metric") == "rent")
    w = Window.partitionBy("market_id")
    with_latest = rent.withColumn("_d", F.max("date").over(w))
    return with_latest.groupBy("market_id").agg(
        F.max("_d").alias("date"),
        F.max(F.when(F.col("date") == F.col("_d"), F.col("value"))).alias("rent"),
        F.max(F.when(F.col("date") == F.add_months(F.col("_d"), -months), F.col("value"))).alias("_base"),
    ).select("market_id", "date", "rent", safe_change("rent", "_base").alias("growth"))


def rent_with_fallback(long: DataFrame, county_metro_map: DataFrame) -> DataFrame:
    """Latest metro rent, else the mean of its divisions' latest rents when every division has one."""
    latest = latest_monthly(long).where(F.col("metric") == "rent").select("market_id", F.col("value").alias("rent"))
    metros = list_metros(county_metro_map).select("cbsa")
    direct = latest.withColumnRenamed("market_id", "cbsa").withColumnRenamed("rent", "_direct")
    divisions = (
        metro_division_codes(county_metro_map)
        .join(latest.withColumnRenamed("market_id", "division"), "division", "left")
        .groupBy("cbsa")
        .agg(F.count("*").alias("_n"), F.count("rent").alias("_with"), F.avg("rent").alias("_mean"))
    )
    fallback = F.when((F.col("_n") > 0) & (F.col("_with") == F.col("_n")), F.col("_mean"))
    joined = metros.join(direct, "cbsa", "left").join(divisions, "cbsa", "left")
    return joined.select(
        "cbsa",
        F.coalesce(F.col("_direct"), fallback).alias("rent"),
        F.when(F.col("_direct").isNotNull(), F.lit("metro"))
        .when(fallback.isNotNull(), F.lit("divisions"))
        .alias("source"),
    )


# --- quarterly rent feed --------------------------------------------------------------


def clean_quarterly_feed(rent_quarterly: DataFrame) -> DataFrame:
    """One row per metro and quarter end; repeated rows once, measures as given."""
    typed = rent_quarterly.select(
        F.col("cbsa_code").alias("cbsa"),
        quarter_end_date("period").alias("as_of_date"),
        quarter_label("period").alias("period_label"),
        F.col("market_effective_rent_unit").alias("rent"),
        F.col("occupancy_rate").alias("occupancy"),
        F.col("market_effective_rent_growth_12_mo").alias("rent_growth_12m"),
        F.col("median_household_income").alias("median_income"),
        F.col("cap_rate"),
    )
    fields = ["period_label", "rent", "occupancy", "rent_growth_12m", "median_income", "cap_rate"]
    return (
        typed.groupBy("cbsa", "as_of_date")
        .agg(F.min(F.struct(*fields)).alias("_row"))
        .select("cbsa", "as_of_date", *[F.col("_row")[c].alias(c) for c in fields])
    )


def latest_quarter(clean: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each metro's rent, occupancy and reported growth from its latest quarter (optionally on or before ``as_of``), nulls kept."""
    rows = clean if as_of is None else clean.where(F.col("as_of_date") <= F.lit(as_of).cast("date"))
    return latest_row(rows, ["cbsa"], "as_of_date", ["rent", "occupancy", "rent_growth_12m"])


def annual_feed(clean: DataFrame) -> DataFrame:
    """Each metro's feed row with the latest quarter end of every calendar year."""
    keyed = clean.withColumn("year", F.year("as_of_date"))
    return latest_row(keyed, ["cbsa", "year"], "as_of_date", ["rent_growth_12m", "median_income", "cap_rate"])


def income_changes(clean: DataFrame, as_of_year: int = 2019, horizons: Sequence[int] = (3, 5, 10)) -> DataFrame:
    """Feed median income in ``as_of_year`` against each horizon's earlier year, with relative changes."""
    annual = annual_feed(clean)
    aggs = [F.max(F.when(F.col("year") == as_of_year, F.col("median_income"))).alias("income")]
    aggs += [F.max(F.when(F.col("year") == as_of_year - h, F.col("median_income"))).alias(f"income_{h}") for h in horizons]
    wide = annual.groupBy("cbsa").agg(*aggs)
    return wide.select(
        "cbsa", "income", *[f"income_{h}" for h in horizons], *[safe_change("income", f"income_{h}").alias(f"change_{h}") for h in horizons]
    )


def pearson(y: str, x: str):
    """Pearson correlation over rows where both are non-null; null when constant or fewer than two rows."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def rent_correlation_table(
    clean: DataFrame, metro_population_growth: DataFrame, first_year: int = 2011, last_year: int = 2019
) -> DataFrame:
    """Per metro, Pearson correlations of annual rent growth with population growth, income and cap rate over the year range."""
    annual = annual_feed(clean)
    in_range = F.col("year").between(first_year, last_year)
    joined = annual.join(metro_population_growth, ["cbsa", "year"], "left")
    g = F.col("rent_growth_12m")
    return joined.groupBy("cbsa").agg(
        pearson(F.when(in_range, g), F.when(in_range, F.col("population_growth"))).alias("corr_population"),
        pearson(F.when(in_range, g), F.when(in_range, F.col("median_income"))).alias("corr_income"),
        pearson(F.when(in_range, g), F.when(in_range, F.col("cap_rate"))).alias("corr_cap_rate"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _monthly_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_permit_months(read_table(spark, data_dir, "building_permits"))


def _rent_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_monthly_feed(read_table(spark, data_dir, "rent_monthly_wide"))


def _quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quarterly_feed(read_table(spark, data_dir, "rent_quarterly"))


def permits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly permits per metro with repeated months merged, written as a table."""
    out = _monthly_permits(spark, data_dir).select("cbsa", "period", *PERMIT_UNITS)
    return write_and_reload(spark, out, "permits")


def permits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits per metro and calendar year, with the number of months present."""
    return permits_per_year(_monthly_permits(spark, data_dir))


def permits_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly permits of the latest year present anywhere in the table."""
    return latest_year_permits(permits_per_year(_monthly_permits(spark, data_dir)))


def permits_recent_average(spark: SparkSession, data_dir: str, years: int = 6) -> DataFrame:
    """Mean annual permits over the years ending the year before the latest."""
    return recent_average(permits_per_year(_monthly_permits(spark, data_dir)), years)


def permit_trend(spark: SparkSession, data_dir: str, lookback: int = 36) -> DataFrame:
    """Annualised multifamily permits, recent months against the history before them."""
    return multifamily_trend(_monthly_permits(spark, data_dir), lookback)


def attach_metro_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with their metro's latest-year permits (inner join)."""
    latest = latest_year_permits(permits_per_year(_monthly_permits(spark, data_dir)))
    cw = load_crosswalk(spark, data_dir, ["cbsa"]).where(F.col("cbsa").isNotNull()).select("county_fips", "cbsa")
    return cw.join(latest, "cbsa").select("county_fips", "cbsa", "year", "units_total", "units_5plus")


def monthly_rent_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly rent export melted to (market, metric, month, value), written as a table."""
    return write_and_reload(spark, _rent_long(spark, data_dir), "rent_monthly")


def latest_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's rent and occupancy at its latest non-empty month."""
    return latest_monthly(_rent_long(spark, data_dir))


def monthly_rent_growth(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Rent growth over ``months`` calendar months at each market's latest month."""
    return rent_growth(_rent_long(spark, data_dir), months)


def quarterly_rent_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly rent feed with quarter-end dates, repeated rows removed."""
    return _quarterly(spark, data_dir).select(
        "cbsa", "as_of_date", "period_label", "rent", "occupancy", "rent_growth_12m", "median_income", "cap_rate"
    )


def latest_quarterly_values(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rent, occupancy and reported growth from each metro's latest quarter, nulls kept."""
    return latest_quarter(_quarterly(spark, data_dir), as_of)


def latest_rent_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest monthly rent per metro, else the mean of its divisions' rents when all have one."""
    return rent_with_fallback(_rent_long(spark, data_dir), read_table(spark, data_dir, "county_metro_map"))


def income_horizon_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed median income in 2019 against 3, 5 and 10 years earlier."""
    return income_changes(_quarterly(spark, data_dir))


def rent_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metro over 2011-2019: correlation of rent growth with population growth, income and cap rate."""
    from metrolens.plans.population import metro_panel
    from metrolens.operators.timeseries import calendar_change

    mpanel = metro_panel(read_table(spark, data_dir, "population_estimates"), load_crosswalk(spark, data_dir, ["cbsa"]))
    growth = mpanel.where(F.col("population_counties") > 0).select(
        "cbsa", "year", calendar_change("population", ["cbsa"], "year").alias("population_growth")
    )
    return rent_correlation_table(_quarterly(spark, data_dir), growth)


def rent_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the two feeds' latest rents as a share of monthly median household income."""
    from metrolens.plans.survey import latest_metro_income

    cmm = read_table(spark, data_dir, "county_metro_map")
    monthly = rent_with_fallback(_rent_long(spark, data_dir), cmm).select("cbsa", F.col("rent").alias("rent_monthly"))
    quarterly = latest_quarter(_quarterly(spark, data_dir)).select("cbsa", F.col("rent").alias("rent_quarterly"))
    income = latest_metro_income(spark, data_dir)
    metros = list_metros(cmm).select("cbsa")
    joined = metros.join(monthly, "cbsa", "left").join(quarterly, "cbsa", "left").join(income, "cbsa", "left")
    mean_rent = (F.col("rent_monthly") + F.col("rent_quarterly")) / 2
    return joined.select(
        "cbsa", "rent_monthly", "rent_quarterly", "income",
        safe_ratio(mean_rent, F.col("income") / 12).alias("affordability"),
    )
