"""Landed responses and files of outside publishers as typed tables: labor series, metro GDP, establishments, metro population."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import coerce_numeric, decode_codes, safe_ratio
from metrolens.operators.timeseries import calendar_change
from metrolens.plans.geography import METRO_AREA, MICRO_AREA, load_crosswalk
from metrolens.plans.population import metro_panel, metro_population_long, to_long
from metrolens.sources import read_table, write_and_reload

MONTHS = {
    "M01": "January",
    "M02": "February",
    "M03": "March",
    "M04": "April",
    "M05": "May",
    "M06": "June",
    "M07": "July",
    "M08": "August",
    "M09": "September",
    "M10": "October",
    "M11": "November",
    "M12": "December",
}
# How much noise the publisher added to a cell.
NOISE_LEVELS = {"G": "low", "H": "medium", "J": "high"}
# Establishments by number of employees; the last four divide the one before them.
SIZE_CLASSES = [
    "n_lt5", "n5_9", "n10_19", "n20_49", "n50_99", "n100_249", "n250_499", "n500_999", "n1000",
    "n1000_1", "n1000_2", "n1000_3", "n1000_4",
]
_LABOR_BODY = "Results struct<series: array<struct<seriesID: string, data: array<struct<year: string, period: string, value: string>>>>>"
_GDP_BODY = "Results struct<Data: array<struct<GeoFips: string, TimePeriod: string, UNIT_MULT: string, DataValue: string>>>"


def flatten_labor_responses(payloads: DataFrame) -> DataFrame:
    """One row per series, year and period: the value fetched last, null where its text is no number."""
    version = ["fetched_at", "response_id"]
    parsed = payloads.select(*version, F.from_json("body", _LABOR_BODY)["Results"]["series"].alias("series"))
    series = parsed.select(*version, F.posexplode("series").alias("at", "s"))
    points = series.select(*version, "at", F.col("s.seriesID").alias("series_id"), F.posexplode("s.data").alias("place", "d"))
    keyed = points.select(
        "series_id",
        F.col("d.year").try_cast("int").alias("year"),
        F.col("d.period").alias("period"),
        # A struct keeps a null text, which max_by would otherwise pass over.
        F.struct(F.col("d.value").alias("text")).alias("value"),
        F.struct(*version, "at", "place").alias("version"),
    )
    month = F.try_element_at(F.create_map(*[F.lit(x) for pair in MONTHS.items() for x in pair]), F.col("period"))
    return (
        keyed.groupBy("series_id", "year", "period")
        .agg(F.max_by("value", "version")["text"].alias("text"))
        .select("series_id", "year", "period", month.alias("month"), coerce_numeric("text").alias("value"))
    )


def gdp_records(payloads: DataFrame) -> DataFrame:
    """(cbsa, year, gdp in dollars) from the latest record of each metro and year; a missing value stays null."""
    version = ["fetched_at", "response_id"]
    parsed = payloads.select(*version, F.posexplode(F.from_json("body", _GDP_BODY)["Results"]["Data"]).alias("place", "r"))
    latest = parsed.groupBy(F.col("r.GeoFips").alias("cbsa"), F.col("r.TimePeriod").try_cast("int").alias("year")).agg(
        F.max_by("r", F.struct(*version, "place")).alias("r")
    )
    amount = coerce_numeric(F.replace(F.col("r.DataValue"), F.lit(","), F.lit("")))
    return latest.select("cbsa", "year", (amount * F.pow(F.lit(10.0), F.col("r.UNIT_MULT").try_cast("int"))).alias("gdp"))


def _whole_number(name: str) -> Column:
    text = F.trim(F.col(name).cast("string"))
    return F.when(text.rlike(r"^\d+$"), text.try_cast("long")).alias(name)


def clean_business_patterns(business_patterns: DataFrame) -> DataFrame:
    """Establishment rows with their industry level, decoded noise flags and size classes as numbers."""
    measures = [[F.col(m).cast("long"), decode_codes(f"{m}_nf", NOISE_LEVELS).alias(f"{m}_noise")] for m in ("emp", "qp1", "ap")]
    return business_patterns.dropDuplicates(["msa", "year", "naics"]).select(
        "msa",
        F.col("year").cast("int"),
        "naics",
        F.length(F.regexp_replace("naics", r"\D", "")).alias("level"),
        *[c for pair in measures for c in pair],
        F.col("est").cast("long"),
        *map(_whole_number, SIZE_CLASSES),
    )


def published_metro_population(metro_population_estimates: DataFrame) -> DataFrame:
    """The published metro file as (cbsa, mdiv, stcou, lsad, measure, year, value), all area levels."""
    # This file spells the change column without the underscore of the county file.
    names = [re.sub(r"^npopchg(\d{4})$", r"npopchg_\1", c) for c in metro_population_estimates.columns]
    areas = metro_population_estimates.toDF(*names).dropDuplicates(["cbsa", "mdiv", "stcou"])
    return to_long(areas, ["cbsa", "mdiv", "stcou", "lsad"])


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    crosswalk = load_crosswalk(spark, data_dir, ["cbsa"])
    return metro_population_long(metro_panel(read_table(spark, data_dir, "population_estimates"), crosswalk))


def labor_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched labor-statistics responses as one written table of series, year and period."""
    rows = flatten_labor_responses(read_table(spark, data_dir, "labor_series_payloads"))
    return write_and_reload(spark, rows, "labor_series_long")


def metro_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross domestic product per metro and year, with its growth and the amount per resident, as a written table."""
    residents = _metro_population(spark, data_dir).where("measure = 'population'").select("cbsa", "year", F.col("value").alias("residents"))
    grown = gdp_records(read_table(spark, data_dir, "regional_gdp_payloads")).withColumn("growth", calendar_change("gdp", ["cbsa"], "year"))
    rows = grown.join(residents, ["cbsa", "year"], "left").select("cbsa", "year", "gdp", "growth", safe_ratio("gdp", "residents").alias("gdp_per_resident"))
    return write_and_reload(spark, rows, "metro_gdp")


def business_patterns_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metro-by-industry establishment file as a typed table, written by year."""
    rows = clean_business_patterns(read_table(spark, data_dir, "business_patterns"))
    return write_and_reload(spark, rows, "business_patterns_clean", partition_by=["year"])


def metro_population_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published metro totals beside the sums of their counties, after writing the published file as a long table."""
    published = write_and_reload(spark, published_metro_population(read_table(spark, data_dir, "metro_population_estimates")), "metro_population_published")
    totals = published.where(F.col("lsad").isin(METRO_AREA, MICRO_AREA) & (F.col("mdiv") == "") & (F.col("stcou") == ""))
    summed = _metro_population(spark, data_dir).withColumnRenamed("value", "summed")
    both = totals.select("cbsa", "measure", "year", F.col("value").alias("published")).join(summed, ["cbsa", "measure", "year"], "full")
    return both.select("cbsa", "measure", "year", "published", "summed", "counties", (F.col("published") - F.col("summed")).alias("difference"))
