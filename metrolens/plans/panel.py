"""One analysis table of metros by year, from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import safe_ratio
from metrolens.operators.timeseries import latest_row
from metrolens.plans.employment import clean_employment, county_totals
from metrolens.plans.geography import county_metros, list_metros, load_crosswalk, population_county_codes
from metrolens.plans.housing import clean_quarterly_feed, merge_permit_months, permits_per_year
from metrolens.plans.landed import flatten_labor_responses, gdp_records
from metrolens.plans.population import county_panel, metro_panel
from metrolens.plans.survey import metro_survey_means
from metrolens.sources import read_table, write_and_reload

FIRST_YEAR, LAST_YEAR = 2010, 2019
#: Names of the county unemployment series, around the county code.
RATE_SERIES = "LCR", "03"
ANNUAL_AVERAGE = "M13"


def metro_unemployment(labor: DataFrame, county_population: DataFrame, members: DataFrame) -> DataFrame:
    """(cbsa, year, unemployment): the counties' annual rates weighted by their people; counties lacking either are left out."""
    prefix, suffix = RATE_SERIES
    rates = labor.where((F.col("period") == ANNUAL_AVERAGE) & F.col("series_id").startswith(prefix) & F.col("series_id").endswith(suffix))
    code = F.substring("series_id", len(prefix) + 1, 100)
    rates = rates.select(F.left(code, F.length(code) - len(suffix)).alias("county_fips"), "year", F.col("value").alias("_rate"))
    weighted = rates.join(county_population.select("county_fips", "year", "population"), ["county_fips", "year"]).where("_rate is not null and population is not null")
    sums = weighted.join(members, "county_fips").groupBy("cbsa", "year").agg(F.sum(F.col("_rate") * F.col("population")).alias("_sum"), F.sum("population").alias("_people"))
    return sums.select("cbsa", "year", safe_ratio("_sum", "_people").alias("unemployment"))


def build_panel(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per metro and year; what a source lacks is null. Every source is summed per metro and year before it is joined."""
    read = lambda name: read_table(spark, data_dir, name)
    in_years = F.col("year").between(first, last)
    crosswalk = load_crosswalk(spark, data_dir, ["cbsa"])
    members, estimates = county_metros(crosswalk), read("population_estimates")
    people = metro_panel(estimates, crosswalk).select(
        "cbsa", "year", *[F.when(F.col(f"{m}_counties") > 0, F.col(m)).cast("long").alias(m) for m in ("population", "net_mig")]
    )
    incomes = metro_survey_means(spark, data_dir).select("cbsa", "year", F.col("median_income").alias("income"))
    permits = permits_per_year(merge_permit_months(read("building_permits"))).select("cbsa", "year", F.col("units_total").alias("units"))
    jobs = county_totals(clean_employment(read("employment_annual")), population_county_codes(estimates))
    jobs = jobs.join(members, "county_fips").groupBy("cbsa", "year").agg(F.sum("annual_avg_emplvl").alias("employment"), F.sum("total_annual_wages").alias("wages"))
    quarters = clean_quarterly_feed(read("rent_quarterly")).withColumn("year", F.year("as_of_date"))
    rents = latest_row(quarters, ["cbsa", "year"], "as_of_date", ["rent", "occupancy"]).drop("as_of_date")
    unemployment = metro_unemployment(flatten_labor_responses(read("labor_series_payloads")), county_panel(estimates), members)
    panel = list_metros(read("county_metro_map")).select("cbsa", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    for source in (people, incomes, gdp_records(read("regional_gdp_payloads")), jobs, permits, rents, unemployment):
        panel = panel.join(source.where(in_years), ["cbsa", "year"], "left")
    return panel.select(
        "cbsa", "year", "population", "net_mig", "income", "gdp", "employment", "wages", safe_ratio("wages", "employment").alias("pay"), "units", "rent", "occupancy", "unemployment"
    )


def metro_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, incomes, output, jobs, permits, rents and unemployment of every metro from 2010 to 2019, as a written table."""
    return write_and_reload(spark, build_panel(spark, data_dir), "metro_year_panel")
