"""Composed reports: wide county reports, the county dashboard, the metro scorecard and the vintage comparison.

Each report is a set of per-entity aggregates joined on one key. The parts
are grouped by the same key (county or metro), so Spark plans the joins over
inputs that are already hash-partitioned on it; only the small dimension
sides move. Wide layouts are produced by conditional aggregation over named
values, never by a pivot that must first discover its values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import safe_change, safe_ratio
from metrolens.operators.quantiles import assign_buckets
from metrolens.operators.timeseries import latest_row, nth_latest_change
from metrolens.plans import employment, housing, population, survey
from metrolens.plans.geography import list_metros, load_crosswalk, population_county_codes
from metrolens.sources import read_table, write_report_bundle
from metrolens.workspace import checkpointed, run_folder

# Yearly ratios of the relative report: output name -> (measure of year y, measure of year y - 1).
# Each is measure[y] / base[y - 1] - 1.
YEARLY_RATIOS = {
    "growth": ("population", "population"),
    "acceleration": ("pop_change", "pop_change"),
    "births_ratio": ("births", "natural_increase"),
    "deaths_ratio": ("deaths", "natural_increase"),
    "domestic_ratio": ("domestic_mig", "net_mig"),
    "international_ratio": ("international_mig", "net_mig"),
}
# Years with a previous file year, so with a defined yearly ratio.
REPORT_YEARS = list(range(2011, 2020))

# County labels carried by the county reports.
LABELS = ["county_name", "state", "cbsa", "cbsa_title"]

# Survey variables shown on the county dashboard, by column name.
DASHBOARD_SURVEY = {
    "median_income": "B19013_001E",
    "households": "B11001_001E",
    "household_size": "B25010_001E",
    "median_age": "B01002_001E",
    "median_rent": "B25064_001E",
}
DASHBOARD_HORIZONS = [1, 3, 5, 10]


def _with_labels(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Adds county labels; counties missing from the crosswalk keep null labels."""
    return df.join(crosswalk.select("county_fips", *LABELS), "county_fips", "left")


def relative_table(panel: DataFrame, crosswalk: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Per county: the six yearly ratios for each year, spread into columns, and the 20 trailing rates.

    One grouping by county spreads each measure's yearly values into columns
    (alongside the trailing rates), and the ratios are then plain column
    arithmetic between neighbouring year columns. Indexing by year gives the
    calendar lag for free: a missing year is a null column, never an older
    year's value. No window or sort is needed.
    """
    needed = sorted({m for pair in YEARLY_RATIOS.values() for m in pair})
    span = sorted({y for y in years} | {y - 1 for y in years})
    spread = [F.max(F.when(F.col("year") == y, F.col(m))).alias(f"_{m}_{y}") for m in needed for y in span]
    summary = population.county_summary(panel, parts=("rates",), extra=spread)
    yearly = [
        safe_change(f"_{num}_{y}", f"_{base}_{y - 1}").alias(f"{name}_{y}")
        for name, (num, base) in YEARLY_RATIOS.items()
        for y in years
    ]
    rates = [f"rate_{flow}_{h}" for flow in population.FLOWS for h in population.RATE_HORIZONS]
    return _with_labels(summary.select("county_fips", *yearly, *rates), crosswalk).select(
        "county_fips", *LABELS, *[f"{name}_{y}" for name in YEARLY_RATIOS for y in years], *rates
    )


def absolute_table(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per county: totals of five flows over 1, 2, 3, 5 and 10 years (0 when a window has no values)."""
    summary = population.county_summary(panel, parts=("totals",))
    totals = [f"total_{flow}_{h}" for flow in population.FLOWS for h in population.TOTAL_HORIZONS]
    return _with_labels(summary.select("county_fips", *totals), crosswalk).select("county_fips", *LABELS, *totals)


def dashboard_table(
    panel: DataFrame,
    survey_long: DataFrame,
    county_employment: DataFrame,
    crosswalk: DataFrame,
    survey_year: int = 2019,
    employment_year: int = 2018,
) -> DataFrame:
    """Counties with a metro and a survey income in ``survey_year``, with survey, employment and growth figures.

    Growth over ``h`` years is given as an average annual rate (mean change
    over mean population) and as a count (total change); the migration mix is
    the five-year one of the migration_mix job.
    """
    survey_cols = survey.report_table(
        survey_long.where(F.col("year") == survey_year), list(DASHBOARD_SURVEY.values())
    ).select(F.col("geo_id").alias("county_fips"), *[F.col(v.lower()).alias(n) for n, v in DASHBOARD_SURVEY.items()])
    counties = (
        crosswalk.where(F.col("cbsa").isNotNull())
        .select("county_fips", *LABELS)
        .join(survey_cols.where(F.col("median_income").isNotNull()), "county_fips")
    )
    emp = county_employment.where(F.col("year") == employment_year).select("county_fips", *employment.MEASURES)
    s = population.county_summary(panel, parts=("latest", "rates", "totals", "mix"))
    growth = s.select(
        "county_fips",
        F.col("population_latest").cast("long").alias("population"),
        *[
            (
                safe_ratio("pop_change_latest", "population_latest") if h == 1 else F.col(f"rate_pop_change_{h}")
            ).alias(f"growth_rate_{h}")
            for h in DASHBOARD_HORIZONS
        ],
        *[F.col(f"total_pop_change_{h}").alias(f"growth_count_{h}") for h in DASHBOARD_HORIZONS],
        F.col("net_latest").cast("long").alias("net_latest"),
        "net_5y",
        safe_ratio("domestic_5y", "net_5y").alias("domestic_share"),
        safe_ratio("international_5y", "net_5y").alias("international_share"),
        safe_ratio("net_5y", "population_latest").alias("net_5y_rate"),
    )
    out = counties.join(emp, "county_fips", "left").join(growth, "county_fips", "left")
    return out.select(
        "county_fips",
        *LABELS,
        "population",
        *DASHBOARD_SURVEY,
        *employment.MEASURES,
        *[f"growth_rate_{h}" for h in DASHBOARD_HORIZONS],
        *[f"growth_count_{h}" for h in DASHBOARD_HORIZONS],
        "net_latest",
        "net_5y",
        "domestic_share",
        "international_share",
        "net_5y_rate",
    )


SCORECARD_COLUMNS = [
    "cbsa",
    "cbsa_title",
    "population",
    "population_growth",
    "net_mig_5",
    "migration_share",
    "income",
    "income_growth",
    "rent_monthly",
    "rent_growth_monthly",
    "occupancy_monthly",
    "rent_quarterly",
    "rent_growth_quarterly",
    "occupancy_quarterly",
    "affordability",
    "permits_recent",
    "permits_history",
]


def scorecard_table(
    county_metro_map: DataFrame,
    mpanel: DataFrame,
    metro_means: DataFrame,
    rent_long: DataFrame,
    quarterly: DataFrame,
    monthly_permits: DataFrame,
    permit_lookback: int = 36,
) -> DataFrame:
    """One row per crosswalk metro: population, migration, income, both rent feeds, affordability and permits.

    Every part is one aggregate per metro; all are left-joined onto the metro
    list, so a metro lacking a source keeps nulls for that source's fields.
    """
    metros = list_metros(county_metro_map).select("cbsa", "cbsa_title")
    growth = population.metro_growth_table(mpanel).select(
        "cbsa", "population", F.col("growth").alias("population_growth")
    )
    migration = population.metro_migration_table(mpanel).select(
        "cbsa", "net_mig_5", F.col("share").alias("migration_share")
    )
    incomes = metro_means.where(F.col("median_income").isNotNull()).select(
        "cbsa", "year", F.col("median_income").alias("income")
    )
    income = nth_latest_change(incomes, ["cbsa"], "year", "income", 4).select(
        "cbsa", "income", F.col("growth").alias("income_growth")
    )
    monthly_rent = housing.rent_with_fallback(rent_long, county_metro_map).select(
        "cbsa", F.col("rent").alias("rent_monthly")
    )
    monthly_growth = housing.rent_growth(rent_long).select(
        F.col("market_id").alias("cbsa"), F.col("growth").alias("rent_growth_monthly")
    )
    occupancy = (
        latest_row(rent_long.where(F.col("metric") == "occupancy"), ["market_id"], "date", ["value"])
        .select(F.col("market_id").alias("cbsa"), F.col("value").alias("occupancy_monthly"))
    )
    latest_q = housing.latest_quarter(quarterly).select(
        "cbsa",
        F.col("rent").alias("rent_quarterly"),
        F.col("rent_growth_12m").alias("rent_growth_quarterly"),
        F.col("occupancy").alias("occupancy_quarterly"),
    )
    permits = housing.multifamily_trend(monthly_permits, permit_lookback).select(
        "cbsa", F.col("recent").alias("permits_recent"), F.col("history").alias("permits_history")
    )
    out = metros
    for part in (growth, migration, income, monthly_rent, monthly_growth, occupancy, latest_q, permits):
        out = out.join(part, "cbsa", "left")
    mean_rent = (F.col("rent_monthly") + F.col("rent_quarterly")) / 2
    out = out.withColumn("affordability", safe_ratio(mean_rent, F.col("income") / 12))
    return out.select(*SCORECARD_COLUMNS)


def vintage_comparison_table(
    long: DataFrame,
    payloads: DataFrame,
    survey_catalog: DataFrame,
    spec: Mapping[str, Sequence[str]],
    start: int = 2010,
    end: int = 2019,
) -> DataFrame:
    """Per county and item (catalog variable or spec ratio): value in two vintages and the relative change.

    A variable whose table group is incomplete in a vintage is shown as null
    in that vintage (the whole group is set aside, not only the absent
    variable). Ratios are computed within each vintage from those values.
    Items carry a readable label: the catalog label, or the ratio's formula.
    """
    survey.validate_ratio_spec(spec)
    set_aside = (
        survey.incomplete_groups(payloads, survey_catalog)
        .where(F.col("year").isin(start, end))
        .select("year", "variable", F.lit(True).alias("_set_aside"))
    )
    # The parsed values of the two vintages feed both the variable and the ratio rows; they are written once
    # so the survey bodies are not parsed twice.
    kept = checkpointed(
        long.where(F.col("year").isin(start, end))
        .join(survey_catalog.select("variable"), "variable", "left_semi")
        .join(set_aside, ["year", "variable"], "left")
        .withColumn("value", F.when(F.col("_set_aside").isNull(), F.col("value")))
        .select("geo_id", "year", "variable", "value")
    )
    variables = survey.vintage_delta_table(kept, start, end).join(
        survey.variable_labels(survey_catalog), "variable", "left"
    ).select("geo_id", F.col("variable").alias("item"), F.lit("variable").alias("kind"), "label",
             "start_value", "end_value", "delta")
    ratio_labels = F.create_map(
        *[F.lit(x) for name, (num, den, _) in spec.items() for x in (name, f"{name} ({num} / {den})")]
    )
    ratios = (
        survey.vintage_delta_table(survey.ratio_rows(kept, spec).withColumnRenamed("ratio", "variable"), start, end)
        .select("geo_id", F.col("variable").alias("item"), F.lit("ratio").alias("kind"),
                F.try_element_at(ratio_labels, F.col("variable")).alias("label"),
                "start_value", "end_value", "delta")
    )
    return variables.unionByName(ratios)


def boards_wide(boards: DataFrame, metrics: Sequence[str], directions: Sequence[str] = ("top", "bottom")) -> DataFrame:
    """Leaderboards side by side: one row per position, a county and a value column per board.

    Boards are named ``<metric>_<direction>``; a board shorter than another
    leaves nulls at the positions it lacks.
    """
    aggs = []
    for m in metrics:
        for d in directions:
            hit = (F.col("metric") == m) & (F.col("direction") == d)
            aggs += [
                F.max(F.when(hit, F.col("county_fips"))).alias(f"{m}_{d}_county"),
                F.max(F.when(hit, F.col("value"))).alias(f"{m}_{d}_value"),
            ]
    return boards.groupBy("position").agg(*aggs)


def county_board_metrics() -> list[str]:
    """The 21 county board metrics in report order: latest growth, then each flow's trailing rates."""
    return ["growth_latest"] + [f"{flow}_{h}" for flow in population.FLOWS for h in population.RATE_HORIZONS]


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def relative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county with labels: yearly growth, acceleration and component ratios, and the 20 trailing rates."""
    return relative_table(population.county_panel(read_table(spark, data_dir, "population_estimates")),
                          load_crosswalk(spark, data_dir, LABELS))


def absolute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county with labels: trailing totals of change, migration, deaths and births."""
    return absolute_table(population.county_panel(read_table(spark, data_dir, "population_estimates")),
                          load_crosswalk(spark, data_dir, LABELS))


def county_dashboard(
    spark: SparkSession, data_dir: str, survey_year: int = 2019, employment_year: int = 2018
) -> DataFrame:
    """Metro counties with a survey income: survey, employment, growth and migration figures in one row."""
    pop = read_table(spark, data_dir, "population_estimates")
    county_emp = employment.county_totals(
        employment.clean_employment(read_table(spark, data_dir, "employment_annual")), population_county_codes(pop)
    )
    return dashboard_table(
        population.county_panel(pop),
        survey.survey_rows(read_table(spark, data_dir, "survey_payloads")),
        county_emp,
        load_crosswalk(spark, data_dir, LABELS),
        survey_year,
        employment_year,
    )


def metro_scorecard(spark: SparkSession, data_dir: str, permit_lookback: int = 36) -> DataFrame:
    """One row per metro: the 17 scorecard fields from population, survey, rent and permit sources."""
    crosswalk = load_crosswalk(spark, data_dir, ["cbsa"])
    mpanel = population.metro_panel(read_table(spark, data_dir, "population_estimates"), crosswalk)
    means = survey.metro_means(survey.survey_rows(read_table(spark, data_dir, "survey_payloads")), crosswalk)
    return scorecard_table(
        read_table(spark, data_dir, "county_metro_map"),
        mpanel,
        means,
        # The melted monthly feed serves three parts (rent with fallback, rent growth, occupancy); it is
        # written once rather than melted from the wide export three times.
        checkpointed(housing.melt_monthly_feed(read_table(spark, data_dir, "rent_monthly_wide"))),
        housing.clean_quarterly_feed(read_table(spark, data_dir, "rent_quarterly")),
        housing.merge_permit_months(read_table(spark, data_dir, "building_permits")),
        permit_lookback,
    )


def vintage_comparison(
    spark: SparkSession,
    data_dir: str,
    start: int = 2010,
    end: int = 2019,
    spec: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Per county: every catalog variable and spec ratio in two vintages, with relative change and label."""
    payloads = read_table(spark, data_dir, "survey_payloads")
    return vintage_comparison_table(
        survey.survey_rows(payloads),
        payloads,
        read_table(spark, data_dir, "survey_catalog"),
        survey.DEFAULT_RATIOS if spec is None else spec,
        start,
        end,
    )


def boards_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 county leaderboards laid side by side, one row per position."""
    return boards_wide(population.leaderboards(spark, data_dir), county_board_metrics())


def write_county_reports(
    spark: SparkSession, data_dir: str, root: str | None = None, watchlist: Sequence[str] = ("19990",)
) -> dict[str, str]:
    """Write the eight county report tables under one new run folder and return their paths by name.

    The county deciles are computed once for the three tables that need them.
    Without ``root`` a fresh folder under the shared checkpoint folder is used.
    """
    pop = read_table(spark, data_dir, "population_estimates")
    deciles = checkpointed(population.decile_ranking(spark, data_dir))
    composite = population.composite_table(deciles, load_crosswalk(spark, data_dir, ["cbsa"]))
    tables = {
        "source": population.county_rows(pop).select(*pop.columns),
        "relative": relative_report(spark, data_dir),
        "absolute": absolute_report(spark, data_dir),
        "ranks": population.rank_columns(deciles),
        "composite": composite,
        "employment": employment.county_employment_totals(spark, data_dir),
        "watchlist": composite.where(F.col("cbsa").isin(list(watchlist))),
        "dashboard": county_dashboard(spark, data_dir),
    }
    return write_report_bundle(tables, root or run_folder(spark, "county_reports"))


def county_report_bundle(spark: SparkSession, data_dir: str, watchlist: Sequence[str] = ("19990",)) -> DataFrame:
    """Write the county report tables and return how many rows each has."""
    paths = write_county_reports(spark, data_dir, watchlist=watchlist)
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "report string, row_count long")


def metro_housing_supply(spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2019) -> DataFrame:
    """Housing units permitted per metro over a range of years beside its population growth over the same years."""
    mpanel = population.metro_panel(read_table(spark, data_dir, "population_estimates"), load_crosswalk(spark, data_dir, ["cbsa"]))
    in_range = F.col("year").between(first_year, last_year)
    people = (
        mpanel.groupBy("cbsa")
        .agg(
            F.max(F.when(F.col("year") == last_year, F.col("population"))).alias("population"),
            F.sum(F.when(in_range, F.col("pop_change"))).alias("pop_change"),
        )
        .where(F.col("population").isNotNull())
    )
    permits = (
        housing.merge_permit_months(read_table(spark, data_dir, "building_permits"))
        .where(F.year("period").between(first_year, last_year))
        .groupBy("cbsa")
        .agg(F.count("*").alias("months"), F.sum("units_total").alias("units"), F.sum("units_5plus").alias("multifamily_units"))
    )
    return people.join(permits, "cbsa", "left").select(
        "cbsa",
        "population",
        "pop_change",
        F.coalesce("months", F.lit(0)).cast("long").alias("months"),
        "units",
        "multifamily_units",
        safe_ratio("multifamily_units", "units").alias("multifamily_share"),
        safe_ratio(1000 * F.col("units"), "population").alias("units_per_1000"),
        F.when(F.col("pop_change") > 0, safe_ratio("units", "pop_change")).alias("units_per_new_resident"),
    )


def metro_consolidated_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and migration scores per metro beside its employment score, income growth and rent correlations."""
    mpanel = population.metro_panel(read_table(spark, data_dir, "population_estimates"), load_crosswalk(spark, data_dir, ["cbsa"]))
    names = {"growth_score": "pop_change", "domestic_score": "domestic_mig", "international_score": "international_mig"}
    parts = {score: [f"{flow}_{h}_rate" for h in (3, 5, 10)] for score, flow in names.items()}
    rates = checkpointed(population.metro_board_metrics(mpanel).where(F.col("metric").isin([m for ms in parts.values() for m in ms])))
    ranked = assign_buckets(rates, ["metric"], "value")
    scores = ranked.groupBy("cbsa", "population").agg(
        *[F.coalesce(F.sum(F.when(F.col("metric").isin(ms), F.col("decile"))), F.lit(0)).cast("int").alias(score) for score, ms in parts.items()]
    )
    jobs = employment.employment_score(spark, data_dir).withColumnRenamed("score", "employment_score")
    income = housing.income_horizon_change(spark, data_dir).select(
        "cbsa", "income", *[F.col(f"change_{h}").alias(f"income_change_{h}") for h in (3, 5, 10)]
    )
    joined = scores.join(jobs, "cbsa", "left").join(income, "cbsa", "left").join(housing.rent_correlations(spark, data_dir), "cbsa", "left")
    return joined.select(
        "cbsa", "population", *parts, "employment_score", "avg_annual_pay", "annual_avg_emplvl", *income.columns[1:],
        "corr_population", "corr_income", "corr_cap_rate",
    )
