"""Worked examples: small tables, made up here, whose results can be checked by hand."""

import json

import pytest

from metrolens.plans import employment, landed, population, reports, survey

PREFIXES = {v: k for k, v in population.MEASURE_PREFIXES.items()}


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables into a new folder and returns it."""

    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def people(**counties):
    """A population file: county code to {(measure, year): value}; every other cell is empty."""
    cells = [f"{prefix}{year}" for prefix in population.MEASURE_PREFIXES for year in range(2010, 2020)]
    rows = [("01", code[1:], *({f"{PREFIXES[m]}{y}": v for (m, y), v in values.items()}.get(c) for c in cells)) for code, values in counties.items()]
    return rows, "state string, county string, " + ", ".join(f"{c} long" for c in cells)


def crosswalk(**counties):
    schema = (
        "county_fips string, county_name string, state_fips string, cbsa_code string, cbsa_title string, "
        "division_code string, division_title string, area_type string, central_outlying string"
    )
    metro = "Metropolitan Statistical Area"
    return [("01" + c[1:], c, "01", m, m and f"Metro {m}", None, None, m and metro, m and "Central") for c, m in counties.items()], schema


STATES = ([("01", "Alabama", "AL")], "state_fips string, state_name string, abbreviation string")


def test_yearly_ratios(spark, tables):
    folder = tables(
        population_estimates=people(
            c001={("pop_change", 2017): 0, ("pop_change", 2018): 5, ("pop_change", 2019): -10},
            c002={("pop_change", 2018): -10, ("pop_change", 2019): 5, ("natural_increase", 2018): 10, ("births", 2019): 30, ("deaths", 2018): 1},
        )
    )
    change = {(r.county_fips, r.year): r.acceleration for r in population.growth_acceleration(spark, folder).collect()}
    assert change == {("01001", 2017): None, ("01001", 2018): None, ("01001", 2019): -3.0, ("01002", 2018): None, ("01002", 2019): -1.5}
    ratios = {(r.county_fips, r.year): (r.births_ratio, r.deaths_ratio) for r in population.natural_increase_ratios(spark, folder).collect()}
    assert ratios == {("01002", 2018): (None, None), ("01002", 2019): (2.0, None)}


def test_trailing_rate_is_a_ratio_of_means(spark, tables):
    folder = tables(population_estimates=people(c001={("population", 2018): 100, ("population", 2019): 300, ("births", 2018): 10, ("births", 2019): 10}))
    rates = {(r.flow, r.horizon): r.rate for r in population.trailing_rates(spark, folder).collect()}
    assert rates["births", 2] == rates["births", 10] == 0.05 and rates["deaths", 2] is None and len(rates) == 20


def test_migration_over_several_years(spark, tables):
    values = {("population", 2019): 1000}
    for year in range(2015, 2020):
        values |= {("net_mig", year): 8, ("domestic_mig", year): 6, ("international_mig", year): 2}
    folder = tables(population_estimates=people(c001=values))
    row = population.migration_mix(spark, folder).first()
    assert (row.net_latest, row.net_5y, row.domestic_share, row.international_share, row.net_5y_rate) == (8, 40, 0.75, 0.25, 0.04)
    found = {r.horizon: (r.net, r.domestic_share, r.net_rate) for r in population.migration_by_horizon(spark, folder).collect()}
    assert found == {3: (24, 0.75, 0.024), 5: (40, 0.75, 0.04), 10: (None, None, None)}


def test_composite_score_counts_a_missing_decile_as_zero(spark):
    deciles = spark.createDataFrame(
        [("01001", "pop_change", 3, 9, 50), ("01001", "pop_change", 5, None, 50), ("01001", "pop_change", 10, 4, 50)],
        "county_fips string, flow string, horizon int, decile int, population_latest long",
    )
    metros = spark.createDataFrame([("01001", "100")], "county_fips string, cbsa string")
    assert tuple(population.composite_table(deciles, metros).first()) == ("01001", "100", 50, 13, 0, 0, 13)


def test_survey_ratios_and_deltas(spark):
    rows = [("01001", 2010, "A", 100.0), ("01001", 2019, "A", 125.0), ("01001", 2019, "B", 0.0), ("01001", 2010, "B", 400.0)]
    long = spark.createDataFrame(rows, "geo_id string, year int, variable string, value double").selectExpr("*", "'x' as name")
    ratios = {(r.year, r.ratio): r.value for r in survey.ratio_rows(long, {"r": ["A", "B", "divide"]}).collect()}
    assert ratios == {(2010, "r"): 0.25, (2019, "r"): None}
    deltas = {r.variable: r.delta for r in survey.vintage_delta_table(long).collect()}
    assert deltas == {"A": 0.25, "B": -1.0}


def test_housing_supply(spark, tables):
    import datetime as dt

    growth = {("pop_change", y): 200 for y in range(2015, 2020)}
    permits = [("100", dt.date(2015, 1, 1), 300, 0, 0, 0, 60), ("100", dt.date(2019, 12, 1), 200, 0, 0, 0, 40), ("100", dt.date(2014, 12, 1), 99, 0, 0, 0, 9)]
    folder = tables(
        population_estimates=people(c001=growth | {("population", 2019): 50_000}, c002={("population", 2019): 10}),
        county_metro_map=crosswalk(c001="100", c002="200"),
        state_codes=STATES,
        building_permits=(permits, "cbsa string, period date, units_total long, units_1 long, units_2 long, units_3_4 long, units_5_or_more long"),
    )
    found = {r.cbsa: tuple(r)[1:] for r in reports.metro_housing_supply(spark, folder).collect()}
    assert found == {"100": (50_000, 1000, 2, 500, 100, 0.2, 10.0, 0.5), "200": (10, None, 0, None, None, None, None, None)}


def test_landed_responses(spark, tables):
    import datetime as dt

    def labor(*points):
        return json.dumps({"Results": {"series": [{"seriesID": "s", "data": [{"year": "2019", "period": p, "value": v} for p, v in points]}]}})

    gdp = json.dumps({"Results": {"Data": [{"GeoFips": "100", "TimePeriod": y, "UNIT_MULT": "3", "DataValue": v} for y, v in (("2018", "1,500"), ("2019", "(NA)"))]}})
    schema = "response_id long, fetched_at timestamp, body string"
    day = dt.datetime
    folder = tables(
        labor_series_payloads=(
            [(1, day(2020, 1, 1), labor(("M01", "5.0"), ("M02", "6.0"), ("M13", "5.5"))), (2, day(2020, 2, 1), labor(("M02", "-"))), (3, day(2020, 3, 1), '{"Results": {}}')],
            schema,
        ),
        regional_gdp_payloads=([(1, day(2020, 1, 1), gdp)], schema),
        population_estimates=people(c001={("population", 2018): 3000}),
        county_metro_map=crosswalk(c001="100"),
        state_codes=STATES,
    )
    series = {(r.period, r.month): r.value for r in landed.labor_series_long(spark, folder).collect()}
    assert series == {("M01", "January"): 5.0, ("M02", "February"): None, ("M13", None): 5.5}
    rows = {r.year: (r.gdp, r.growth, r.gdp_per_resident) for r in landed.metro_gdp(spark, folder).collect()}
    assert rows == {2018: (1_500_000.0, None, 500.0), 2019: (None, None, None)}


def test_report_bundle_can_be_read_back(spark, data_root):
    paths = reports.write_county_reports(spark, f"{data_root}/sf0.001")
    assert set(paths) == {"source", "relative", "absolute", "ranks", "composite", "employment", "watchlist", "dashboard"}
    assert all(spark.read.parquet(path).columns for path in paths.values())


def test_industry_shares_add_up(spark, data_root):
    rows = employment.metro_industry_mix(spark, f"{data_root}/sf0.001").toPandas()
    assert rows.groupby(["cbsa", "year"])["share"].sum().round(9).isin([0, 1]).all()
    assert rows["industry"].notna().all() and not rows["industry"].str.isdigit().any()

