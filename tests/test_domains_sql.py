"""Employment, housing, survey and series jobs against their DuckDB statements."""

import pytest

from metrolens.plans import duckdb_sql as sql
from metrolens.plans import employment, housing, landed, panel, reports, series, survey

CASES = [
    (employment.employment_clean, sql.EMPLOYMENT_CLEAN_SQL),
    (employment.county_employment_totals, sql.COUNTY_EMPLOYMENT_TOTALS_SQL),
    (employment.industries_by_employment, sql.INDUSTRIES_BY_EMPLOYMENT_SQL),
    (employment.metro_employment, sql.METRO_EMPLOYMENT_SQL),
    (employment.employment_growth, sql.EMPLOYMENT_GROWTH_SQL),
    (employment.employment_score, sql.EMPLOYMENT_SCORE_SQL),
    (employment.employment_by_year_wide, sql.EMPLOYMENT_BY_YEAR_WIDE_SQL),
    (housing.permits_monthly, sql.PERMITS_MONTHLY_SQL),
    (housing.permits_by_year, sql.PERMITS_BY_YEAR_SQL),
    (housing.permits_latest_year, sql.PERMITS_LATEST_YEAR_SQL),
    (housing.permits_recent_average, sql.PERMITS_RECENT_AVERAGE_SQL),
    (housing.permit_trend, sql.PERMIT_TREND_SQL),
    (housing.attach_metro_permits, sql.ATTACH_METRO_PERMITS_SQL),
    (housing.monthly_rent_long, sql.MONTHLY_RENT_LONG_SQL),
    (housing.latest_monthly_value, sql.LATEST_MONTHLY_VALUE_SQL),
    (housing.monthly_rent_growth, sql.MONTHLY_RENT_GROWTH_SQL),
    (housing.latest_rent_with_fallback, sql.LATEST_RENT_WITH_FALLBACK_SQL),
    (housing.quarterly_rent_clean, sql.QUARTERLY_RENT_CLEAN_SQL),
    (housing.latest_quarterly_values, sql.LATEST_QUARTERLY_VALUES_SQL),
    (housing.income_horizon_change, sql.INCOME_HORIZON_CHANGE_SQL),
    (housing.rent_correlations, sql.RENT_CORRELATIONS_SQL),
    (housing.rent_affordability, sql.RENT_AFFORDABILITY_SQL),
    (survey.survey_long, sql.SURVEY_LONG_SQL),
    (survey.survey_report, sql.SURVEY_REPORT_SQL),
    (survey.metro_survey_means, sql.METRO_SURVEY_MEANS_SQL),
    (survey.weighted_income, sql.WEIGHTED_INCOME_SQL),
    (survey.metro_income_growth, sql.METRO_INCOME_GROWTH_SQL),
    (survey.label_variables, sql.LABEL_VARIABLES_SQL),
    (survey.missing_variables, sql.MISSING_VARIABLES_SQL),
    (survey.derived_ratios, sql.DERIVED_RATIOS_SQL),
    (survey.vintage_deltas, sql.VINTAGE_DELTAS_SQL),
    (survey.survey_with_employment, sql.SURVEY_WITH_EMPLOYMENT_SQL),
    (series.macro_series_current, sql.MACRO_SERIES_CURRENT_SQL),
    (series.state_unemployment_matrix, sql.STATE_UNEMPLOYMENT_MATRIX_SQL),
    (series.house_price_matrix, sql.HOUSE_PRICE_MATRIX_SQL),
    (series.series_as_known, sql.SERIES_AS_KNOWN_SQL),
    (employment.employment_slice, sql.EMPLOYMENT_SLICE_SQL),
    (panel.metro_year_panel, sql.METRO_YEAR_PANEL_SQL),
    (series.national_indicators_monthly, sql.NATIONAL_INDICATORS_MONTHLY_SQL),
    (landed.business_patterns_clean, sql.BUSINESS_PATTERNS_CLEAN_SQL),
    (landed.metro_population_check, sql.METRO_POPULATION_CHECK_SQL),
    (reports.metro_consolidated_ranking, sql.METRO_CONSOLIDATED_RANKING_SQL),
    (reports.county_report_bundle, sql.COUNTY_REPORT_BUNDLE_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, table_set, job, statement):
    from tests.compare import assert_same, duck_views

    folder = f"{data_root}/{table_set}"
    assert_same(job(spark, folder), duck_views(folder), statement)
