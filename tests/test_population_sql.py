"""Population jobs against their DuckDB statements, on the small and the odd table sets."""

import pytest

from metrolens.plans import duckdb_sql as sql
from metrolens.plans import geography, population
from tests.compare import assert_same, duck_views

CASES = [
    (population.population_long, sql.POPULATION_LONG_SQL),
    (population.state_population_long, sql.STATE_POPULATION_LONG_SQL),
    (population.yoy_growth, sql.YOY_GROWTH_SQL),
    (population.growth_acceleration, sql.GROWTH_ACCELERATION_SQL),
    (population.natural_increase_ratios, sql.NATURAL_INCREASE_RATIOS_SQL),
    (population.migration_ratios, sql.MIGRATION_RATIOS_SQL),
    (population.change_decomposition, sql.CHANGE_DECOMPOSITION_SQL),
    (population.trailing_mean_population, sql.TRAILING_MEAN_POPULATION_SQL),
    (population.trailing_rates, sql.TRAILING_RATES_SQL),
    (population.trailing_totals, sql.TRAILING_TOTALS_SQL),
    (population.migration_mix, sql.MIGRATION_MIX_SQL),
    (population.median_population, sql.MEDIAN_POPULATION_SQL),
    (population.filter_min_population, sql.FILTER_MIN_POPULATION_SQL),
    (population.decile_ranks, sql.DECILE_RANKS_SQL),
    (population.composite_scores, sql.COMPOSITE_SCORES_SQL),
    (population.watchlist_scores, sql.WATCHLIST_SCORES_SQL),
    (population.leaderboards, sql.LEADERBOARDS_SQL),
    (population.metro_population, sql.METRO_POPULATION_SQL),
    (population.metro_growth, sql.METRO_GROWTH_SQL),
    (population.metro_migration_share, sql.METRO_MIGRATION_SHARE_SQL),
    (population.metro_leaderboards, sql.METRO_LEADERBOARDS_SQL),
    (population.growth_series_by_state, sql.GROWTH_SERIES_BY_STATE_SQL),
    (population.state_totals, sql.STATE_TOTALS_SQL),
    (geography.crosswalk_with_states, sql.CROSSWALK_WITH_STATES_SQL),
    (geography.metro_area_counties, sql.METRO_AREA_COUNTIES_SQL),
    (geography.distinct_metros, sql.DISTINCT_METROS_SQL),
    (geography.metro_divisions, sql.METRO_DIVISIONS_SQL),
    (geography.unmatched_areas, sql.UNMATCHED_AREAS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, table_set, job, statement):
    folder = f"{data_root}/{table_set}"
    assert_same(job(spark, folder), duck_views(folder), statement)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_deciles_within_one_of_exact(spark, data_root, table_set):
    from pyspark.sql import functions as F

    folder = f"{data_root}/{table_set}"
    exact = population.decile_ranks(spark, folder).select("county_fips", "flow", "horizon", F.col("decile").alias("d"))
    approx = population.approx_decile_ranks(spark, folder)
    joined = approx.join(exact, ["county_fips", "flow", "horizon"], "full").collect()
    assert joined and all((r.decile is None) == (r.d is None) for r in joined)
    assert all(abs(r.decile - r.d) <= 1 for r in joined if r.d is not None)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_deciles_exact_away_from_edges(spark, data_root, table_set):
    """Away from the edge positions k(n-1)/10 (by more than 0.01 n), approximate and exact deciles agree."""
    folder = f"{data_root}/{table_set}"
    exact = {(r.county_fips, r.flow, r.horizon): r.decile for r in population.decile_ranks(spark, folder).collect()}
    rows = population.approx_decile_ranks(spark, folder).collect()
    by_metric = {}
    for r in rows:
        by_metric.setdefault((r.flow, r.horizon), []).append(r)
    for metric, items in by_metric.items():
        values = sorted(r.value for r in items if r.value is not None)
        n = len(values)
        edges = [k * (n - 1) / 10 for k in range(1, 10)]
        for r in items:
            if r.value is None:
                assert r.decile is None
                continue
            first = values.index(r.value)
            last = n - 1 - values[::-1].index(r.value)
            far = all(abs(p - e) > 0.01 * n for p in (first, last) for e in edges) and not any(
                first <= e <= last for e in edges
            )
            if far:
                assert r.decile == exact[(r.county_fips, r.flow, r.horizon)]
