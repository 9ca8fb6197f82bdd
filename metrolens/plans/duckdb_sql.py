"""The results of the jobs, stated independently as DuckDB SQL over the raw input tables.

Each constant is one query over views named like the input tables. They are
written straight from the definitions of the results (set logic, window
functions and DuckDB's own quantiles), not from the Spark plans, so the test
suite can hold each job against them.
"""

from __future__ import annotations

# --- population -----------------------------------------------------------------------

_MEASURE_NAME = (
    "CASE regexp_extract(cell, '^(.*)[0-9]{4}$', 1) "
    "WHEN 'popestimate' THEN 'population' WHEN 'npopchg_' THEN 'pop_change' "
    "WHEN 'naturalinc' THEN 'natural_increase' WHEN 'internationalmig' THEN 'international_mig' "
    "WHEN 'domesticmig' THEN 'domestic_mig' WHEN 'netmig' THEN 'net_mig' "
    "ELSE regexp_extract(cell, '^(.*)[0-9]{4}$', 1) END"
)
_CELLS = "'^(popestimate|npopchg_|births|deaths|naturalinc|internationalmig|domesticmig|netmig)[0-9]{4}$'"

POPULATION_LONG_SQL = f"""
WITH counties AS (
  SELECT DISTINCT ON (state, county) * FROM population_estimates WHERE county <> '000'
), cells AS (
  UNPIVOT (SELECT state || county AS county_fips, COLUMNS({_CELLS}) FROM counties)
  ON COLUMNS(* EXCLUDE (county_fips)) INTO NAME cell VALUE value
)
SELECT county_fips, {_MEASURE_NAME} AS measure, CAST(right(cell, 4) AS INTEGER) AS year,
       CAST(value AS BIGINT) AS value
FROM cells
"""

STATE_POPULATION_LONG_SQL = f"""
WITH states AS (
  SELECT DISTINCT ON (state) * FROM population_estimates WHERE county = '000'
), cells AS (
  UNPIVOT (SELECT state AS state_fips, stname AS state_name, COLUMNS({_CELLS}) FROM states)
  ON COLUMNS(* EXCLUDE (state_fips, state_name)) INTO NAME cell VALUE value
)
SELECT state_fips, state_name, {_MEASURE_NAME} AS measure, CAST(right(cell, 4) AS INTEGER) AS year,
       CAST(value AS BIGINT) AS value
FROM cells
"""

_MEASURES = [
    "population", "pop_change", "births", "deaths", "natural_increase",
    "international_mig", "domestic_mig", "net_mig",
]
_PANEL = (
    "SELECT county_fips, year, "
    + ", ".join(f"max(value) FILTER (WHERE measure = '{m}') AS {m}" for m in _MEASURES)
    + " FROM population_long GROUP BY county_fips, year"
)
_WITH_PANEL = f"WITH population_long AS ({POPULATION_LONG_SQL}), panel AS ({_PANEL})"

YOY_GROWTH_SQL = f"""
{_WITH_PANEL}
SELECT a.county_fips, a.year, a.population::DOUBLE / NULLIF(b.population, 0)::DOUBLE - 1 AS growth
FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = a.year - 1
WHERE a.population IS NOT NULL
"""

GROWTH_ACCELERATION_SQL = f"""
{_WITH_PANEL}
SELECT a.county_fips, a.year, a.pop_change::DOUBLE / NULLIF(b.pop_change, 0)::DOUBLE - 1 AS acceleration
FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = a.year - 1
WHERE a.pop_change IS NOT NULL
"""

NATURAL_INCREASE_RATIOS_SQL = f"""
{_WITH_PANEL}
SELECT a.county_fips, a.year,
       a.births::DOUBLE / NULLIF(b.natural_increase, 0)::DOUBLE - 1 AS births_ratio,
       a.deaths::DOUBLE / NULLIF(b.natural_increase, 0)::DOUBLE - 1 AS deaths_ratio
FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = a.year - 1
WHERE a.births IS NOT NULL OR a.deaths IS NOT NULL
"""

MIGRATION_RATIOS_SQL = f"""
{_WITH_PANEL}
SELECT a.county_fips, a.year,
       a.domestic_mig::DOUBLE / NULLIF(b.net_mig, 0)::DOUBLE - 1 AS domestic_ratio,
       a.international_mig::DOUBLE / NULLIF(b.net_mig, 0)::DOUBLE - 1 AS international_ratio
FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = a.year - 1
WHERE a.domestic_mig IS NOT NULL OR a.international_mig IS NOT NULL
"""

CHANGE_DECOMPOSITION_SQL = f"""
{_WITH_PANEL}
SELECT county_fips, year,
       natural_increase::DOUBLE / NULLIF(pop_change, 0)::DOUBLE AS natural_share,
       net_mig::DOUBLE / NULLIF(pop_change, 0)::DOUBLE AS migration_share
FROM panel WHERE pop_change IS NOT NULL
"""

TRAILING_MEAN_POPULATION_SQL = f"""
{_WITH_PANEL}
SELECT county_fips,
       avg(population) FILTER (WHERE year BETWEEN 2018 AND 2019) AS mean_2,
       avg(population) FILTER (WHERE year BETWEEN 2017 AND 2019) AS mean_3,
       avg(population) FILTER (WHERE year BETWEEN 2015 AND 2019) AS mean_5,
       avg(population) FILTER (WHERE year BETWEEN 2010 AND 2019) AS mean_10
FROM panel GROUP BY county_fips HAVING count(population) > 0
"""

_FLOWS = "(VALUES ('pop_change'), ('domestic_mig'), ('international_mig'), ('deaths'), ('births')) f(flow)"
_RATES = f"""
rates AS (
  SELECT c.county_fips, f.flow, h.horizon,
         avg(x.value) FILTER (WHERE x.measure = f.flow)
           / NULLIF(avg(x.value) FILTER (WHERE x.measure = 'population'), 0) AS rate
  FROM (SELECT DISTINCT county_fips FROM population_long WHERE measure = 'population') c
  CROSS JOIN {_FLOWS}
  CROSS JOIN (VALUES (2), (3), (5), (10)) h(horizon)
  LEFT JOIN population_long x
    ON x.county_fips = c.county_fips AND x.year BETWEEN 2020 - h.horizon AND 2019
   AND x.measure IN (f.flow, 'population')
  GROUP BY c.county_fips, f.flow, h.horizon
)"""

TRAILING_RATES_SQL = f"""
{_WITH_PANEL}, {_RATES}
SELECT county_fips, flow, CAST(horizon AS INTEGER) AS horizon, rate FROM rates
"""

TRAILING_TOTALS_SQL = f"""
WITH population_long AS ({POPULATION_LONG_SQL})
SELECT c.county_fips, f.flow, CAST(h.horizon AS INTEGER) AS horizon,
       CAST(coalesce(sum(x.value), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT county_fips FROM population_long WHERE measure = 'population') c
CROSS JOIN {_FLOWS}
CROSS JOIN (VALUES (1), (2), (3), (5), (10)) h(horizon)
LEFT JOIN population_long x
  ON x.county_fips = c.county_fips AND x.measure = f.flow AND x.year BETWEEN 2020 - h.horizon AND 2019
GROUP BY c.county_fips, f.flow, h.horizon
"""

MIGRATION_MIX_SQL = f"""
{_WITH_PANEL}, mix AS (
  SELECT county_fips,
         CAST(max(net_mig) FILTER (WHERE year = 2019) AS BIGINT) AS net_latest,
         CAST(CASE WHEN count(net_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) = 5
              THEN sum(net_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) END AS BIGINT) AS net_5y,
         CAST(CASE WHEN count(domestic_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) = 5
              THEN sum(domestic_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) END AS BIGINT) AS domestic_5y,
         CAST(CASE WHEN count(international_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) = 5
              THEN sum(international_mig) FILTER (WHERE year BETWEEN 2015 AND 2019) END AS BIGINT) AS international_5y,
         max(population) FILTER (WHERE year = 2019) AS pop
  FROM panel GROUP BY county_fips HAVING count(population) > 0
)
SELECT county_fips, net_latest, net_5y, domestic_5y, international_5y,
       domestic_5y::DOUBLE / NULLIF(net_5y, 0)::DOUBLE AS domestic_share,
       international_5y::DOUBLE / NULLIF(net_5y, 0)::DOUBLE AS international_share,
       net_5y::DOUBLE / NULLIF(pop, 0)::DOUBLE AS net_5y_rate
FROM mix
"""

MEDIAN_POPULATION_SQL = f"""
WITH population_long AS ({POPULATION_LONG_SQL})
SELECT CAST(count(value) AS BIGINT) AS counties, CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median
FROM population_long WHERE measure = 'population' AND year = 2019
"""

FILTER_MIN_POPULATION_SQL = f"""
WITH population_long AS ({POPULATION_LONG_SQL})
SELECT * FROM population_long
WHERE county_fips IN (SELECT county_fips FROM population_long
                      WHERE measure = 'population' AND year = 2019 AND value >= 0)
"""

_METRICS = f"""
latest AS (
  SELECT county_fips, population AS population_latest, pop_change AS pop_change_latest
  FROM panel WHERE year = 2019 AND population IS NOT NULL
), growth AS (
  SELECT a.county_fips, a.population::DOUBLE / NULLIF(b.population, 0)::DOUBLE - 1 AS growth
  FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = 2018
  WHERE a.year = 2019 AND a.population IS NOT NULL
), metrics AS (
  SELECT county_fips, flow, horizon, rate AS value FROM rates
  UNION ALL
  SELECT county_fips, 'growth_latest', 1, growth FROM growth
), edges AS (
  SELECT flow, horizon, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM metrics WHERE value IS NOT NULL GROUP BY flow, horizon
), deciles AS (
  SELECT m.county_fips, m.flow, CAST(m.horizon AS INTEGER) AS horizon, m.value,
         CAST(CASE WHEN m.value IS NULL THEN NULL ELSE len(list_filter(e.e, lambda x: m.value > x)) END AS INTEGER) AS decile
  FROM metrics m LEFT JOIN edges e ON e.flow = m.flow AND e.horizon = m.horizon
), crosswalk AS (
  SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map
)"""

DECILE_RANKS_SQL = f"""
{_WITH_PANEL}, {_RATES}, {_METRICS}
SELECT county_fips, flow, horizon, value, decile, 9 - decile AS rank_inverted FROM deciles
"""

_COMPOSITE = """
composite AS (
  SELECT d.county_fips, c.cbsa, l.population_latest AS population,
         CAST(coalesce(sum(decile) FILTER (WHERE flow = 'pop_change' AND horizon IN (3, 5, 10)), 0) AS INTEGER) AS growth_score,
         CAST(coalesce(sum(decile) FILTER (WHERE flow = 'domestic_mig' AND horizon IN (3, 5, 10)), 0) AS INTEGER) AS domestic_score,
         CAST(coalesce(sum(decile) FILTER (WHERE flow = 'international_mig' AND horizon IN (3, 5, 10)), 0) AS INTEGER) AS international_score
  FROM deciles d LEFT JOIN crosswalk c USING (county_fips) LEFT JOIN latest l USING (county_fips)
  WHERE d.flow <> 'growth_latest'
  GROUP BY d.county_fips, c.cbsa, l.population_latest
)"""

COMPOSITE_SCORES_SQL = f"""
{_WITH_PANEL}, {_RATES}, {_METRICS}, {_COMPOSITE}
SELECT county_fips, cbsa, population, growth_score, domestic_score, international_score,
       growth_score + domestic_score + international_score AS total_score
FROM composite
"""

WATCHLIST_SCORES_SQL = f"""
{_WITH_PANEL}, {_RATES}, {_METRICS}, {_COMPOSITE}
SELECT county_fips, cbsa, population, growth_score, domestic_score, international_score,
       growth_score + domestic_score + international_score AS total_score
FROM composite WHERE cbsa IN ('19990')
"""

LEADERBOARDS_SQL = f"""
{_WITH_PANEL}, {_RATES}, {_METRICS}, named AS (
  SELECT CASE WHEN m.flow = 'growth_latest' THEN m.flow ELSE m.flow || '_' || m.horizon END AS metric,
         m.county_fips, m.value, l.population_latest AS population, l.pop_change_latest AS pop_change,
         count(*) OVER (PARTITION BY m.flow, m.horizon) AS n
  FROM metrics m JOIN latest l USING (county_fips)
), boards AS (
  SELECT *, 'top' AS direction,
         row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, county_fips) AS position
  FROM named
  UNION ALL
  SELECT *, 'bottom' AS direction,
         row_number() OVER (PARTITION BY metric ORDER BY value ASC NULLS LAST, county_fips) AS position
  FROM named
)
SELECT b.metric, b.direction, CAST(b.position AS INTEGER) AS position, b.county_fips, b.value, c.cbsa,
       b.population, b.pop_change
FROM boards b LEFT JOIN crosswalk c USING (county_fips)
WHERE b.position <= round_even(b.n * 0.10, 0)
"""

_METRO_POP = f"""
population_long AS ({POPULATION_LONG_SQL}),
metro_members AS (
  SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL
),
metro_population AS (
  SELECT m.cbsa, l.measure, l.year, CAST(sum(l.value) AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS counties
  FROM population_long l JOIN metro_members m USING (county_fips)
  GROUP BY m.cbsa, l.measure, l.year
)"""

METRO_POPULATION_SQL = f"""
WITH {_METRO_POP}
SELECT cbsa, measure, year, value, counties FROM metro_population
"""

METRO_GROWTH_SQL = f"""
WITH {_METRO_POP}, ranked AS (
  SELECT cbsa, year, value, row_number() OVER (PARTITION BY cbsa ORDER BY year DESC) AS rn
  FROM metro_population WHERE measure = 'population'
)
SELECT a.cbsa, a.year, a.value AS population, a.value::DOUBLE / NULLIF(b.value, 0)::DOUBLE - 1 AS growth
FROM ranked a LEFT JOIN ranked b ON b.cbsa = a.cbsa AND b.rn = 5
WHERE a.rn = 1
"""

METRO_MIGRATION_SHARE_SQL = f"""
WITH {_METRO_POP}, ranked AS (
  SELECT cbsa, year, value, row_number() OVER (PARTITION BY cbsa ORDER BY year DESC) AS rn
  FROM metro_population WHERE measure = 'pop_change'
)
SELECT r.cbsa, CAST(sum(n.value) AS BIGINT) AS net_mig_5, CAST(sum(r.value) AS BIGINT) AS change_5,
       sum(n.value)::DOUBLE / NULLIF(sum(r.value), 0)::DOUBLE AS share
FROM ranked r
LEFT JOIN metro_population n ON n.cbsa = r.cbsa AND n.year = r.year AND n.measure = 'net_mig'
WHERE r.rn <= 5
GROUP BY r.cbsa
"""

METRO_LEADERBOARDS_SQL = f"""
WITH {_METRO_POP}, candidates AS (
  SELECT cbsa, value AS population FROM metro_population WHERE measure = 'population' AND year = 2019
), metrics AS (
  SELECT c.cbsa, c.population, f.flow, h.horizon,
         CAST(coalesce(sum(x.value) FILTER (WHERE x.measure = f.flow), 0) AS DOUBLE) AS count_value,
         avg(x.value) FILTER (WHERE x.measure = f.flow)
           / NULLIF(avg(x.value) FILTER (WHERE x.measure = 'population'), 0) AS rate_value
  FROM candidates c
  CROSS JOIN (VALUES ('pop_change'), ('domestic_mig'), ('international_mig')) f(flow)
  CROSS JOIN (VALUES (1), (3), (5), (10)) h(horizon)
  LEFT JOIN metro_population x
    ON x.cbsa = c.cbsa AND x.year BETWEEN 2020 - h.horizon AND 2019 AND x.measure IN (f.flow, 'population')
  GROUP BY c.cbsa, c.population, f.flow, h.horizon
), named AS (
  SELECT cbsa, population, flow || '_' || horizon || '_rate' AS metric, rate_value AS value FROM metrics
  UNION ALL
  SELECT cbsa, population, flow || '_' || horizon || '_count', count_value FROM metrics
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY metric) AS m FROM named
), boards AS (
  SELECT *, 'top' AS direction,
         row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, cbsa) AS position FROM sized
  UNION ALL
  SELECT *, 'bottom' AS direction,
         row_number() OVER (PARTITION BY metric ORDER BY value ASC NULLS LAST, cbsa) AS position FROM sized
)
SELECT metric, direction, CAST(position AS INTEGER) AS position, cbsa, value, population
FROM boards WHERE position <= round_even(m * 0.10, 0)
"""

_CROSSWALK = """
crosswalk AS (
  SELECT DISTINCT m.county_fips, m.county_name, m.state_fips, s.state_name, s.abbreviation AS state,
         m.cbsa_code AS cbsa, m.cbsa_title, m.division_code AS division, m.division_title, m.area_type
  FROM county_metro_map m LEFT JOIN state_codes s USING (state_fips)
)"""

GROWTH_SERIES_BY_STATE_SQL = f"""
{_WITH_PANEL}, {_CROSSWALK}, growth AS (
  SELECT a.county_fips, a.year, a.population::DOUBLE / NULLIF(b.population, 0)::DOUBLE - 1 AS growth
  FROM panel a LEFT JOIN panel b ON b.county_fips = a.county_fips AND b.year = a.year - 1
  WHERE a.population IS NOT NULL
)
SELECT c.state, g.county_fips, c.county_name, g.year, g.growth
FROM growth g JOIN crosswalk c USING (county_fips)
WHERE c.state IS NOT NULL
"""

STATE_TOTALS_SQL = f"""
WITH {_CROSSWALK}, totals AS ({TRAILING_TOTALS_SQL})
SELECT c.state_fips, t.flow, t.horizon, CAST(sum(t.total) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS counties
FROM totals t JOIN crosswalk c USING (county_fips)
WHERE c.state_fips IS NOT NULL
GROUP BY c.state_fips, t.flow, t.horizon
"""

# --- geography ------------------------------------------------------------------------

CROSSWALK_WITH_STATES_SQL = f"""
WITH {_CROSSWALK}
SELECT * FROM crosswalk
"""

METRO_AREA_COUNTIES_SQL = f"""
WITH {_CROSSWALK}
SELECT county_fips, cbsa, division, area_type FROM crosswalk
WHERE area_type IN ('Metropolitan Statistical Area')
"""

DISTINCT_METROS_SQL = """
SELECT cbsa_code AS cbsa,
       arg_min(cbsa_title, county_fips) AS cbsa_title,
       CAST(count(DISTINCT county_fips) AS BIGINT) AS counties,
       coalesce(arg_min(area_type, county_fips) = 'Micropolitan Statistical Area', false) AS is_micro
FROM county_metro_map WHERE cbsa_code IS NOT NULL
GROUP BY cbsa_code
"""

METRO_DIVISIONS_SQL = """
SELECT cbsa_code AS cbsa,
       coalesce(list_sort(list_distinct(list(division_code) FILTER (WHERE division_code IS NOT NULL))), []) AS divisions
FROM county_metro_map
WHERE cbsa_code IS NOT NULL
  AND county_fips IN (SELECT state || county FROM population_estimates WHERE county <> '000')
GROUP BY cbsa_code
"""

UNMATCHED_AREAS_SQL = """
SELECT DISTINCT area_fips FROM employment_annual
WHERE area_fips NOT IN (SELECT state || county FROM population_estimates WHERE county <> '000')
"""

# --- employment -----------------------------------------------------------------------

_EMP_MEASURES = [
    "annual_avg_estabs", "annual_avg_emplvl", "total_annual_wages", "taxable_annual_wages",
    "annual_contributions", "annual_avg_wkly_wage", "avg_annual_pay",
]
_SUPPRESSED = "coalesce(disclosure_code = 'N', false)"

EMPLOYMENT_CLEAN_SQL = (
    """
WITH e AS (
  SELECT DISTINCT ON (area_fips, own_code, industry_code, size_code, year, qtr) * FROM employment_annual
)
SELECT area_fips, own_code,
       CASE own_code WHEN '1' THEN 'Federal Government' WHEN '2' THEN 'State Government'
                     WHEN '3' THEN 'Local Government' WHEN '5' THEN 'Private' ELSE own_code END AS ownership,
       industry_code, agglvl_code, size_code, year, qtr, """
    + _SUPPRESSED
    + " AS suppressed, CAST(annual_avg_estabs AS DOUBLE) AS annual_avg_estabs, "
    + ", ".join(
        f"CASE WHEN {_SUPPRESSED} THEN NULL ELSE CAST({m} AS DOUBLE) END AS {m}" for m in _EMP_MEASURES[1:]
    )
    + "\nFROM e\n"
)

_COUNTY_TOTALS = f"""
clean AS ({EMPLOYMENT_CLEAN_SQL}),
county_totals AS (
  SELECT area_fips AS county_fips, year, TRY_CAST(agglvl_code AS INTEGER) AS agglvl, {", ".join(_EMP_MEASURES)}
  FROM clean
  WHERE industry_code = '10' AND own_code = '0' AND agglvl_code IS NOT NULL
    AND area_fips IN (SELECT state || county FROM population_estimates WHERE county <> '000')
)"""

COUNTY_EMPLOYMENT_TOTALS_SQL = f"""
WITH {_COUNTY_TOTALS}
SELECT * FROM county_totals
"""

INDUSTRIES_BY_EMPLOYMENT_SQL = f"""
WITH clean AS ({EMPLOYMENT_CLEAN_SQL})
SELECT area_fips, year, own_code, ownership, industry_code, annual_avg_emplvl,
       CAST(row_number() OVER (PARTITION BY area_fips, year
                               ORDER BY annual_avg_emplvl DESC NULLS LAST, own_code, industry_code) AS INTEGER) AS rank
FROM clean WHERE industry_code <> '10'
"""

_METRO_EMP = f"""
clean AS ({EMPLOYMENT_CLEAN_SQL}),
county_means AS (
  SELECT area_fips, year, {", ".join(f"avg({m}) AS {m}" for m in _EMP_MEASURES)}
  FROM clean WHERE industry_code = '10' GROUP BY area_fips, year
),
members AS (
  SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL
),
metro AS (
  SELECT m.cbsa, c.year, {", ".join(f"sum(c.{x}) AS {x}" for x in _EMP_MEASURES)},
         list_sort(list_distinct(list(c.area_fips))) AS members
  FROM county_means c JOIN members m ON m.county_fips = c.area_fips
  GROUP BY m.cbsa, c.year
)"""

METRO_EMPLOYMENT_SQL = f"""
WITH {_METRO_EMP}
SELECT * FROM metro
"""

_GROWTH_MEASURES = [
    "annual_avg_emplvl", "annual_avg_wkly_wage", "annual_contributions",
    "avg_annual_pay", "taxable_annual_wages", "total_annual_wages",
]
_EMP_GROWTH = f"""
{_METRO_EMP},
metro_long AS (
  UNPIVOT (SELECT cbsa, year, {", ".join(_GROWTH_MEASURES)} FROM metro)
  ON {", ".join(_GROWTH_MEASURES)} INTO NAME measure VALUE value
),
growth AS (
  SELECT c.cbsa, x.measure, CAST(s.span AS INTEGER) AS span, CAST(s.end_year AS INTEGER) AS end_year,
         a.value / NULLIF(b.value, 0) - 1 AS change
  FROM (SELECT DISTINCT cbsa FROM metro) c
  CROSS JOIN (VALUES {", ".join(f"('{m}')" for m in _GROWTH_MEASURES)}) x(measure)
  CROSS JOIN (VALUES (1, 2016), (1, 2017), (1, 2018), (3, 2018)) s(span, end_year)
  LEFT JOIN metro_long a ON a.cbsa = c.cbsa AND a.measure = x.measure AND a.year = s.end_year
  LEFT JOIN metro_long b ON b.cbsa = c.cbsa AND b.measure = x.measure AND b.year = s.end_year - s.span
)"""

EMPLOYMENT_GROWTH_SQL = f"""
WITH {_EMP_GROWTH}
SELECT cbsa, measure, span, end_year, change FROM growth
"""

EMPLOYMENT_SCORE_SQL = f"""
WITH {_EMP_GROWTH},
three AS (SELECT * FROM growth WHERE span = 3),
edges AS (
  SELECT measure, quantile_cont(change, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM three WHERE change IS NOT NULL GROUP BY measure
),
parts AS (
  SELECT t.cbsa,
         CASE WHEN t.change IS NULL THEN NULL
              WHEN t.measure = 'taxable_annual_wages' THEN 9 - len(list_filter(e.e, lambda x: t.change > x))
              ELSE len(list_filter(e.e, lambda x: t.change > x)) END AS part
  FROM three t LEFT JOIN edges e USING (measure)
)
SELECT m.cbsa, CAST(coalesce((SELECT sum(part) FROM parts p WHERE p.cbsa = m.cbsa), 0) AS INTEGER) AS score,
       max(m.avg_annual_pay) FILTER (WHERE m.year = 2018) AS avg_annual_pay,
       max(m.annual_avg_emplvl) FILTER (WHERE m.year = 2018) AS annual_avg_emplvl
FROM metro m GROUP BY m.cbsa
"""

EMPLOYMENT_BY_YEAR_WIDE_SQL = f"""
WITH {_COUNTY_TOTALS}
SELECT county_fips, {", ".join(f"max({m}) FILTER (WHERE year = {y}) AS {m}_{y}" for m in _EMP_MEASURES for y in (2015, 2016, 2017, 2018))}
FROM county_totals GROUP BY county_fips
"""


# --- survey ---------------------------------------------------------------------------

_SURVEY_VALUE = "TRY_CAST(r[2] AS DOUBLE)"
SURVEY_LONG_SQL = f"""
WITH winners AS (
  SELECT * FROM survey_payloads
  QUALIFY row_number() OVER (PARTITION BY variable, year ORDER BY fetched_at DESC, fetch_id DESC) = 1
), data_rows AS (
  SELECT variable, year, unnest(json_transform(body, '[["VARCHAR"]]')[2:]) AS r FROM winners
)
SELECT r[3] || r[4] AS geo_id, CAST(year AS INTEGER) AS year, variable, r[1] AS name,
       CASE WHEN {_SURVEY_VALUE} IS NULL OR isnan({_SURVEY_VALUE}) OR isinf({_SURVEY_VALUE})
                 OR {_SURVEY_VALUE} = -666666666 THEN NULL ELSE {_SURVEY_VALUE} END AS value
FROM data_rows
"""

_CATALOG = [
    "B01003_001E", "B11001_001E", "B25010_001E", "B19013_001E", "B01002_001E",
    "B25003_001E", "B25003_003E", "B15003_022E", "B15003_023E", "B25064_001E",
]
_SURVEY_REPORT = (
    "SELECT geo_id, year, "
    + ", ".join(f"max(value) FILTER (WHERE variable = '{v}') AS {v.lower()}" for v in _CATALOG)
    + " FROM survey_long WHERE variable IN (SELECT variable FROM survey_catalog) GROUP BY geo_id, year"
)

SURVEY_REPORT_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL})
{_SURVEY_REPORT}
"""

_METRO_MEANS = """
metro_members AS (
  SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL
),
metro_means AS (
  SELECT m.cbsa, s.year,
         avg(value) FILTER (WHERE variable = 'B11001_001E') AS households,
         avg(value) FILTER (WHERE variable = 'B25010_001E') AS household_size,
         avg(value) FILTER (WHERE variable = 'B19013_001E') AS median_income,
         avg(value) FILTER (WHERE variable = 'B01002_001E') AS median_age,
         avg(value) FILTER (WHERE variable = 'B25003_001E') AS occupied_units,
         avg(value) FILTER (WHERE variable = 'B15003_022E') AS bachelors,
         avg(value) FILTER (WHERE variable = 'B15003_023E') AS masters
  FROM survey_long s JOIN metro_members m ON m.county_fips = s.geo_id
  GROUP BY m.cbsa, s.year
)"""

METRO_SURVEY_MEANS_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}), {_METRO_MEANS}
SELECT * FROM metro_means
"""

WEIGHTED_INCOME_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}),
metro_members AS (
  SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL
),
pairs AS (
  SELECT geo_id, year,
         max(value) FILTER (WHERE variable = 'B19013_001E') AS income,
         max(value) FILTER (WHERE variable = 'B11001_001E') AS households
  FROM survey_long GROUP BY geo_id, year
)
SELECT m.cbsa, p.year, sum(p.income * p.households) / NULLIF(sum(p.households), 0) AS income,
       sum(p.households) AS households
FROM pairs p JOIN metro_members m ON m.county_fips = p.geo_id
WHERE p.income IS NOT NULL AND p.households IS NOT NULL
GROUP BY m.cbsa, p.year
"""

METRO_INCOME_GROWTH_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}), {_METRO_MEANS},
ranked AS (
  SELECT cbsa, year, median_income AS income, row_number() OVER (PARTITION BY cbsa ORDER BY year DESC) AS rn
  FROM metro_means WHERE median_income IS NOT NULL
)
SELECT a.cbsa, a.year, a.income, a.income / NULLIF(b.income, 0) - 1 AS growth
FROM ranked a LEFT JOIN ranked b ON b.cbsa = a.cbsa AND b.rn = 5
WHERE a.rn = 1
"""

LABEL_VARIABLES_SQL = """
WITH parts AS (
  SELECT variable, trim(universe) AS u, replace(trim(table_title), '(Dollars)', '') AS t FROM survey_catalog
)
SELECT variable,
       CASE WHEN regexp_full_match(variable, '[A-Za-z0-9]+_[0-9]{3,4}E')
            THEN u || ', ' || CASE WHEN t = u THEN '' ELSE t END || '(' || variable || ')'
            ELSE variable END AS label
FROM parts
"""

MISSING_VARIABLES_SQL = """
WITH vintages AS (SELECT DISTINCT year FROM survey_payloads),
present AS (SELECT DISTINCT variable, year FROM survey_payloads),
grid AS (
  SELECT CAST(y.year AS INTEGER) AS year, c.variable, split_part(c.variable, '_', 1) AS table_group,
         p.variable IS NULL AS missing
  FROM survey_catalog c CROSS JOIN vintages y
  LEFT JOIN present p ON p.variable = c.variable AND p.year = y.year
)
SELECT year, variable, table_group, missing FROM grid
WHERE (year, table_group) IN (SELECT year, table_group FROM grid WHERE missing)
"""

DERIVED_RATIOS_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}),
wide AS (
  SELECT geo_id, year,
         max(value) FILTER (WHERE variable = 'B25003_003E') AS renters,
         count(*) FILTER (WHERE variable = 'B25003_003E') AS has_renters,
         max(value) FILTER (WHERE variable = 'B25003_001E') AS occupied,
         count(*) FILTER (WHERE variable = 'B25003_001E') AS has_occupied,
         max(value) FILTER (WHERE variable = 'B15003_022E') AS bachelors,
         count(*) FILTER (WHERE variable = 'B15003_022E') AS has_bachelors,
         max(value) FILTER (WHERE variable = 'B01003_001E') AS people,
         count(*) FILTER (WHERE variable = 'B01003_001E') AS has_people
  FROM survey_long GROUP BY geo_id, year
)
SELECT geo_id, year, 'renter_share' AS ratio, renters / NULLIF(occupied, 0) AS value
FROM wide WHERE has_renters > 0 OR has_occupied > 0
UNION ALL
SELECT geo_id, year, 'bachelors_share', bachelors / NULLIF(people, 0)
FROM wide WHERE has_bachelors > 0 OR has_people > 0
"""

VINTAGE_DELTAS_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}),
wide AS (
  SELECT geo_id, variable,
         max(value) FILTER (WHERE year = 2010) AS start_value,
         max(value) FILTER (WHERE year = 2019) AS end_value
  FROM survey_long WHERE year IN (2010, 2019) GROUP BY geo_id, variable
)
SELECT geo_id, variable, start_value, end_value, (end_value - start_value) / NULLIF(start_value, 0) AS delta
FROM wide
"""

SURVEY_WITH_EMPLOYMENT_SQL = f"""
WITH survey_long AS ({SURVEY_LONG_SQL}), report AS ({_SURVEY_REPORT}), {_COUNTY_TOTALS}
SELECT coalesce(r.geo_id, e.county_fips) AS county_fips, coalesce(r.year, e.year) AS year,
       r.b19013_001e AS median_income, r.b11001_001e AS households, e.annual_avg_emplvl, e.avg_annual_pay
FROM report r FULL OUTER JOIN county_totals e ON e.county_fips = r.geo_id AND e.year = r.year
"""

SURVEY_INCREMENTAL_LOAD_SQL = SURVEY_LONG_SQL

# --- permits and rents ----------------------------------------------------------------

PERMITS_MONTHLY_SQL = """
SELECT cbsa, period, max(units_total) AS units_total, max(units_1) AS units_1, max(units_2) AS units_2,
       max(units_3_4) AS units_3_4, max(units_5_or_more) AS units_5plus
FROM building_permits GROUP BY cbsa, period
"""

_PERMITS_YEARLY = f"""
monthly AS ({PERMITS_MONTHLY_SQL}),
yearly AS (
  SELECT cbsa, CAST(year(period) AS INTEGER) AS year,
         CAST(sum(units_total) AS BIGINT) AS units_total, CAST(sum(units_1) AS BIGINT) AS units_1,
         CAST(sum(units_2) AS BIGINT) AS units_2, CAST(sum(units_3_4) AS BIGINT) AS units_3_4,
         CAST(sum(units_5plus) AS BIGINT) AS units_5plus, CAST(count(*) AS BIGINT) AS months
  FROM monthly GROUP BY cbsa, year(period)
)"""

PERMITS_BY_YEAR_SQL = f"""
WITH {_PERMITS_YEARLY}
SELECT * FROM yearly
"""

PERMITS_LATEST_YEAR_SQL = f"""
WITH {_PERMITS_YEARLY}
SELECT * FROM yearly WHERE year = (SELECT max(year) FROM yearly)
"""

PERMITS_RECENT_AVERAGE_SQL = f"""
WITH {_PERMITS_YEARLY}
SELECT cbsa, CAST(count(*) AS BIGINT) AS years, avg(units_total) AS avg_units_total, avg(units_5plus) AS avg_units_5plus
FROM yearly
WHERE year BETWEEN (SELECT max(year) FROM yearly) - 6 AND (SELECT max(year) FROM yearly) - 1
GROUP BY cbsa
"""

PERMIT_TREND_SQL = f"""
WITH monthly AS ({PERMITS_MONTHLY_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY period DESC) AS rn FROM monthly)
SELECT cbsa, CAST(count(*) AS BIGINT) AS months,
       avg(units_5plus) FILTER (WHERE rn <= 36) * 12 AS recent,
       avg(units_5plus) FILTER (WHERE rn > 36) * 12 AS history
FROM numbered GROUP BY cbsa
"""

ATTACH_METRO_PERMITS_SQL = f"""
WITH {_PERMITS_YEARLY},
latest AS (SELECT * FROM yearly WHERE year = (SELECT max(year) FROM yearly)),
members AS (SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL)
SELECT m.county_fips, m.cbsa, l.year, l.units_total, l.units_5plus
FROM members m JOIN latest l USING (cbsa)
"""

MONTHLY_RENT_LONG_SQL = """
WITH wide AS (SELECT DISTINCT ON (market_id, sheet) * FROM rent_monthly_wide),
cells AS (
  UNPIVOT (SELECT market_id, sheet, COLUMNS('^[a-z]{3}_[0-9]{2}$') FROM wide)
  ON COLUMNS(* EXCLUDE (market_id, sheet)) INTO NAME label VALUE value
)
SELECT market_id,
       CASE sheet WHEN 'Effective Rents' THEN 'rent' WHEN 'Occupancy' THEN 'occupancy' END AS metric,
       make_date(CAST(right(label, 2) AS INTEGER) + CASE WHEN CAST(right(label, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
                 CAST((strpos('janfebmaraprmayjunjulaugsepoctnovdec', left(label, 3)) + 2) / 3 AS INTEGER), 1) AS date,
       CAST(value AS DOUBLE) AS value
FROM cells WHERE sheet IN ('Effective Rents', 'Occupancy')
"""

_LATEST_MONTHLY = f"""
rent_long AS ({MONTHLY_RENT_LONG_SQL}),
latest_monthly AS (
  SELECT market_id, metric, date, value FROM rent_long
  QUALIFY row_number() OVER (PARTITION BY market_id, metric ORDER BY date DESC) = 1
)"""

LATEST_MONTHLY_VALUE_SQL = f"""
WITH {_LATEST_MONTHLY}
SELECT * FROM latest_monthly
"""

MONTHLY_RENT_GROWTH_SQL = f"""
WITH {_LATEST_MONTHLY}
SELECT l.market_id, l.date, l.value AS rent, l.value / NULLIF(b.value, 0) - 1 AS growth
FROM latest_monthly l
LEFT JOIN rent_long b ON b.market_id = l.market_id AND b.metric = 'rent'
 AND b.date = CAST(l.date - INTERVAL 12 MONTH AS DATE)
WHERE l.metric = 'rent'
"""

_FALLBACK = f"""
{_LATEST_MONTHLY},
metros AS (SELECT DISTINCT cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL),
divisions AS (
  SELECT DISTINCT cbsa_code AS cbsa, division_code AS division FROM county_metro_map
  WHERE cbsa_code IS NOT NULL AND division_code IS NOT NULL
),
by_division AS (
  SELECT d.cbsa, count(*) AS n, count(l.value) AS with_rent, avg(l.value) AS mean_rent
  FROM divisions d LEFT JOIN latest_monthly l ON l.market_id = d.division AND l.metric = 'rent'
  GROUP BY d.cbsa
),
fallback AS (
  SELECT m.cbsa,
         coalesce(direct.value, CASE WHEN b.n > 0 AND b.with_rent = b.n THEN b.mean_rent END) AS rent,
         CASE WHEN direct.value IS NOT NULL THEN 'metro'
              WHEN b.n > 0 AND b.with_rent = b.n THEN 'divisions' END AS source
  FROM metros m
  LEFT JOIN latest_monthly direct ON direct.market_id = m.cbsa AND direct.metric = 'rent'
  LEFT JOIN by_division b ON b.cbsa = m.cbsa
)"""

LATEST_RENT_WITH_FALLBACK_SQL = f"""
WITH {_FALLBACK}
SELECT * FROM fallback
"""

QUARTERLY_RENT_CLEAN_SQL = """
WITH labelled AS (
  SELECT *, regexp_replace(period, '\\s+', '', 'g') AS period_label FROM rent_quarterly
)
SELECT DISTINCT cbsa_code AS cbsa,
       last_day(make_date(CAST(left(period_label, 4) AS INTEGER), CAST(right(period_label, 1) AS INTEGER) * 3, 1)) AS as_of_date,
       period_label, market_effective_rent_unit AS rent, occupancy_rate AS occupancy,
       market_effective_rent_growth_12_mo AS rent_growth_12m, median_household_income AS median_income, cap_rate
FROM labelled
"""

_LATEST_QUARTER = f"""
quarterly AS ({QUARTERLY_RENT_CLEAN_SQL}),
latest_quarter AS (
  SELECT cbsa, as_of_date, rent, occupancy, rent_growth_12m FROM quarterly
  QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY as_of_date DESC) = 1
)"""

LATEST_QUARTERLY_VALUES_SQL = f"""
WITH {_LATEST_QUARTER}
SELECT * FROM latest_quarter
"""

_ANNUAL_FEED = f"""
quarterly AS ({QUARTERLY_RENT_CLEAN_SQL}),
annual AS (
  SELECT cbsa, CAST(year(as_of_date) AS INTEGER) AS year, rent_growth_12m, median_income, cap_rate FROM quarterly
  QUALIFY row_number() OVER (PARTITION BY cbsa, year(as_of_date) ORDER BY as_of_date DESC) = 1
)"""

INCOME_HORIZON_CHANGE_SQL = f"""
WITH {_ANNUAL_FEED},
wide AS (
  SELECT cbsa,
         max(median_income) FILTER (WHERE year = 2019) AS income,
         max(median_income) FILTER (WHERE year = 2016) AS income_3,
         max(median_income) FILTER (WHERE year = 2014) AS income_5,
         max(median_income) FILTER (WHERE year = 2009) AS income_10
  FROM annual GROUP BY cbsa
)
SELECT cbsa, income, income_3, income_5, income_10,
       income / NULLIF(income_3, 0) - 1 AS change_3,
       income / NULLIF(income_5, 0) - 1 AS change_5,
       income / NULLIF(income_10, 0) - 1 AS change_10
FROM wide
"""

RENT_CORRELATIONS_SQL = f"""
WITH {_ANNUAL_FEED}, {_METRO_POP},
pop AS (SELECT cbsa, year, value FROM metro_population WHERE measure = 'population'),
growth AS (
  SELECT a.cbsa, a.year, a.value::DOUBLE / NULLIF(b.value, 0)::DOUBLE - 1 AS population_growth
  FROM pop a LEFT JOIN pop b ON b.cbsa = a.cbsa AND b.year = a.year - 1
),
joined AS (
  SELECT f.cbsa, f.year, f.rent_growth_12m AS g, f.median_income, f.cap_rate, p.population_growth
  FROM annual f LEFT JOIN growth p ON p.cbsa = f.cbsa AND p.year = f.year
),
corrs AS (
  SELECT cbsa,
         corr(g, population_growth) FILTER (WHERE year BETWEEN 2011 AND 2019) AS cp,
         corr(g, median_income) FILTER (WHERE year BETWEEN 2011 AND 2019) AS ci,
         corr(g, cap_rate) FILTER (WHERE year BETWEEN 2011 AND 2019) AS cc
  FROM joined GROUP BY cbsa
)
SELECT cbsa, CASE WHEN isnan(cp) THEN NULL ELSE cp END AS corr_population,
       CASE WHEN isnan(ci) THEN NULL ELSE ci END AS corr_income,
       CASE WHEN isnan(cc) THEN NULL ELSE cc END AS corr_cap_rate
FROM corrs
"""

RENT_AFFORDABILITY_SQL = f"""
WITH {_FALLBACK}, {_LATEST_QUARTER}, survey_long AS ({SURVEY_LONG_SQL}), {_METRO_MEANS},
income AS (
  SELECT cbsa, median_income AS income FROM metro_means WHERE median_income IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY year DESC) = 1
)
SELECT m.cbsa, f.rent AS rent_monthly, q.rent AS rent_quarterly, i.income,
       ((f.rent + q.rent) / 2) / NULLIF(i.income / 12, 0) AS affordability
FROM metros m
LEFT JOIN fallback f USING (cbsa)
LEFT JOIN latest_quarter q USING (cbsa)
LEFT JOIN income i USING (cbsa)
"""

# --- macro series ---------------------------------------------------------------------

_CURRENT = """
current_obs AS (
  SELECT series_id, date, value, loaded_at FROM macro_series
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC) = 1
),
observations AS (SELECT * FROM current_obs WHERE value IS NOT NULL)"""

MACRO_SERIES_CURRENT_SQL = f"""
WITH {_CURRENT}
SELECT o.series_id, o.date, o.value, c.label, c.area, c.frequency
FROM observations o LEFT JOIN series_catalog c USING (series_id)
"""

SERIES_REVISION_MERGE_SQL = f"""
WITH {_CURRENT}
SELECT series_id, date, value, loaded_at FROM observations
"""

STATE_UNEMPLOYMENT_MATRIX_SQL = f"""
WITH {_CURRENT},
states AS (SELECT state_fips, abbreviation AS state, abbreviation || 'UR' AS series_id FROM state_codes),
first_state AS (
  SELECT series_id FROM states WHERE series_id IN (SELECT series_id FROM observations)
  ORDER BY state_fips LIMIT 1
),
spine AS (SELECT date FROM observations WHERE series_id = (SELECT series_id FROM first_state))
SELECT s.date, st.state, o.value
FROM spine s CROSS JOIN states st
LEFT JOIN observations o ON o.series_id = st.series_id AND o.date = s.date
"""

HOUSE_PRICE_MATRIX_SQL = f"""
WITH {_CURRENT},
hpx AS (SELECT series_id, area, ordinal FROM series_catalog WHERE starts_with(series_id, 'HPX')),
counts AS (
  SELECT h.series_id, h.ordinal, count(o.date) AS n
  FROM hpx h JOIN observations o USING (series_id) GROUP BY h.series_id, h.ordinal
),
spine_series AS (SELECT series_id FROM counts ORDER BY n DESC, ordinal, series_id LIMIT 1),
spine AS (SELECT date FROM observations WHERE series_id = (SELECT series_id FROM spine_series))
SELECT s.date, h.series_id, h.area, o.value
FROM spine s CROSS JOIN hpx h
LEFT JOIN observations o ON o.series_id = h.series_id AND o.date = s.date
"""

# --- composed reports -----------------------------------------------------------------

_YEARLY = [
    ("growth", "yoy", "growth"),
    ("acceleration", "acc", "acceleration"),
    ("births_ratio", "nat", "births_ratio"),
    ("deaths_ratio", "nat", "deaths_ratio"),
    ("domestic_ratio", "mig", "domestic_ratio"),
    ("international_ratio", "mig", "international_ratio"),
]
_REPORT_YEARS = range(2011, 2020)
_RATE_FLOWS = ["pop_change", "domestic_mig", "international_mig", "deaths", "births"]
_LABELS = "x.county_name, x.state, x.cbsa, x.cbsa_title"


def _spread(table: str, items: list[tuple[str, str]]) -> str:
    """Per-county subquery of ``table`` with one filtered max per (output name, condition)."""
    cols = ", ".join(f"max({cond.split('|')[1]}) FILTER (WHERE {cond.split('|')[0]}) AS {name}" for name, cond in items)
    return f"SELECT county_fips, {cols} FROM {table} GROUP BY county_fips"


_RELATIVE_PARTS = {
    t: _spread(t, [(f"{name}_{y}", f"year = {y}|{col}") for name, tt, col in _YEARLY if tt == t for y in _REPORT_YEARS])
    for t in ("yoy", "acc", "nat", "mig")
}

RELATIVE_REPORT_SQL = f"""
WITH {_CROSSWALK}, yoy AS ({YOY_GROWTH_SQL}), acc AS ({GROWTH_ACCELERATION_SQL}),
nat AS ({NATURAL_INCREASE_RATIOS_SQL}), mig AS ({MIGRATION_RATIOS_SQL}), tr AS ({TRAILING_RATES_SQL}),
yoy_w AS ({_RELATIVE_PARTS["yoy"]}), acc_w AS ({_RELATIVE_PARTS["acc"]}),
nat_w AS ({_RELATIVE_PARTS["nat"]}), mig_w AS ({_RELATIVE_PARTS["mig"]}),
tr_w AS ({_spread("tr", [(f"rate_{f}_{h}", f"flow = '{f}' AND horizon = {h}|rate") for f in _RATE_FLOWS for h in (2, 3, 5, 10)])})
SELECT t.county_fips, {_LABELS},
       {", ".join(f"{name}_{y}" for name, _, _ in _YEARLY for y in _REPORT_YEARS)},
       {", ".join(f"rate_{f}_{h}" for f in _RATE_FLOWS for h in (2, 3, 5, 10))}
FROM tr_w t LEFT JOIN yoy_w USING (county_fips) LEFT JOIN acc_w USING (county_fips)
LEFT JOIN nat_w USING (county_fips) LEFT JOIN mig_w USING (county_fips)
LEFT JOIN crosswalk x USING (county_fips)
"""

ABSOLUTE_REPORT_SQL = f"""
WITH {_CROSSWALK}, tt AS ({TRAILING_TOTALS_SQL}),
tt_w AS ({_spread("tt", [(f"total_{f}_{h}", f"flow = '{f}' AND horizon = {h}|total") for f in _RATE_FLOWS for h in (1, 2, 3, 5, 10)])})
SELECT t.county_fips, {_LABELS}, {", ".join(f"total_{f}_{h}" for f in _RATE_FLOWS for h in (1, 2, 3, 5, 10))}
FROM tt_w t LEFT JOIN crosswalk x USING (county_fips)
"""

_DASHBOARD_SURVEY = [
    ("median_income", "B19013_001E"),
    ("households", "B11001_001E"),
    ("household_size", "B25010_001E"),
    ("median_age", "B01002_001E"),
    ("median_rent", "B25064_001E"),
]

COUNTY_DASHBOARD_SQL = f"""
WITH {_CROSSWALK}, sl AS ({SURVEY_LONG_SQL}), emp AS ({COUNTY_EMPLOYMENT_TOTALS_SQL}),
tr AS ({TRAILING_RATES_SQL}), tt AS ({TRAILING_TOTALS_SQL}), mix AS ({MIGRATION_MIX_SQL}),
pl AS ({POPULATION_LONG_SQL}),
survey AS (
  SELECT geo_id AS county_fips,
         {", ".join(f"max(value) FILTER (WHERE variable = '{v}') AS {n}" for n, v in _DASHBOARD_SURVEY)}
  FROM sl WHERE year = 2019 GROUP BY geo_id
), latest AS (
  SELECT county_fips,
         max(value) FILTER (WHERE measure = 'population' AND year = 2019) AS population,
         max(value) FILTER (WHERE measure = 'pop_change' AND year = 2019) AS pop_change
  FROM pl GROUP BY county_fips HAVING count(*) FILTER (WHERE measure = 'population') > 0
), rates AS ({_spread("tr", [(f"growth_rate_{h}", f"flow = 'pop_change' AND horizon = {h}|rate") for h in (3, 5, 10)])}),
counts AS ({_spread("tt", [(f"growth_count_{h}", f"flow = 'pop_change' AND horizon = {h}|total") for h in (1, 3, 5, 10)])})
SELECT x.county_fips, {_LABELS}, CAST(l.population AS BIGINT) AS population,
       {", ".join(f"s.{n}" for n, _ in _DASHBOARD_SURVEY)},
       e.annual_avg_estabs, e.annual_avg_emplvl, e.total_annual_wages, e.taxable_annual_wages,
       e.annual_contributions, e.annual_avg_wkly_wage, e.avg_annual_pay,
       l.pop_change::DOUBLE / NULLIF(l.population, 0)::DOUBLE AS growth_rate_1,
       r.growth_rate_3, r.growth_rate_5, r.growth_rate_10,
       c.growth_count_1, c.growth_count_3, c.growth_count_5, c.growth_count_10,
       m.net_latest, m.net_5y, m.domestic_share, m.international_share, m.net_5y_rate
FROM crosswalk x JOIN survey s USING (county_fips)
LEFT JOIN (SELECT * FROM emp WHERE year = 2018) e USING (county_fips)
LEFT JOIN latest l USING (county_fips) LEFT JOIN rates r USING (county_fips)
LEFT JOIN counts c USING (county_fips) LEFT JOIN mix m USING (county_fips)
WHERE x.cbsa IS NOT NULL AND s.median_income IS NOT NULL
"""

METRO_SCORECARD_SQL = f"""
WITH metros AS ({DISTINCT_METROS_SQL}), mg AS ({METRO_GROWTH_SQL}), ms AS ({METRO_MIGRATION_SHARE_SQL}),
mi AS ({METRO_INCOME_GROWTH_SQL}), rf AS ({LATEST_RENT_WITH_FALLBACK_SQL}), rg AS ({MONTHLY_RENT_GROWTH_SQL}),
lm AS ({LATEST_MONTHLY_VALUE_SQL}), lq AS ({LATEST_QUARTERLY_VALUES_SQL}), pt AS ({PERMIT_TREND_SQL})
SELECT m.cbsa, m.cbsa_title, mg.population, mg.growth AS population_growth, ms.net_mig_5,
       ms.share AS migration_share, mi.income, mi.growth AS income_growth, rf.rent AS rent_monthly,
       rg.growth AS rent_growth_monthly, lm.value AS occupancy_monthly, lq.rent AS rent_quarterly,
       lq.rent_growth_12m AS rent_growth_quarterly, lq.occupancy AS occupancy_quarterly,
       ((rf.rent + lq.rent) / 2) / NULLIF(mi.income / 12, 0) AS affordability,
       pt.recent AS permits_recent, pt.history AS permits_history
FROM metros m LEFT JOIN mg USING (cbsa) LEFT JOIN ms USING (cbsa) LEFT JOIN mi USING (cbsa)
LEFT JOIN rf USING (cbsa) LEFT JOIN rg ON rg.market_id = m.cbsa
LEFT JOIN lm ON lm.market_id = m.cbsa AND lm.metric = 'occupancy'
LEFT JOIN lq USING (cbsa) LEFT JOIN pt USING (cbsa)
"""

VINTAGE_COMPARISON_SQL = f"""
WITH sl AS ({SURVEY_LONG_SQL}), mv AS ({MISSING_VARIABLES_SQL}), lab AS ({LABEL_VARIABLES_SQL}),
spec(name, num, den) AS (VALUES ('renter_share', 'B25003_003E', 'B25003_001E'),
                                ('bachelors_share', 'B15003_022E', 'B01003_001E')),
kept AS (
  SELECT s.geo_id, s.year, s.variable, CASE WHEN mv.variable IS NULL THEN s.value END AS value
  FROM sl s LEFT JOIN mv ON mv.year = s.year AND mv.variable = s.variable
  WHERE s.year IN (2010, 2019) AND s.variable IN (SELECT variable FROM survey_catalog)
), ratio_values AS (
  SELECT k.geo_id, k.year, p.name,
         max(k.value) FILTER (WHERE k.variable = p.num) / NULLIF(max(k.value) FILTER (WHERE k.variable = p.den), 0) AS value
  FROM kept k JOIN spec p ON k.variable IN (p.num, p.den)
  GROUP BY k.geo_id, k.year, p.name
), items AS (
  SELECT k.geo_id, k.variable AS item, 'variable' AS kind, lab.label,
         max(k.value) FILTER (WHERE k.year = 2010) AS start_value,
         max(k.value) FILTER (WHERE k.year = 2019) AS end_value
  FROM kept k LEFT JOIN lab USING (variable) GROUP BY k.geo_id, k.variable, lab.label
  UNION ALL
  SELECT r.geo_id, r.name, 'ratio', p.name || ' (' || p.num || ' / ' || p.den || ')',
         max(r.value) FILTER (WHERE r.year = 2010), max(r.value) FILTER (WHERE r.year = 2019)
  FROM ratio_values r JOIN spec p USING (name) GROUP BY r.geo_id, r.name, p.name, p.num, p.den
)
SELECT geo_id, item, kind, label, start_value, end_value,
       (end_value - start_value) / NULLIF(start_value, 0) AS delta
FROM items
"""

_BOARD_METRICS = ["growth_latest"] + [f"{f}_{h}" for f in _RATE_FLOWS for h in (2, 3, 5, 10)]

BOARDS_SIDE_BY_SIDE_SQL = f"""
WITH boards AS ({LEADERBOARDS_SQL})
SELECT position,
       {", ".join(
           f"max(county_fips) FILTER (WHERE metric = '{m}' AND direction = '{d}') AS {m}_{d}_county, "
           f"max(value) FILTER (WHERE metric = '{m}' AND direction = '{d}') AS {m}_{d}_value"
           for m in _BOARD_METRICS for d in ("top", "bottom")
       )}
FROM boards GROUP BY position
"""

SERIES_AS_KNOWN_SQL = """
WITH days AS (SELECT make_date(year, 12, 31) AS as_of FROM range(2000, 2021) AS years(year)),
known AS (
  SELECT as_of, series_id, date, value, loaded_at
  FROM days JOIN macro_series ON loaded_at < as_of + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY as_of, series_id, date ORDER BY loaded_at DESC) = 1
)
SELECT * FROM known WHERE value IS NOT NULL
"""

# --- slices and bounds of the employment file ---------------------------------------------

_EMPLOYMENT_SLICE_COLUMNS = (
    "area_fips, own_code, industry_code, agglvl_code, size_code, year::INTEGER AS year, qtr, disclosure_code, annual_avg_estabs, "
    "annual_avg_emplvl, total_annual_wages, taxable_annual_wages, annual_contributions, annual_avg_wkly_wage, avg_annual_pay"
)
EMPLOYMENT_SLICE_SQL = f"""
SELECT DISTINCT {_EMPLOYMENT_SLICE_COLUMNS} FROM employment_annual
WHERE lower(area_fips) = 'us000' AND year = 2018 AND lower(qtr) = 'a'
"""

# --- all sources by metro and year ----------------------------------------------------------

METRO_YEAR_PANEL_SQL = f"""
WITH members AS (SELECT DISTINCT county_fips, cbsa_code AS cbsa FROM county_metro_map WHERE cbsa_code IS NOT NULL),
grid AS (SELECT DISTINCT cbsa, year::INTEGER AS year FROM members, range(2010, 2020) AS years(year)),
population_long AS ({POPULATION_LONG_SQL}),
people AS (
  SELECT cbsa, year, sum(value) FILTER (WHERE measure = 'population')::BIGINT AS population,
         sum(value) FILTER (WHERE measure = 'net_mig')::BIGINT AS net_mig
  FROM population_long JOIN members USING (county_fips) GROUP BY cbsa, year
),
incomes AS (SELECT cbsa, year, median_income AS income FROM ({METRO_SURVEY_MEANS_SQL})),
gdp_records AS (
  SELECT fetched_at, response_id, unnest(range(json_array_length(body, '$.Results.Data')::BIGINT)) AS place, body FROM regional_gdp_payloads
),
gdp_fields AS (
  SELECT *, json_extract(body, '$.Results.Data[' || place || ']') AS r FROM gdp_records
),
gdps AS (
  SELECT r ->> 'GeoFips' AS cbsa, (r ->> 'TimePeriod')::INTEGER AS year,
         TRY_CAST(replace(r ->> 'DataValue', ',', '') AS DOUBLE) * 10 ** (r ->> 'UNIT_MULT')::INTEGER AS gdp
  FROM gdp_fields
  QUALIFY row_number() OVER (PARTITION BY r ->> 'GeoFips', r ->> 'TimePeriod' ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
),
jobs AS (
  SELECT cbsa, year, sum(annual_avg_emplvl) AS employment, sum(total_annual_wages) AS wages
  FROM ({COUNTY_EMPLOYMENT_TOTALS_SQL}) JOIN members USING (county_fips) GROUP BY cbsa, year
),
permits AS (SELECT cbsa, year::INTEGER AS year, units_total AS units FROM ({PERMITS_BY_YEAR_SQL})),
rents AS (
  SELECT cbsa, year(as_of_date)::INTEGER AS year, rent, occupancy FROM ({QUARTERLY_RENT_CLEAN_SQL})
  QUALIFY row_number() OVER (PARTITION BY cbsa, year(as_of_date) ORDER BY as_of_date DESC) = 1
),
labor_series AS (
  SELECT fetched_at, response_id, unnest(from_json(json_extract(body, '$.Results.series'),
         '[{{"seriesID":"VARCHAR","data":[{{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}}]}}]')) AS s
  FROM labor_series_payloads WHERE json_array_length(body, '$.Results.series') > 0
),
labor_points AS (SELECT fetched_at, response_id, s.seriesID AS series_id, unnest(s.data) AS d FROM labor_series),
rates AS (
  SELECT substr(series_id, 4, length(series_id) - 5) AS county_fips, d.year::INTEGER AS year, TRY_CAST(d.value AS DOUBLE) AS rate
  FROM labor_points WHERE d.period = 'M13' AND series_id LIKE 'LCR%03'
  QUALIFY row_number() OVER (PARTITION BY series_id, d.year ORDER BY fetched_at DESC, response_id DESC) = 1
),
unemployment AS (
  SELECT cbsa, r.year, sum(rate * p.value) / sum(p.value) AS unemployment
  FROM rates r JOIN population_long p ON p.county_fips = r.county_fips AND p.year = r.year AND p.measure = 'population'
  JOIN members m ON m.county_fips = r.county_fips WHERE rate IS NOT NULL GROUP BY cbsa, r.year
)
SELECT cbsa, year, population, net_mig, income, gdp, employment, wages, wages / NULLIF(employment, 0) AS pay, units, rent, occupancy, unemployment
FROM grid LEFT JOIN people USING (cbsa, year) LEFT JOIN incomes USING (cbsa, year) LEFT JOIN gdps USING (cbsa, year)
LEFT JOIN jobs USING (cbsa, year) LEFT JOIN permits USING (cbsa, year) LEFT JOIN rents USING (cbsa, year)
LEFT JOIN unemployment USING (cbsa, year)
"""

OVERDUE_RELEASES_SQL = """
WITH arrivals AS (SELECT series_id, date, min(loaded_at) AS arrived_at FROM macro_series GROUP BY series_id, date),
expected AS (
  SELECT DISTINCT series_id, CASE frequency
           WHEN 'D' THEN date + CASE isodow(date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END::INTEGER
           WHEN 'M' THEN (date + INTERVAL 1 MONTH)::DATE WHEN 'Q' THEN (date + INTERVAL 3 MONTH)::DATE END AS expected_date
  FROM arrivals JOIN series_catalog USING (series_id) WHERE frequency IN ('D', 'M', 'Q')
)
SELECT e.series_id, expected_date, expected_date + INTERVAL 30 DAY AS due_at, arrived_at
FROM expected e LEFT JOIN arrivals a ON a.series_id = e.series_id AND a.date = expected_date
WHERE coalesce(arrived_at, (SELECT max(loaded_at) FROM macro_series)) > expected_date + INTERVAL 30 DAY
"""

# --- landed files and monthly indicators ------------------------------------------------------

_NOISE = "CASE {0} WHEN 'G' THEN 'low' WHEN 'H' THEN 'medium' WHEN 'J' THEN 'high' ELSE {0} END AS {1}"
_SIZE_COLUMNS = [
    "n_lt5", "n5_9", "n10_19", "n20_49", "n50_99", "n100_249", "n250_499", "n500_999", "n1000", "n1000_1", "n1000_2", "n1000_3", "n1000_4",
]
BUSINESS_PATTERNS_CLEAN_SQL = f"""
SELECT DISTINCT msa, year::INTEGER AS year, naics, length(regexp_replace(naics, '[^0-9]', '', 'g'))::INTEGER AS level,
       emp, {_NOISE.format("emp_nf", "emp_noise")}, qp1, {_NOISE.format("qp1_nf", "qp1_noise")}, ap, {_NOISE.format("ap_nf", "ap_noise")}, est,
       {", ".join(f"TRY_CAST({c} AS BIGINT) AS {c}" for c in _SIZE_COLUMNS)}
FROM business_patterns
"""

METRO_POPULATION_CHECK_SQL = f"""
WITH totals AS (
  SELECT DISTINCT * FROM metro_population_estimates
  WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area') AND mdiv = '' AND stcou = ''
), cells AS (
  UNPIVOT (SELECT cbsa, COLUMNS('^(popestimate|npopchg|births|deaths|naturalinc|internationalmig|domesticmig|netmig)[0-9]{{4}}$') FROM totals)
  ON COLUMNS(* EXCLUDE (cbsa)) INTO NAME raw VALUE published
), named AS (SELECT *, replace(raw, 'npopchg', 'npopchg_') AS cell FROM cells),
published AS (SELECT cbsa, {_MEASURE_NAME} AS measure, right(cell, 4)::INTEGER AS year, published::BIGINT AS published FROM named)
SELECT cbsa, measure, year, published, value AS summed, counties, published - value AS difference
FROM published FULL JOIN ({METRO_POPULATION_SQL}) USING (cbsa, measure, year)
"""

NATIONAL_INDICATORS_MONTHLY_SQL = f"""
WITH observed AS (
  SELECT series_id, label, date_trunc('month', date)::DATE AS month, avg(value) AS value, count(*) AS observations
  FROM ({MACRO_SERIES_CURRENT_SQL}) WHERE area = 'US' GROUP BY ALL
), months AS (
  SELECT unnest(generate_series((SELECT min(month) FROM observed), (SELECT max(month) FROM observed), INTERVAL 1 MONTH))::DATE AS month
), grid AS (SELECT month, series_id, label FROM months, (SELECT DISTINCT series_id, label FROM observed))
SELECT g.month, g.series_id, g.label,
       (SELECT arg_max(o.value, o.month) FROM observed o WHERE o.series_id = g.series_id AND o.month <= g.month) AS value,
       coalesce(n.observations, 0)::BIGINT AS observations
FROM grid g LEFT JOIN observed n ON n.series_id = g.series_id AND n.month = g.month
"""

_METRO_FLOWS = {"growth_score": "pop_change", "domestic_score": "domestic_mig", "international_score": "international_mig"}
METRO_CONSOLIDATED_RANKING_SQL = f"""
WITH metro_values AS ({METRO_POPULATION_SQL}),
metros AS (SELECT cbsa, value AS population FROM metro_values WHERE measure = 'population' AND year = 2019),
rates AS (
  SELECT cbsa, flow, horizon,
         avg(value) FILTER (WHERE measure = flow AND year > 2019 - horizon)
           / NULLIF(avg(value) FILTER (WHERE measure = 'population' AND year > 2019 - horizon), 0) AS rate
  FROM metro_values JOIN metros USING (cbsa), (VALUES ('pop_change'), ('domestic_mig'), ('international_mig')) f(flow), (VALUES (3), (5), (10)) h(horizon)
  GROUP BY cbsa, flow, horizon
), edges AS (
  SELECT flow, horizon, {", ".join(f"quantile_cont(rate, {k / 10}) AS e{k}" for k in range(1, 10))} FROM rates GROUP BY flow, horizon
), deciles AS (
  SELECT cbsa, flow, CASE WHEN rate IS NULL THEN 0 ELSE {" + ".join(f"(rate > e{k})::INTEGER" for k in range(1, 10))} END AS decile
  FROM rates JOIN edges USING (flow, horizon)
), scores AS (
  SELECT cbsa, {", ".join(f"sum(decile) FILTER (WHERE flow = '{flow}')::INTEGER AS {score}" for score, flow in _METRO_FLOWS.items())}
  FROM deciles GROUP BY cbsa
)
SELECT cbsa, population, {", ".join(_METRO_FLOWS)}, score AS employment_score, avg_annual_pay, annual_avg_emplvl,
       income, change_3 AS income_change_3, change_5 AS income_change_5, change_10 AS income_change_10, corr_population, corr_income, corr_cap_rate
FROM metros JOIN scores USING (cbsa) LEFT JOIN ({EMPLOYMENT_SCORE_SQL}) USING (cbsa)
LEFT JOIN ({INCOME_HORIZON_CHANGE_SQL}) USING (cbsa) LEFT JOIN ({RENT_CORRELATIONS_SQL}) USING (cbsa)
"""

COUNTY_REPORT_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({rows})"
    for name, rows in {
        "source": "SELECT DISTINCT state, county FROM population_estimates WHERE county <> '000'",
        "relative": RELATIVE_REPORT_SQL,
        "absolute": ABSOLUTE_REPORT_SQL,
        "ranks": DECILE_RANKS_SQL,
        "composite": COMPOSITE_SCORES_SQL,
        "employment": COUNTY_EMPLOYMENT_TOTALS_SQL,
        "watchlist": f"SELECT * FROM ({COMPOSITE_SCORES_SQL}) WHERE cbsa = '19990'",
        "dashboard": COUNTY_DASHBOARD_SQL,
    }.items()
)
