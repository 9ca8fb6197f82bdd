"""County and metro population: ingest, growth, migration, trailing rates, deciles and boards.

The population file is wide: one row per county with a column per measure and
year. Repeated rows are removed once, by grouping on the county code; every
later window and per-county aggregate is keyed by that same code, so Spark
reuses that one hash partitioning instead of shuffling again. Year-over-year
lags are calendar lags, so a missing year gives null rather than the value of
an older year.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import county_key, safe_change, safe_ratio
from metrolens.operators.quantiles import assign_buckets, exact_median
from metrolens.operators.ranking import composite_sum, invert_rank, top_fraction_boards
from metrolens.operators.reshape import melt
from metrolens.operators.timeseries import calendar_lag, nth_latest_change
from metrolens.plans.geography import load_crosswalk
from metrolens.sources import read_table, write_and_reload
from metrolens.workspace import checkpointed

# Column prefixes of the population file and the measure names used here, in file order.
MEASURE_PREFIXES = {
    "popestimate": "population",
    "npopchg_": "pop_change",
    "births": "births",
    "deaths": "deaths",
    "naturalinc": "natural_increase",
    "internationalmig": "international_mig",
    "domesticmig": "domestic_mig",
    "netmig": "net_mig",
}
MEASURES = list(MEASURE_PREFIXES.values())

# Flows with trailing rates and totals, and the horizons (years) they cover.
FLOWS = ["pop_change", "domestic_mig", "international_mig", "deaths", "births"]
RATE_HORIZONS = [2, 3, 5, 10]
TOTAL_HORIZONS = [1, 2, 3, 5, 10]
AS_OF_YEAR = 2019

_CELL = re.compile(r"^(" + "|".join(re.escape(p) for p in MEASURE_PREFIXES) + r")(\d{4})$")


def measure_cells(columns: Sequence[str]) -> list[tuple[str, int, str]]:
    """(measure, year, column) for every ``<measure><yyyy>`` column of the file."""
    cells = []
    for c in columns:
        m = _CELL.match(c.lower())
        if m:
            cells.append((MEASURE_PREFIXES[m.group(1)], int(m.group(2)), c))
    return cells


def county_rows(population_estimates: DataFrame) -> DataFrame:
    """County rows (state totals excluded) with ``county_fips``, one per county."""
    return (
        population_estimates.where(F.col("county") != "000")
        .withColumn("county_fips", county_key("state", "county"))
        .dropDuplicates(["county_fips"])
    )


def state_rows(population_estimates: DataFrame) -> DataFrame:
    """Published state-total rows, one per state."""
    return population_estimates.where(F.col("county") == "000").dropDuplicates(["state"])


def to_long(wide: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Melt every measure-year cell into (measure, year, value) rows; empty cells give no row."""
    cells = [({"measure": m, "year": y}, c) for m, y, c in measure_cells(wide.columns)]
    out = melt(wide, id_cols, cells)
    return out.select(*id_cols, "measure", F.col("year").cast("int"), F.col("value").cast("long"))


def to_panel(wide: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row per id and year with a column per measure (null where the cell is empty)."""
    cells = measure_cells(wide.columns)
    years = sorted({y for _, y, _ in cells})
    by_key = {(m, y): c for m, y, c in cells}
    structs = [
        F.struct(
            F.lit(y).cast("int").alias("year"),
            *[
                (F.col(by_key[(m, y)]) if (m, y) in by_key else F.lit(None)).cast("long").alias(m)
                for m in MEASURES
            ],
        )
        for y in years
    ]
    return wide.select(*id_cols, F.inline(F.array(*structs)))


def county_panel(population_estimates: DataFrame) -> DataFrame:
    """(county_fips, year, population, pop_change, births, ..., net_mig) for every county and file year."""
    return to_panel(county_rows(population_estimates), ["county_fips"])


def _in_window(h: int, year_col: str = "year", as_of: int = AS_OF_YEAR) -> Column:
    return F.col(year_col).between(as_of - h + 1, as_of)


def lagged_ratios(panel: DataFrame) -> DataFrame:
    """Adds the previous calendar year's population, change, natural increase and net migration."""
    key = ["county_fips"]
    return (
        panel.withColumn("_prev_population", calendar_lag("population", key, "year"))
        .withColumn("_prev_pop_change", calendar_lag("pop_change", key, "year"))
        .withColumn("_prev_natural_increase", calendar_lag("natural_increase", key, "year"))
        .withColumn("_prev_net_mig", calendar_lag("net_mig", key, "year"))
    )


def growth_table(panel: DataFrame) -> DataFrame:
    """Year-over-year population growth per county and year with a population value."""
    lagged = lagged_ratios(panel)
    return lagged.where(F.col("population").isNotNull()).select(
        "county_fips", "year", safe_change("population", "_prev_population").alias("growth")
    )


def acceleration_table(panel: DataFrame) -> DataFrame:
    """Year-over-year change of the yearly population change, per county and year with a change value."""
    lagged = lagged_ratios(panel)
    return lagged.where(F.col("pop_change").isNotNull()).select(
        "county_fips", "year", safe_change("pop_change", "_prev_pop_change").alias("acceleration")
    )


def natural_increase_table(panel: DataFrame) -> DataFrame:
    """Births and deaths over the previous year's natural increase, minus one."""
    lagged = lagged_ratios(panel)
    return lagged.where(F.col("births").isNotNull() | F.col("deaths").isNotNull()).select(
        "county_fips",
        "year",
        safe_change("births", "_prev_natural_increase").alias("births_ratio"),
        safe_change("deaths", "_prev_natural_increase").alias("deaths_ratio"),
    )


def migration_ratio_table(panel: DataFrame) -> DataFrame:
    """Domestic and international migration over the previous year's net migration, minus one."""
    lagged = lagged_ratios(panel)
    return lagged.where(F.col("domestic_mig").isNotNull() | F.col("international_mig").isNotNull()).select(
        "county_fips",
        "year",
        safe_change("domestic_mig", "_prev_net_mig").alias("domestic_ratio"),
        safe_change("international_mig", "_prev_net_mig").alias("international_ratio"),
    )


def change_shares(panel: DataFrame) -> DataFrame:
    """Shares of each year's change due to natural increase and to net migration."""
    return panel.where(F.col("pop_change").isNotNull()).select(
        "county_fips",
        "year",
        safe_ratio("natural_increase", "pop_change").alias("natural_share"),
        safe_ratio("net_mig", "pop_change").alias("migration_share"),
    )


SUMMARY_PARTS = ("latest", "means", "rates", "totals", "mix")


def county_summary(
    panel: DataFrame,
    key: str = "county_fips",
    as_of: int = AS_OF_YEAR,
    parts: Sequence[str] = SUMMARY_PARTS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per entity with any population value, with the requested groups of trailing figures.

    ``parts`` picks among latest values and growth, trailing means, trailing
    rates, trailing totals and the migration mix. One aggregate computes them
    with conditional expressions, so the panel is read and grouped once;
    asking only for what a job needs keeps its plan small. ``extra`` adds
    further aggregate columns to the same grouping (for example per-year
    values spread into columns).
    """
    parts = set(parts)
    aggs: list[Column] = [F.count("population").alias("_population_values")]
    if "latest" in parts or "mix" in parts:
        aggs.append(F.max(F.when(F.col("year") == as_of, F.col("population"))).alias("population_latest"))
    if "latest" in parts:
        aggs += [
            F.max(F.when(F.col("year") == as_of - 1, F.col("population"))).alias("_population_prev"),
            F.max(F.when(F.col("year") == as_of, F.col("pop_change"))).alias("pop_change_latest"),
        ]
    if "means" in parts or "rates" in parts:
        for h in RATE_HORIZONS:
            aggs.append(F.avg(F.when(_in_window(h, as_of=as_of), F.col("population"))).alias(f"mean_{h}"))
    if "rates" in parts:
        for h in RATE_HORIZONS:
            for flow in FLOWS:
                aggs.append(F.avg(F.when(_in_window(h, as_of=as_of), F.col(flow))).alias(f"_avg_{flow}_{h}"))
    if "totals" in parts:
        for h in TOTAL_HORIZONS:
            for flow in FLOWS:
                aggs.append(
                    F.coalesce(F.sum(F.when(_in_window(h, as_of=as_of), F.col(flow))), F.lit(0))
                    .cast("long")
                    .alias(f"total_{flow}_{h}")
                )
    if "mix" in parts:
        five = _in_window(5, as_of=as_of)
        aggs.append(F.max(F.when(F.col("year") == as_of, F.col("net_mig"))).alias("net_latest"))
        for name, flow in [("net_5y", "net_mig"), ("domestic_5y", "domestic_mig"), ("international_5y", "international_mig")]:
            aggs.append(
                F.when(F.count(F.when(five, F.col(flow))) == 5, F.sum(F.when(five, F.col(flow))))
                .cast("long")
                .alias(name)
            )
    summary = panel.groupBy(key).agg(*aggs, *extra).where(F.col("_population_values") > 0)
    derived: dict[str, Column] = {}
    if "rates" in parts:
        derived.update(
            {f"rate_{flow}_{h}": safe_ratio(f"_avg_{flow}_{h}", f"mean_{h}") for h in RATE_HORIZONS for flow in FLOWS}
        )
    if "latest" in parts:
        derived["growth_latest"] = F.when(
            F.col("population_latest").isNotNull(), safe_change("population_latest", "_population_prev")
        )
    keep = [F.col(c) for c in summary.columns if not c.startswith("_avg_")]
    return summary.select(*keep, *[v.alias(k) for k, v in derived.items()])


def rate_metrics(summary: DataFrame, key: str = "county_fips") -> DataFrame:
    """Long (key, flow, horizon, value): the 20 trailing rates plus the latest growth.

    The latest-growth row exists only where the latest population does.
    ``population_latest`` and ``pop_change_latest`` ride along for reports.
    """
    cells = [({"flow": flow, "horizon": h}, f"rate_{flow}_{h}") for flow in FLOWS for h in RATE_HORIZONS]
    cells.append(({"flow": "growth_latest", "horizon": 1}, "growth_latest"))
    out = melt(summary, [key, "population_latest", "pop_change_latest"], cells, drop_nulls=False)
    return out.where((F.col("flow") != "growth_latest") | F.col("population_latest").isNotNull()).select(
        key, "flow", F.col("horizon").cast("int"), F.col("value").cast("double"), "population_latest", "pop_change_latest"
    )


def decile_table(summary: DataFrame, exact: bool = True) -> DataFrame:
    """Deciles of every rate metric across counties.

    The metric table is read by several passes (edges, brackets, buckets), so
    it is checkpointed once to the shared folder rather than recomputed from
    the raw file by each pass.
    """
    metrics = checkpointed(rate_metrics(summary))
    return assign_buckets(metrics, ["flow", "horizon"], "value", q=10, exact=exact)


COMPOSITE_PARTS = {
    "growth_score": [("pop_change", 3), ("pop_change", 5), ("pop_change", 10)],
    "domestic_score": [("domestic_mig", 3), ("domestic_mig", 5), ("domestic_mig", 10)],
    "international_score": [("international_mig", 3), ("international_mig", 5), ("international_mig", 10)],
}


def composite_table(deciles: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per county, 0-27 growth, domestic and international scores from the 3/5/10-year deciles, with metro and population."""
    trailing = deciles.where(F.col("flow") != "growth_latest")
    scores = composite_sum(trailing, ["county_fips"], COMPOSITE_PARTS, ["flow", "horizon"])
    population = trailing.groupBy("county_fips").agg(F.max("population_latest").alias("population"))
    total = F.col("growth_score") + F.col("domestic_score") + F.col("international_score")
    return (
        scores.join(population, "county_fips")
        .join(crosswalk.select("county_fips", "cbsa"), "county_fips", "left")
        .select(
            "county_fips",
            "cbsa",
            F.col("population").cast("long"),
            "growth_score",
            "domestic_score",
            "international_score",
            total.cast("int").alias("total_score"),
        )
    )


def metric_name(flow: Column, horizon: Column) -> Column:
    """Board metric name: ``growth_latest``, or ``<flow>_<horizon>``."""
    return F.when(flow == "growth_latest", flow).otherwise(F.concat_ws("_", flow, horizon.cast("string")))


def county_boards(summary: DataFrame, crosswalk: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Top and bottom ``fraction`` of counties with a latest population, for every rate metric."""
    candidates = rate_metrics(summary).where(F.col("population_latest").isNotNull())
    named = candidates.select(
        metric_name(F.col("flow"), F.col("horizon")).alias("metric"),
        "county_fips",
        "value",
        F.col("population_latest").alias("population"),
        F.col("pop_change_latest").alias("pop_change"),
    )
    # The boards read their candidates more than once (statistics, then ranking), so the candidate table is
    # checkpointed once to the shared folder rather than recomputed from the raw file each time.
    boards = top_fraction_boards(checkpointed(named), "metric", "value", "county_fips", fraction)
    return boards.join(crosswalk.select("county_fips", "cbsa"), "county_fips", "left").select(
        "metric",
        "direction",
        F.col("position").cast("int"),
        "county_fips",
        "value",
        "cbsa",
        F.col("population").cast("long"),
        F.col("pop_change").cast("long"),
    )


# --- metro roll-ups -----------------------------------------------------------------


def metro_panel(population_estimates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per metro and year: each measure summed over member counties, with counts of contributors.

    Counties are joined to their metro before melting (one row per county),
    and the sums are partially aggregated before the shuffle, so a metro with
    a large share of all counties does not load one task with raw rows.
    """
    counties = county_rows(population_estimates).join(
        crosswalk.where(F.col("cbsa").isNotNull()).select("county_fips", "cbsa"), "county_fips"
    )
    panel = to_panel(counties, ["county_fips", "cbsa"])
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(m).alias(m), F.count(m).alias(f"{m}_counties")]
    return panel.groupBy("cbsa", "year").agg(*aggs)


def metro_population_long(mpanel: DataFrame) -> DataFrame:
    """The metro panel as (cbsa, measure, year, value, counties) rows, for measures with contributing counties."""
    structs = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_counties").alias("counties"))
        for m in MEASURES
    ]
    return (
        mpanel.select("cbsa", "year", F.inline(F.array(*structs)))
        .where(F.col("counties") > 0)
        .select("cbsa", "measure", "year", F.col("value").cast("long"), F.col("counties").cast("long"))
    )


METRO_BOARD_FLOWS = ["pop_change", "domestic_mig", "international_mig"]
METRO_BOARD_HORIZONS = [1, 3, 5, 10]


def metro_board_metrics(mpanel: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Long (cbsa, population, metric, value): flow counts and rates over 1, 3, 5 and 10 years for metros with a latest population."""
    aggs = [F.max(F.when(F.col("year") == as_of, F.col("population"))).alias("population")]
    for h in METRO_BOARD_HORIZONS:
        win = _in_window(h, as_of=as_of)
        pop_mean = F.avg(F.when(win, F.col("population")))
        for flow in METRO_BOARD_FLOWS:
            aggs.append(
                F.coalesce(F.sum(F.when(win, F.col(flow))), F.lit(0)).cast("double").alias(f"{flow}_{h}_count")
            )
            aggs.append(safe_ratio(F.avg(F.when(win, F.col(flow))), pop_mean).alias(f"{flow}_{h}_rate"))
    summary = mpanel.groupBy("cbsa").agg(*aggs).where(F.col("population").isNotNull())
    cells = [
        ({"metric": f"{flow}_{h}_{kind}"}, f"{flow}_{h}_{kind}")
        for flow in METRO_BOARD_FLOWS
        for h in METRO_BOARD_HORIZONS
        for kind in ("rate", "count")
    ]
    return melt(summary, ["cbsa", "population"], cells, drop_nulls=False)


def metro_boards(mpanel: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Top and bottom ``fraction`` of metros for every metro board metric."""
    boards = top_fraction_boards(checkpointed(metro_board_metrics(mpanel)), "metric", "value", "cbsa", fraction)
    return boards.select(
        "metric", "direction", F.col("position").cast("int"), "cbsa", F.col("value").cast("double"),
        F.col("population").cast("long"),
    )


def metro_growth_table(mpanel: DataFrame, back: int = 4) -> DataFrame:
    """Per metro, the latest population and its growth over the value ``back`` rows earlier."""
    rows = mpanel.where(F.col("population_counties") > 0).select("cbsa", "year", "population")
    out = nth_latest_change(rows, ["cbsa"], "year", "population", back)
    return out.select("cbsa", "year", F.col("population").cast("long"), "growth")


def metro_migration_table(mpanel: DataFrame, years: int = 5) -> DataFrame:
    """Per metro, net migration and population change over its last ``years`` years with a change value, and their ratio."""
    from pyspark.sql import Window

    rows = mpanel.where(F.col("pop_change_counties") > 0)
    w = Window.partitionBy("cbsa").orderBy(F.desc("year"))
    recent = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= years)
    return recent.groupBy("cbsa").agg(
        F.sum(F.when(F.col("net_mig_counties") > 0, F.col("net_mig"))).cast("long").alias("net_mig_5"),
        F.sum("pop_change").cast("long").alias("change_5"),
    ).withColumn("share", safe_ratio("net_mig_5", "change_5"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


# Summary groups behind the rate metrics, deciles, scores and boards.
_RANKING_PARTS = ("latest", "rates")


def _pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_estimates")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_panel(_pop(spark, data_dir))


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long county population table (county, measure, year, value), written and served from the written copy."""
    long = to_long(county_rows(_pop(spark, data_dir)), ["county_fips"])
    return write_and_reload(spark, long, "population_long")


def state_population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file's state-total rows as a long table."""
    states = state_rows(_pop(spark, data_dir)).select(
        F.col("state").alias("state_fips"), F.col("stname").alias("state_name"), *_measure_columns(spark, data_dir)
    )
    return to_long(states, ["state_fips", "state_name"])


def _measure_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return [c for _, _, c in measure_cells(_pop(spark, data_dir).columns)]


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year population growth per county (calendar lag)."""
    return growth_table(_panel(spark, data_dir))


def growth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of the yearly population change per county."""
    return acceleration_table(_panel(spark, data_dir))


def natural_increase_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and deaths over the previous year's natural increase, minus one."""
    return natural_increase_table(_panel(spark, data_dir))


def migration_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic and international migration over the previous year's net migration, minus one."""
    return migration_ratio_table(_panel(spark, data_dir))


def change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of each year's change due to natural increase and to net migration."""
    return change_shares(_panel(spark, data_dir))


def trailing_mean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean population over the last 2, 3, 5 and 10 years."""
    s = county_summary(_panel(spark, data_dir), parts=("means",))
    return s.select("county_fips", *[F.col(f"mean_{h}").cast("double") for h in RATE_HORIZONS])


def trailing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average annual rates (ratio of means) of five flows over 2, 3, 5 and 10 years."""
    m = rate_metrics(county_summary(_panel(spark, data_dir), parts=_RANKING_PARTS))
    return m.where(F.col("flow") != "growth_latest").select(
        "county_fips", "flow", "horizon", F.col("value").alias("rate")
    )


def trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of five flows over 1, 2, 3, 5 and 10 years (0 when no values)."""
    s = county_summary(_panel(spark, data_dir), parts=("totals",))
    cells = [({"flow": f, "horizon": h}, f"total_{f}_{h}") for f in FLOWS for h in TOTAL_HORIZONS]
    return melt(s, ["county_fips"], cells, value_name="total").select(
        "county_fips", "flow", F.col("horizon").cast("int"), "total"
    )


def migration_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and five-year net migration, its domestic and international shares and rate."""
    s = county_summary(_panel(spark, data_dir), parts=("mix",))
    return s.select(
        "county_fips",
        F.col("net_latest").cast("long"),
        "net_5y",
        "domestic_5y",
        "international_5y",
        safe_ratio("domestic_5y", "net_5y").alias("domestic_share"),
        safe_ratio("international_5y", "net_5y").alias("international_share"),
        safe_ratio("net_5y", "population_latest").alias("net_5y_rate"),
    )


def median_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the latest-year county population."""
    latest = _panel(spark, data_dir).where(F.col("year") == AS_OF_YEAR).select("population")
    return exact_median(latest, "population").select(
        F.col("count").alias("counties"), F.col("median").cast("double")
    )


def filter_min_population(spark: SparkSession, data_dir: str, threshold: int = 0) -> DataFrame:
    """All long rows of counties whose latest population reaches ``threshold``.

    The test reads one cell of the county's own wide row, so it is a filter
    pushed into the scan, not a join.
    """
    latest_col = next(c for m, y, c in measure_cells(_pop(spark, data_dir).columns) if m == "population" and y == AS_OF_YEAR)
    rows = county_rows(_pop(spark, data_dir).where(F.col(latest_col) >= F.lit(threshold)))
    return to_long(rows, ["county_fips"])


def decile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county rate with its exact decile, the common source of the rank, composite and watchlist tables."""
    return decile_table(county_summary(_panel(spark, data_dir), parts=_RANKING_PARTS))


def rank_columns(deciles: DataFrame) -> DataFrame:
    """The published columns of the decile table, with the rank counted from the other end as well."""
    return deciles.select("county_fips", "flow", "horizon", "value", "decile", invert_rank("decile").alias("rank_inverted"))


def decile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile 0-9 of every county rate across counties, per metric."""
    return rank_columns(decile_ranking(spark, data_dir))


def approx_decile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles against approximate edges (one aggregate pass), for very large county sets."""
    d = decile_table(county_summary(_panel(spark, data_dir), parts=_RANKING_PARTS), exact=False)
    return d.select("county_fips", "flow", "horizon", "value", "decile")


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, 0-27 scores from the 3/5/10-year deciles of growth and migration rates."""
    return composite_table(decile_ranking(spark, data_dir), load_crosswalk(spark, data_dir, ["cbsa"]))


def watchlist_scores(spark: SparkSession, data_dir: str, metros: Sequence[str] = ("19990",)) -> DataFrame:
    """Composite scores of counties in the listed metros."""
    return composite_scores(spark, data_dir).where(F.col("cbsa").isin(list(metros)))


def leaderboards(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Top and bottom tenth of counties for latest growth and each trailing rate (42 boards)."""
    summary = county_summary(_panel(spark, data_dir), parts=_RANKING_PARTS)
    return county_boards(summary, load_crosswalk(spark, data_dir, ["cbsa"]), fraction)


def _metro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metro_panel(_pop(spark, data_dir), load_crosswalk(spark, data_dir, ["cbsa"]))


def metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """County measures summed to metros by year, with the number of contributing counties."""
    return metro_population_long(_metro_panel(spark, data_dir))


def metro_leaderboards(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Top and bottom tenth of metros for growth and migration over 1, 3, 5 and 10 years."""
    return metro_boards(_metro_panel(spark, data_dir), fraction)


def metro_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metro population and its growth over the fifth-latest year."""
    return metro_growth_table(_metro_panel(spark, data_dir))


def metro_migration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net migration over each metro's last five years and its share of population change."""
    return metro_migration_table(_metro_panel(spark, data_dir))


def growth_series_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly county growth with state labels, written partitioned by state."""
    growth = growth_table(_panel(spark, data_dir))
    cw = load_crosswalk(spark, data_dir, ["state", "county_name"]).where(F.col("state").isNotNull()).select("county_fips", "state", "county_name")
    out = growth.join(cw, "county_fips").select("state", "county_fips", "county_name", "year", "growth")
    return write_and_reload(spark, out, "growth_series_by_state", partition_by=["state"])


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County trailing totals summed by state."""
    s = county_summary(_panel(spark, data_dir), parts=("totals",))
    cw = load_crosswalk(spark, data_dir, ["state_fips"]).where(F.col("state_fips").isNotNull()).select("county_fips", "state_fips")
    total_cols = [f"total_{f}_{h}" for f in FLOWS for h in TOTAL_HORIZONS]
    by_state = (
        s.join(cw, "county_fips")
        .groupBy("state_fips")
        .agg(*[F.sum(c).alias(c) for c in total_cols], F.count("*").alias("counties"))
    )
    cells = [({"flow": f, "horizon": h}, f"total_{f}_{h}") for f in FLOWS for h in TOTAL_HORIZONS]
    return melt(by_state, ["state_fips", "counties"], cells, value_name="total", drop_nulls=False).select(
        "state_fips", "flow", F.col("horizon").cast("int"), F.col("total").cast("long"), F.col("counties").cast("long")
    )


def migration_by_horizon(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (3, 5, 10)) -> DataFrame:
    """Net migration per county over several horizons, its domestic and international shares and its rate.

    Each figure is a sum over columns of the county's own row; a horizon with a missing year gives null.
    """
    counties = county_rows(_pop(spark, data_dir))
    column = {(m, y): F.col(c).cast("long") for m, y, c in measure_cells(counties.columns)}

    def total(measure: str, h: int) -> Column:
        return reduce(add, (column.get((measure, y), F.lit(None).cast("long")) for y in range(AS_OF_YEAR - h + 1, AS_OF_YEAR + 1)))

    sums = [
        F.struct(
            F.lit(h).alias("horizon"),
            total("net_mig", h).alias("net"),
            total("domestic_mig", h).alias("domestic"),
            total("international_mig", h).alias("international"),
        )
        for h in horizons
    ]
    populations = [c for (m, _), c in column.items() if m == "population"]
    return (
        counties.where(F.coalesce(*populations).isNotNull())
        .select("county_fips", column["population", AS_OF_YEAR].alias("_population"), F.inline(F.array(*sums)))
        .withColumns(
            {
                "domestic_share": safe_ratio("domestic", "net"),
                "international_share": safe_ratio("international", "net"),
                "net_rate": safe_ratio("net", "_population"),
            }
        )
        .drop("_population")
    )
