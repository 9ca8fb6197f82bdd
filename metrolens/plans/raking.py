"""County populations adjusted to the published totals of metros and states at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.plans.geography import METRO_AREA, MICRO_AREA, load_crosswalk
from metrolens.plans.population import AS_OF_YEAR, county_rows, state_rows
from metrolens.sources import read_table
from metrolens.workspace import checkpointed

#: State sums that move by less than this share are settled.
SETTLED = 1e-8
MOST_ROUNDS = 50
#: A state's factor stays in this range, so that a total which can't be met does not empty or inflate counties without end.
FACTOR_RANGE = 0.01, 100.0


def published_totals(metro_population_estimates: DataFrame, year: int) -> DataFrame:
    """(cbsa, metro_total) of the whole metros in the published metro file."""
    whole = metro_population_estimates.where(F.col("lsad").isin(METRO_AREA, MICRO_AREA) & (F.col("mdiv") == "") & (F.col("stcou") == ""))
    return whole.groupBy("cbsa").agg(F.max(f"popestimate{year}").cast("double").alias("metro_total"))


def rake_counties(counties: DataFrame, metro_totals: DataFrame, state_totals: dict[str, float]) -> DataFrame:
    """Scale `counties` (county_fips, state, cbsa, population) so that they sum to the totals of metros and states.

    Iterative proportional fitting: each county is multiplied by one factor of its metro and one of
    its state, the factors being found by turns. Given the states' factors, a metro's factor follows
    from its own counties, so a round is one pass over a table of metros that brings back one sum per
    state. Counties outside metros, and those of metros without a total, take their state's factor only.

    Where the totals contradict each other, metros keep theirs, and `state_gap` tells how many people
    of the state total are left over or, if negative, too many. Null totals bind nothing.
    """
    parts = counties.groupBy("cbsa", "state").agg(F.sum("population").cast("double").alias("people"))
    metros = checkpointed(parts.groupBy("cbsa").agg(F.collect_list(F.struct("state", "people")).alias("parts")).join(metro_totals, "cbsa", "left"))
    factors = dict.fromkeys(state_totals, 1.0)
    before: dict[str, float] = {}
    for _ in range(MOST_ROUNDS):
        fitted = _fit_metros(metros, factors)
        sums = {r["state"]: r["people"] for r in fitted.groupBy("state").agg(F.sum(F.col("people") * F.col("factor")).alias("people")).collect()}
        if before and all(abs(sums[s] - before[s]) <= SETTLED * abs(sums[s]) for s in sums):
            break
        before = sums
        for state, total in state_totals.items():
            if total is not None and sums.get(state):
                factors[state] = min(max(factors[state] * total / sums[state], FACTOR_RANGE[0]), FACTOR_RANGE[1])
    gaps = {s: total - sums.get(s, 0.0) for s, total in state_totals.items() if total is not None}
    shares = fitted.select(F.col("cbsa").alias("_cbsa"), F.col("state").alias("_state"), "metro_total", "factor")
    joined = counties.join(shares, F.col("cbsa").eqNullSafe(F.col("_cbsa")) & (F.col("state") == F.col("_state")))
    return joined.select(
        "county_fips",
        F.col("state").alias("state_fips"),
        "cbsa",
        F.col("population").cast("long"),
        (F.col("population") * F.col("factor")).alias("raked_population"),
        "metro_total",
        _of_state(state_totals).alias("state_total"),
        _of_state(gaps).alias("state_gap"),
    )


def _table(values: dict[str, float]) -> Column:
    """A small table of all states' values as one constant map."""
    pairs = ", ".join(f"'{state}', {float(value)!r}D" for state, value in values.items() if value is not None)
    return F.expr(f"map({pairs})").cast("map<string,double>")


def _of_state(values: dict[str, float]) -> Column:
    """The value of the row's state, null if it has none."""
    return F.try_element_at(_table(values), F.col("state"))


def _fit_metros(metros: DataFrame, factors: dict[str, float]) -> DataFrame:
    """(cbsa, state, people, metro_total, factor): the counties' common factor in each part of a metro, given the states' factors."""
    factor = lambda state: F.coalesce(F.try_element_at("_factors", state), F.lit(1.0))
    people = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["people"] * factor(part["state"]))
    metro = F.when(F.col("metro_total").isNotNull() & (people > 0), F.col("metro_total") / people).otherwise(F.lit(1.0))
    rows = metros.withColumn("_factors", _table(factors)).select("cbsa", "metro_total", "_factors", metro.alias("_metro"), F.inline("parts"))
    return rows.select("cbsa", "state", "people", "metro_total", (factor(F.col("state")) * F.col("_metro")).alias("factor"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def raked_county_population(spark: SparkSession, data_dir: str, year: int = AS_OF_YEAR) -> DataFrame:
    """County populations of a year that add up to the published totals of their metros and states.

    Counties without a population that year have no row.
    """
    estimates, column = read_table(spark, data_dir, "population_estimates"), f"popestimate{year}"
    people = county_rows(estimates).where(F.col(column).isNotNull()).select("county_fips", "state", F.col(column).alias("population"))
    counties = people.join(load_crosswalk(spark, data_dir, ["cbsa"]), "county_fips", "left")
    states = {r["state"]: r[column] for r in state_rows(estimates).select("state", column).collect()}
    return rake_counties(checkpointed(counties), published_totals(read_table(spark, data_dir, "metro_population_estimates"), year), states)
