"""Which metros are alike: comparables for an investment, types of growth, and house prices that move together."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.clusters import group_points
from metrolens.operators.neighbours import nearest_neighbours
from metrolens.plans.geography import load_crosswalk
from metrolens.plans.panel import build_panel
from metrolens.plans.population import AS_OF_YEAR, metro_panel
from metrolens.plans.series import HOUSE_PRICE_PREFIX, current_observations
from metrolens.sources import read_table
from metrolens.workspace import checkpointed

COMPARABLES = 10
GROWTH_TYPES = 6
#: Two price series need growth in so many common months to be linked.
COMMON_MONTHS = 24
#: Series per block; every pair of blocks is one task.
BLOCK_SERIES = 500


def standardised(panel: DataFrame, figures: dict[str, str]) -> DataFrame:
    """(cbsa, point): each figure less its mean, over its standard deviation; 0 where it is missing or never differs."""
    named = panel.selectExpr("cbsa", *(f"CAST({rule} AS DOUBLE) AS {name}" for name, rule in figures.items()))
    spread = named.agg(*[f(c).alias(f"{c}_{kind}") for c in figures for kind, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    scaled = lambda c: F.coalesce((F.col(c) - F.lit(spread[f"{c}_mean"])) / F.lit(spread[f"{c}_deviation"]), F.lit(0.0)) if spread[f"{c}_deviation"] else F.lit(0.0)
    return named.select("cbsa", F.array(*map(scaled, figures)).alias("point"))


def growth_shapes(mpanel: DataFrame, first: int = 2010, last: int = AS_OF_YEAR) -> DataFrame:
    """(cbsa, point): yearly growth rates less their mean, over their standard deviation, for metros with people in every year."""
    years = range(first, last + 1)
    people = mpanel.groupBy("cbsa").agg(*[F.max(F.when(F.col("year") == y, F.col("population"))).cast("double").alias(f"_{y}") for y in years])
    rates = people.where(reduce(lambda a, b: a & b, [F.col(f"_{y}") > 0 for y in years])).select("cbsa", *[(F.col(f"_{y}") / F.col(f"_{y - 1}") - 1).alias(f"_{y}") for y in years[1:]])
    count = len(years) - 1
    level = rates.withColumn("_mean", reduce(add, [F.col(f"_{y}") for y in years[1:]]) / count)
    spread = level.withColumn("_spread", F.sqrt(reduce(add, [(F.col(f"_{y}") - F.col("_mean")) ** 2 for y in years[1:]]) / count))
    # Equal rates differ by rounding alone.
    return spread.select("cbsa", F.array(*[F.when(F.col("_spread") > 1e-12, (F.col(f"_{y}") - F.col("_mean")) / F.col("_spread")).otherwise(F.lit(0.0)) for y in years[1:]]).alias("point"))


def strongest_links(links: pd.DataFrame) -> pd.DataFrame:
    """The links without loops that connect the same series with the largest sum of correlations."""
    links = links.sort_values(["correlation", "series_a", "series_b"], ascending=[False, True, True], ignore_index=True)
    group: dict[str, str] = {}

    def root(name: str) -> str:
        while (above := group.setdefault(name, name)) != name:
            group[name] = group[above]
            name = group[name]
        return name

    kept = []
    for at, (a, b) in enumerate(zip(links["series_a"], links["series_b"], strict=True)):
        a, b = root(a), root(b)
        if a != b:
            group[a] = b
            kept.append(at)
    return links.iloc[kept]


def correlate(left: pd.DataFrame, right: pd.DataFrame, least: int) -> pd.DataFrame:
    """Correlations of the growth of every series of `left` with every one of `right` with a larger id, over common months."""
    months = np.unique(np.concatenate([[0], *left["months"], *right["months"]]))

    def table(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        growth, known = np.zeros((len(rows), len(months))), np.zeros((len(rows), len(months)))
        for i, (own, values) in enumerate(zip(rows["months"], rows["growth"], strict=True)):
            at = np.searchsorted(months, own)
            growth[i, at], known[i, at] = values - values.mean(), 1
        return growth, known

    (x, in_x), (y, in_y) = table(left), table(right)
    count = in_x @ in_y.T
    n = np.maximum(count, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    var_x, var_y = (x * x) @ in_y.T - sum_x**2 / n, in_x @ (y * y).T - sum_y**2 / n
    # Constant growth varies by rounding alone.
    linked = (count >= least) & (var_x > 1e-20 * n) & (var_y > 1e-20 * n) & (left["series_id"].to_numpy()[:, None] < right["series_id"].to_numpy()[None, :])
    a, b = np.nonzero(linked)
    correlation = (x @ y.T - sum_x * sum_y / n)[a, b] / np.sqrt(var_x[a, b] * var_y[a, b])
    return pd.DataFrame({"series_a": left["series_id"].to_numpy()[a], "series_b": right["series_id"].to_numpy()[b], "correlation": np.clip(correlation, -1, 1), "months": count[a, b].astype(int)})


def price_tree(prices: DataFrame, least: int = COMMON_MONTHS) -> DataFrame:
    """(series_a, series_b, correlation, months): the spanning forest of house-price series with the largest correlations.

    `prices` has series_id, date and value. The series are dealt into blocks and every pair of blocks
    is compared by one task, which passes on only the strongest links without loops: a link that
    closes a loop of stronger ones within some pairs also does so within all. The forests are merged
    by eights until one is left, so that no task ever holds all correlations.
    """
    months = F.year("date") * 12 + F.month("date")
    observed = prices.groupBy("series_id", months.alias("_month"), F.dayofmonth("date").alias("_day")).agg(F.max("value").alias("_value"))
    before = observed.select("series_id", (F.col("_month") + 1).alias("_month"), "_day", F.col("_value").alias("_before"))
    grown = observed.join(before, ["series_id", "_month", "_day"]).where("_before != 0 and _value is not null")
    points = F.struct(F.col("_month").alias("month"), (F.col("_value") / F.col("_before") - 1).alias("growth"))
    series = checkpointed(grown.groupBy("series_id").agg(F.array_sort(F.collect_list(points)).alias("_points")))
    blocks = max(1, -(-series.count() // BLOCK_SERIES))
    own = F.pmod(F.xxhash64("series_id"), F.lit(blocks)).cast("int")
    placed = series.select("series_id", F.col("_points.month").alias("months"), F.col("_points.growth").alias("growth"), own.alias("_own"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = placed.withColumn("_other", others).withColumn("_pair", F.least("_own", "_other") * blocks + F.greatest("_own", "_other"))
    columns = "series_a string, series_b string, correlation double, months long, _pair long"

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pair = rows["_pair"].iloc[0]
        one, other = divmod(pair, blocks)
        first, second = rows[rows["_own"] == one], rows[rows["_own"] == other]
        # Either series of a pair may have the smaller id; within a block one comparison finds both.
        sides = [(first, second)] if one == other else [(first, second), (second, first)]
        return strongest_links(pd.concat([correlate(*side, least) for side in sides])).assign(_pair=pair)

    forest = pairs.groupBy("_pair").applyInPandas(compare, columns)
    parts = blocks * blocks
    while parts > 1:
        parts = -(-parts // 8)
        merged = forest.withColumn("_pair", F.floor(F.col("_pair") / 8))
        forest = merged.groupBy("_pair").applyInPandas(strongest_links, columns)
    return forest.drop("_pair")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def comparable_metros(spark: SparkSession, data_dir: str, year: int = AS_OF_YEAR, count: int = COMPARABLES) -> DataFrame:
    """The metros most like each metro in size, migration, income, output, pay, rent and unemployment."""
    panel = checkpointed(build_panel(spark, data_dir, year, year).where("population > 0"))
    figures = {
        "size": "ln(population)",
        "migration": "net_mig / population",
        "income": "income",
        "output": "gdp / population",
        "pay": "pay",
        "rent": "rent",
        "unemployment": "unemployment",
    }
    return nearest_neighbours(checkpointed(standardised(panel, figures)), "cbsa", count)


def metro_growth_types(spark: SparkSession, data_dir: str, types: int = GROWTH_TYPES) -> DataFrame:
    """Metros grouped by the shape of their population growth, whatever its level."""
    mpanel = metro_panel(read_table(spark, data_dir, "population_estimates"), load_crosswalk(spark, data_dir, ["cbsa"]))
    return group_points(checkpointed(growth_shapes(mpanel)), "cbsa", types).withColumnRenamed("group", "type")


def house_price_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest links between metro house prices that connect all markets."""
    catalog = read_table(spark, data_dir, "series_catalog").where(F.col("series_id").startswith(HOUSE_PRICE_PREFIX)).select("series_id", "area")
    observed = current_observations(read_table(spark, data_dir, "macro_series").where(F.col("series_id").startswith(HOUSE_PRICE_PREFIX)))
    tree = price_tree(observed.join(catalog, "series_id", "left_semi"))
    for side in ("a", "b"):
        tree = tree.join(catalog.select(F.col("series_id").alias(f"series_{side}"), F.col("area").alias(f"area_{side}")), f"series_{side}")
    return tree.select("series_a", "series_b", "area_a", "area_b", "correlation", "months")
