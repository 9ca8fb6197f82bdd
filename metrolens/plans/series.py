"""Dated macro, unemployment and house-price series: current revisions and aligned matrices.

Series are stored long, one row per series, date and load. The current value
of an observation is the one with the latest load time; a null there removes
the observation (an older revision never stands in). Matrices line series up
on the dates of one chosen spine series; they are long (date, series, value)
tables, so their width never depends on the number of series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.sources import read_table, write_and_reload
from metrolens.workspace import checkpointed

HOUSE_PRICE_PREFIX = "HPX"
UNEMPLOYMENT_SUFFIX = "UR"
# The last day of each year of the series.
YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in range(2000, 2021))


def current_observations(
    macro_series: DataFrame,
    series_ids: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    keep_deleted: bool = False,
) -> DataFrame:
    """(series_id, date, value, loaded_at) of the latest load of each observation.

    Series and date bounds are plain filters on the grouping keys, so they are
    pushed into the scan before the revisions are compared.
    """
    rows = macro_series
    if series_ids is not None:
        rows = rows.where(F.col("series_id").isin(list(series_ids)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    latest = rows.groupBy("series_id", "date").agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")
    )
    return latest if keep_deleted else latest.where(F.col("value").isNotNull())


def observations_as_known(macro_series: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """(as_of, series_id, date, value, loaded_at): each observation as it stood at the end of each of the days.

    A load counts from its day until the day before the next load of the same observation, so
    each load finds its days by itself and no join is needed. An observation withdrawn by a null
    value has no row until it is loaded again.
    """
    if not days:
        return macro_series.where(F.lit(False)).select(F.lit(None).cast("date").alias("as_of"), "series_id", "date", "value", "loaded_at")
    loads = macro_series.where(F.col("loaded_at") < F.lit(max(days) + dt.timedelta(days=1)))
    following = F.lead("loaded_at").over(Window.partitionBy("series_id", "date").orderBy("loaded_at"))
    spans = loads.select("*", F.to_date("loaded_at").alias("_from"), F.to_date(following).alias("_until")).where("value is not null")
    counts = lambda day: (day >= F.col("_from")) & (F.col("_until").isNull() | (day < F.col("_until")))
    known = F.filter(F.lit(sorted(set(days))), counts)
    return spans.select(F.explode(known).alias("as_of"), "series_id", "date", "value", "loaded_at")


def label_series(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Observations with the catalog's label, area and frequency (null for series missing from the catalog)."""
    catalog = series_catalog.select("series_id", "label", "area", "frequency")
    return observations.join(catalog, "series_id", "left").select(
        "series_id", "date", "value", "label", "area", "frequency"
    )


def state_rate_matrix(
    observations: DataFrame,
    state_codes: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Every state's rate on the dates of the first observed state's series (by state code).

    The state list is a fixed table of about fifty rows; it is attached to each
    spine date as one small array.
    """
    states = state_codes.select(
        "state_fips",
        F.col("abbreviation").alias("state"),
        F.concat(F.col("abbreviation"), F.lit(UNEMPLOYMENT_SUFFIX)).alias("series_id"),
    )
    # Only the state series are needed, and they are read several times (spine choice, spine, grid).
    observations = checkpointed(observations.join(states.select("series_id"), "series_id", "left_semi"))
    observed = states.join(observations.select("series_id").distinct(), "series_id", "left_semi")
    first_series = observed.agg(F.min_by("series_id", "state_fips")).scalar()
    spine = observations.where(F.col("series_id") == first_series).select("date")
    if first_year is not None:
        spine = spine.where(F.year("date") >= first_year)
    if last_year is not None:
        spine = spine.where(F.year("date") <= last_year)
    state_list = states.agg(F.collect_list(F.struct("state", "series_id"))).scalar()
    grid = spine.select("date", F.inline(state_list))
    values = observations.select("series_id", "date", "value")
    return grid.join(values, ["series_id", "date"], "left").select("date", "state", "value")


def house_price_grid(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Metro house-price series on the dates of the longest one (ties: smaller ordinal, then id).

    Each catalog series carries the spine's date list (one series' history,
    bounded by the calendar) and is exploded against it, so the grid is built
    in parallel across series.
    """
    hpx = series_catalog.where(F.col("series_id").startswith(HOUSE_PRICE_PREFIX)).select(
        "series_id", "area", "ordinal"
    )
    # The house-price observations are read by several steps (counts, spine, grid), so they are written
    # once to the shared folder instead of re-reading the whole series table for each step.
    obs = checkpointed(
        observations.join(hpx.select("series_id"), "series_id", "left_semi").select("series_id", "date", "value")
    )
    counts = obs.groupBy("series_id").agg(F.count("*").alias("_n")).join(hpx, "series_id")
    spine_id = counts.agg(
        F.min_by("series_id", F.struct(-F.col("_n"), F.col("ordinal"), F.col("series_id")))
    ).scalar()
    dates = obs.where(F.col("series_id") == spine_id).agg(F.collect_list("date")).scalar()
    grid = hpx.select("series_id", "area", F.explode(dates).alias("date"))
    return grid.join(obs, ["series_id", "date"], "left").select("date", "series_id", "area", "value")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def macro_series_current(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Current revision of every observation with catalog labels, written as a table."""
    obs = current_observations(read_table(spark, data_dir, "macro_series"), series_ids, start, end)
    return write_and_reload(spark, label_series(obs, read_table(spark, data_dir, "series_catalog")), "series")


def state_unemployment_matrix(
    spark: SparkSession, data_dir: str, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Every state's monthly unemployment rate on the first state's dates."""
    obs = current_observations(read_table(spark, data_dir, "macro_series"))
    return state_rate_matrix(obs, read_table(spark, data_dir, "state_codes"), first_year, last_year)


def house_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro house-price series lined up on the dates of the longest series."""
    obs = current_observations(read_table(spark, data_dir, "macro_series"))
    return house_price_grid(obs, read_table(spark, data_dir, "series_catalog"))


def national_indicators_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """National indicators of any frequency on one calendar of months, each month without a value taking the last one."""
    catalog = read_table(spark, data_dir, "series_catalog").where(F.col("area") == "US").select("series_id", "label")
    observed = current_observations(read_table(spark, data_dir, "macro_series")).join(catalog, "series_id")
    monthly = checkpointed(
        observed.groupBy("series_id", "label", F.trunc("date", "month").alias("month")).agg(
            F.avg("value").alias("_mean"), F.count("*").alias("observations")
        )
    )
    first, last = (monthly.agg(end("month")).scalar() for end in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    grid = monthly.select("series_id", "label").distinct().withColumn("month", months)
    so_far = Window.partitionBy("series_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(monthly.drop("label"), ["series_id", "month"], "left").select(
        "month",
        "series_id",
        "label",
        F.last("_mean", ignorenulls=True).over(so_far).alias("value"),
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
    )


def series_as_known(spark: SparkSession, data_dir: str, days: Sequence[dt.date] = YEAR_ENDS) -> DataFrame:
    """The macro series as they were known on past days, for tests that must not see later revisions."""
    return observations_as_known(read_table(spark, data_dir, "macro_series"), days)
