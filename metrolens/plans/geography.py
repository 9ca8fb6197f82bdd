"""Geography: the county-to-metro crosswalk, state labels and metro membership.

The crosswalk is the shared dimension of every metro and state roll-up. It is
validated once, here: a county mapped to two different rows would silently
multiply rows in every later join, so the plan raises instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import county_key
from metrolens.sources import read_table, write_and_reload

CROSSWALK_COLUMNS = [
    "county_fips",
    "county_name",
    "state_fips",
    "state_name",
    "state",
    "cbsa",
    "cbsa_title",
    "division",
    "division_title",
    "area_type",
]

MICRO_AREA = "Micropolitan Statistical Area"
METRO_AREA = "Metropolitan Statistical Area"


# Source column of each crosswalk column that comes from the county-to-metro map.
_MAP_SOURCE = {
    "county_name": "county_name",
    "state_fips": "state_fips",
    "cbsa": "cbsa_code",
    "cbsa_title": "cbsa_title",
    "division": "division_code",
    "division_title": "division_title",
    "area_type": "area_type",
}
_STATE_LABELS = ("state_name", "state")


def conform_crosswalk(
    county_metro_map: DataFrame, state_codes: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """One validated row per county with state name and abbreviation.

    Identical repeated rows collapse. Two different rows for one county fail
    the job when the result is computed (no extra pass over the data: the
    check rides on the same grouping that removes the repeats). ``state_codes``
    is a fixed list of states and is broadcast.

    ``columns`` narrows the result to ``county_fips`` plus the listed
    crosswalk columns; only their source columns are read and checked, so a
    job that needs the metro code alone scans two columns. Without it every
    column of the map is checked and all crosswalk columns are returned.
    """
    wanted = CROSSWALK_COLUMNS if columns is None else ["county_fips", *[c for c in columns if c != "county_fips"]]
    unknown = set(wanted) - set(CROSSWALK_COLUMNS)
    if unknown:
        raise ValueError(f"unknown crosswalk columns: {sorted(unknown)}")
    with_states = any(c in _STATE_LABELS for c in wanted)
    if columns is None:
        checked_cols = [c for c in county_metro_map.columns if c != "county_fips"]
    else:
        checked_cols = sorted(
            {_MAP_SOURCE[c] for c in wanted if c in _MAP_SOURCE} | ({"state_fips"} if with_states else set())
        )
    row = F.struct(*[F.col(c) for c in checked_cols]) if checked_cols else F.lit(0)
    grouped = county_metro_map.groupBy("county_fips").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = grouped.select(
        F.when(
            ~F.col("_lo").eqNullSafe(F.col("_hi")),
            F.raise_error(F.concat(F.lit("county mapped to two different crosswalk rows: "), F.col("county_fips"))),
        )
        .otherwise(F.col("county_fips"))
        .alias("county_fips"),
        *([F.col("_lo")[c].alias(c) for c in checked_cols] if checked_cols else []),
    )
    if with_states:
        states = state_codes.select("state_fips", "state_name", F.col("abbreviation").alias("state"))
        checked = checked.join(F.broadcast(states), "state_fips", "left")
    return checked.select(*[F.col(_MAP_SOURCE.get(c, c)).alias(c) for c in wanted])


def county_metros(crosswalk: DataFrame) -> DataFrame:
    """(county_fips, cbsa) for counties that belong to a metro."""
    return crosswalk.where(F.col("cbsa").isNotNull()).select("county_fips", "cbsa")


def filter_area_types(crosswalk: DataFrame, types: Sequence[str] = (METRO_AREA,)) -> DataFrame:
    """Crosswalk rows whose area type is listed (exact text)."""
    return crosswalk.where(F.col("area_type").isin(list(types))).select(
        "county_fips", "cbsa", "division", "area_type"
    )


def population_county_codes(population_estimates: DataFrame) -> DataFrame:
    """County codes of the population file (state totals excluded); may repeat."""
    return population_estimates.where(F.col("county") != "000").select(
        county_key("state", "county").alias("county_fips")
    )


def list_metros(county_metro_map: DataFrame) -> DataFrame:
    """Each metro once, titled from its row with the smallest county code."""
    first = F.min_by(F.struct("cbsa_title", "area_type"), F.col("county_fips"))
    return (
        county_metro_map.where(F.col("cbsa_code").isNotNull())
        .groupBy(F.col("cbsa_code").alias("cbsa"))
        .agg(first.alias("_first"), F.count_distinct("county_fips").alias("counties"))
        .select(
            "cbsa",
            F.col("_first.cbsa_title").alias("cbsa_title"),
            "counties",
            F.coalesce(F.col("_first.area_type") == F.lit(MICRO_AREA), F.lit(False)).alias("is_micro"),
        )
    )


def list_metro_divisions(county_metro_map: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Per metro with a populated county: the sorted distinct division codes of those counties."""
    members = county_metro_map.where(F.col("cbsa_code").isNotNull()).join(
        county_codes.select("county_fips"), "county_fips", "left_semi"
    )
    return members.groupBy(F.col("cbsa_code").alias("cbsa")).agg(
        F.sort_array(F.collect_set("division_code")).alias("divisions")
    )


def metro_division_codes(county_metro_map: DataFrame) -> DataFrame:
    """Distinct (cbsa, division) pairs of the crosswalk."""
    return (
        county_metro_map.where(F.col("cbsa_code").isNotNull() & F.col("division_code").isNotNull())
        .select(F.col("cbsa_code").alias("cbsa"), F.col("division_code").alias("division"))
        .distinct()
    )


def find_unmatched_areas(employment_annual: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Distinct employment areas that are not population counties (exact text)."""
    return (
        employment_annual.select("area_fips")
        .distinct()
        .join(county_codes.withColumnRenamed("county_fips", "area_fips"), "area_fips", "left_anti")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def load_crosswalk(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The validated crosswalk; ``columns`` narrows it (and the scan) to what a job needs."""
    return conform_crosswalk(
        read_table(spark, data_dir, "county_metro_map"), read_table(spark, data_dir, "state_codes"), columns
    )


def crosswalk_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated county crosswalk with state labels, written as a table."""
    return write_and_reload(spark, load_crosswalk(spark, data_dir), "crosswalk")


def metro_area_counties(
    spark: SparkSession, data_dir: str, types: Sequence[str] = (METRO_AREA,)
) -> DataFrame:
    """Crosswalk counties of the chosen area types, so metro sums do not mix area types."""
    return filter_area_types(load_crosswalk(spark, data_dir, ["cbsa", "division", "area_type"]), types)


def distinct_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metro once with its title, county count and micro flag."""
    return list_metros(read_table(spark, data_dir, "county_metro_map"))


def metro_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Division codes of each metro, among counties present in the population file."""
    codes = population_county_codes(read_table(spark, data_dir, "population_estimates"))
    return list_metro_divisions(read_table(spark, data_dir, "county_metro_map"), codes)


def unmatched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment areas that are not counties of the population file."""
    codes = population_county_codes(read_table(spark, data_dir, "population_estimates"))
    return find_unmatched_areas(read_table(spark, data_dir, "employment_annual"), codes)
