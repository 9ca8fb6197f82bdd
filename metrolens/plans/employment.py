"""Annual establishment employment and wages: ingest, county totals, metro roll-ups and scores.

Only the all-industry rows feed county and metro totals. They are about a
tenth of the file, so the industry filter is pushed into the scan, and the
per-county means are partially aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import OWNERSHIP_LABELS, decode_codes, safe_change, safe_ratio
from metrolens.operators.quantiles import assign_buckets
from metrolens.operators.ranking import invert_rank
from metrolens.operators.reshape import melt, union_batches
from metrolens.plans.geography import county_metros, load_crosswalk, population_county_codes
from metrolens.sources import read_table, write_and_reload
from metrolens.workspace import checkpointed

# The seven measures of the employment file, in file order.
MEASURES = [
    "annual_avg_estabs",
    "annual_avg_emplvl",
    "total_annual_wages",
    "taxable_annual_wages",
    "annual_contributions",
    "annual_avg_wkly_wage",
    "avg_annual_pay",
]
# Industry code of the all-industries total and ownership code of the all-owners total.
ALL_INDUSTRIES = "10"
# Published names of the industry supersectors.
INDUSTRY_LABELS = {
    "1011": "Natural Resources and Mining",
    "1012": "Construction",
    "1013": "Manufacturing",
    "1021": "Trade, Transportation, and Utilities",
    "1022": "Information",
    "1023": "Financial Activities",
    "1024": "Professional and Business Services",
    "1025": "Education and Health Services",
    "1026": "Leisure and Hospitality",
    "1027": "Other Services",
    "1028": "Public Administration",
    "1029": "Unclassified",
}
ALL_OWNERS = "0"
# Industry sectors of each supersector.
SECTORS = {
    "1011": ["11", "21"],
    "1012": ["23"],
    "1013": ["31-33"],
    "1021": ["22", "42", "44-45", "48-49"],
    "1022": ["51"],
    "1023": ["52", "53"],
    "1024": ["54", "55", "56"],
    "1025": ["61", "62"],
    "1026": ["71", "72"],
    "1027": ["81"],
    "1028": ["92"],
    "1029": ["99"],
}
# Columns of the table into which yearly files are appended.
APPENDED_COLUMNS = {
    "area_fips": "string",
    "own_code": "string",
    "industry_code": "string",
    "size_code": "string",
    "year": "int",
    "qtr": "string",
    "annual_avg_emplvl": "long",
    "taxable_annual_wages": "long",
    "lq_annual_avg_emplvl": "double",
    "oty_annual_avg_emplvl_chg": "long",
}
KEY = ["area_fips", "own_code", "industry_code", "size_code", "year", "qtr"]

# Measures whose metro change is tracked, and the one counted inversely in the score.
GROWTH_MEASURES = [
    "annual_avg_emplvl",
    "annual_avg_wkly_wage",
    "annual_contributions",
    "avg_annual_pay",
    "taxable_annual_wages",
    "total_annual_wages",
]
INVERSE_MEASURES = ["taxable_annual_wages"]


def clean_employment(employment_annual: DataFrame) -> DataFrame:
    """Typed employment rows: one per key, ownership decoded, suppressed measures null.

    Suppressed rows (disclosure code ``N``) carry zeros in the file; every
    measure but the establishment count becomes null on them.
    """
    suppressed = F.coalesce(F.col("disclosure_code") == F.lit("N"), F.lit(False))
    measures = [
        (F.col(m).cast("double") if m == "annual_avg_estabs" else F.when(~suppressed, F.col(m).cast("double"))).alias(m)
        for m in MEASURES
    ]
    # Repeated rows are identical. With every text column among the keys, Spark can drop them by hashing alone.
    return employment_annual.dropDuplicates([*KEY, "agglvl_code", "disclosure_code"]).select(
        "area_fips",
        "own_code",
        decode_codes("own_code", OWNERSHIP_LABELS).alias("ownership"),
        "industry_code",
        "agglvl_code",
        "size_code",
        F.col("year").cast("int"),
        "qtr",
        suppressed.alias("suppressed"),
        *measures,
    )


def county_totals(clean: DataFrame, county_codes: DataFrame) -> DataFrame:
    """All-industry, all-owner rows of population counties, one per county and year."""
    totals = clean.where(
        (F.col("industry_code") == ALL_INDUSTRIES)
        & (F.col("own_code") == ALL_OWNERS)
        & F.col("agglvl_code").isNotNull()
    )
    return totals.join(
        county_codes.withColumnRenamed("county_fips", "area_fips"), "area_fips", "left_semi"
    ).select(
        F.col("area_fips").alias("county_fips"),
        "year",
        F.col("agglvl_code").try_cast("int").alias("agglvl"),
        *MEASURES,
    )


def industry_rows(clean: DataFrame) -> DataFrame:
    """Every industry row except the all-industries total, all ownerships (ownership already decoded)."""
    return clean.where(F.col("industry_code") != ALL_INDUSTRIES)


def filter_aggregation_levels(clean: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Rows of the listed aggregation levels only (for example county totals ``'70'`` or ``'72'``), so that sums
    over the result never count the same employment at two levels."""
    return clean.where(F.col("agglvl_code").isin(list(levels)))


def rank_industries(clean: DataFrame, k: int | None = None) -> DataFrame:
    """Industries of each county and year ranked by employment (suppressed last)."""
    rows = industry_rows(clean)
    w = Window.partitionBy("area_fips", "year").orderBy(
        F.desc_nulls_last("annual_avg_emplvl"), F.asc("own_code"), F.asc("industry_code")
    )
    ranked = rows.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(
        "area_fips", "year", "own_code", "ownership", "industry_code", "annual_avg_emplvl", F.col("rank").cast("int")
    )


def metro_totals(clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per metro and year: each measure's county means (over ownerships) summed, and the member list."""
    county_means = (
        clean.where(F.col("industry_code") == ALL_INDUSTRIES)
        .groupBy("area_fips", "year")
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )
    members = county_metros(crosswalk).withColumnRenamed("county_fips", "area_fips")
    return (
        county_means.join(members, "area_fips")
        .groupBy("cbsa", "year")
        .agg(*[F.sum(m).alias(m) for m in MEASURES], F.sort_array(F.collect_set("area_fips")).alias("members"))
    )


def growth_rows(metro: DataFrame, end_year: int = 2018) -> DataFrame:
    """Long (cbsa, measure, span, end_year, change): yearly changes for the last three years and the three-year change."""
    years = [end_year - 3, end_year - 2, end_year - 1, end_year]
    aggs = [
        F.max(F.when(F.col("year") == y, F.col(m))).alias(f"{m}_{y}") for m in GROWTH_MEASURES for y in years
    ]
    wide = metro.groupBy("cbsa").agg(*aggs)
    structs = []
    for m in GROWTH_MEASURES:
        for y in years[1:]:
            structs.append(
                F.struct(
                    F.lit(m).alias("measure"), F.lit(1).alias("span"), F.lit(y).alias("end_year"),
                    safe_change(f"{m}_{y}", f"{m}_{y - 1}").alias("change"),
                )
            )
        structs.append(
            F.struct(
                F.lit(m).alias("measure"), F.lit(3).alias("span"), F.lit(end_year).alias("end_year"),
                safe_change(f"{m}_{end_year}", f"{m}_{end_year - 3}").alias("change"),
            )
        )
    return wide.select("cbsa", F.inline(F.array(*structs)))


def score_metros(metro: DataFrame, end_year: int = 2018) -> DataFrame:
    """0-54 score: the sum of six three-year change deciles, inverse measures flipped."""
    spans = growth_rows(metro, end_year).where(F.col("span") == 3)
    ranked = assign_buckets(spans, ["measure"], "change", q=10, exact=True)
    part = F.when(F.col("measure").isin(INVERSE_MEASURES), invert_rank("decile")).otherwise(F.col("decile"))
    scores = ranked.groupBy("cbsa").agg(F.coalesce(F.sum(part), F.lit(0)).cast("int").alias("score"))
    latest = metro.groupBy("cbsa").agg(
        F.max(F.when(F.col("year") == end_year, F.col("avg_annual_pay"))).alias("avg_annual_pay"),
        F.max(F.when(F.col("year") == end_year, F.col("annual_avg_emplvl"))).alias("annual_avg_emplvl"),
    )
    return latest.join(scores, "cbsa", "left").select(
        "cbsa", F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"), "avg_annual_pay", "annual_avg_emplvl"
    )


def spread_years(totals: DataFrame, years: Sequence[int] = (2015, 2016, 2017, 2018)) -> DataFrame:
    """One column per measure and year; counties with rows only outside ``years`` keep all-null columns."""
    aggs = [F.max(F.when(F.col("year") == y, F.col(m))).alias(f"{m}_{y}") for m in MEASURES for y in years]
    return totals.groupBy("county_fips").agg(*aggs)


def bound_suppressed(clean: DataFrame) -> DataFrame:
    """Lowest and highest employment that each suppressed row can have, given what is published around it.

    The annual rows of an area and year form a tree: all owners, each owner, its supersectors and
    their sectors. A row belongs to its nearest ancestor that is present. From below, a figure is
    at least the sum of its children's lowest values; from above, at most what its parent's highest
    value leaves beside its siblings' lowest ones. All windows share one partitioning by area and year.
    """
    sector_of = F.create_map(*[F.lit(x) for group, sectors in SECTORS.items() for sector in sectors for x in (sector, group)])
    industry, owner = F.col("industry_code"), F.col("own_code")
    level = (
        F.when((industry == ALL_INDUSTRIES) & (owner == ALL_OWNERS), 0)
        .when(owner == ALL_OWNERS, None)
        .when(industry == ALL_INDUSTRIES, 1)
        .when(industry.isin(list(SECTORS)), 2)
        .when(F.try_element_at(sector_of, industry).isNotNull(), 3)
    )
    rows = clean.where((F.col("size_code") == "0") & (F.col("qtr") == "A")).select(
        "area_fips", "own_code", "industry_code", "year", "suppressed", F.col("annual_avg_emplvl").alias("_known"),
        level.alias("_level"), F.when(level == 2, industry).when(level == 3, F.try_element_at(sector_of, industry)).alias("_group"),
    )
    tree = rows.where("_level is not null").repartition("area_fips", "year")
    # The rows below and with an ancestor of each level.
    keys = ["area_fips", "year", "own_code", "_group"]
    under = [Window.partitionBy(*keys[: 2 + above]) for above in range(3)]
    present = [F.max(F.col("_level") == above).over(under[above]) for above in range(3)]
    nearest = F.coalesce(*[F.when(present[above] & (F.col("_level") > above), above) for above in (2, 1, 0)])
    bounds = tree.withColumn("_parent", nearest).withColumn("lower", F.coalesce("_known", F.lit(0.0)))
    for above in (2, 1, 0):
        bounds = bounds.withColumn(f"_sum{above}", F.sum(F.when(F.col("_parent") == above, F.col("lower"))).over(under[above]))
        bounds = bounds.withColumn("lower", F.when(F.col("_level") == above, F.coalesce("_known", f"_sum{above}", F.lit(0.0))).otherwise(F.col("lower")))
    bounds = bounds.withColumn("upper", F.col("_known"))
    for above in (0, 1, 2):
        left = F.max(F.when(F.col("_level") == above, F.col("upper"))).over(under[above]) - (F.col(f"_sum{above}") - F.col("lower"))
        bounds = bounds.withColumn("upper", F.when(F.col("_known").isNull() & (F.col("_parent") == above), left).otherwise(F.col("upper")))
    conflict = F.coalesce(F.col("upper") < F.col("lower"), F.lit(False)).alias("conflict")
    return bounds.where("suppressed").select("area_fips", "own_code", "industry_code", "year", "lower", "upper", conflict)


def append_yearly_files(files: Sequence[DataFrame]) -> DataFrame:
    """Employment files of several years as one table, whatever their columns and the order of these.

    Columns are matched by name; one that a file lacks is null in its rows. Every row stays, repeated ones too.
    """
    appended = union_batches(files)
    return appended.select(*[F.col(c).cast(kind) if c in appended.columns else F.lit(None).cast(kind).alias(c) for c, kind in APPENDED_COLUMNS.items()])


def _spellings(code: str) -> list[str]:
    """Every way to write a short code in upper and lower case; a list of them is a filter that the scan can use."""
    return ["".join(letters) for letters in product(*({c.lower(), c.upper()} for c in code))]


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_employment(read_table(spark, data_dir, "employment_annual"))


def _county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = population_county_codes(read_table(spark, data_dir, "population_estimates"))
    return county_totals(_clean(spark, data_dir), codes)


def _metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return metro_totals(_clean(spark, data_dir), load_crosswalk(spark, data_dir, ["cbsa"]))


def employment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated employment rows, written partitioned by year."""
    return write_and_reload(spark, _clean(spark, data_dir), "employment", partition_by=["year"])


def county_employment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-industry, all-owner employment per population county and year."""
    return _county_totals(spark, data_dir)


def industries_by_employment(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Each county's industries ranked by employment per year."""
    return rank_industries(_clean(spark, data_dir), k)


def metro_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment measures per metro and year with the member counties."""
    return _metro(spark, data_dir)


def employment_growth(spark: SparkSession, data_dir: str, end_year: int = 2018) -> DataFrame:
    """Yearly and three-year change of six employment measures per metro."""
    return growth_rows(_metro(spark, data_dir), end_year).select("cbsa", "measure", "span", "end_year", "change")


def employment_score(spark: SparkSession, data_dir: str, end_year: int = 2018) -> DataFrame:
    """Metro employment score 0-54 with the end year's pay and employment.

    The metro table (small: metros by years) is read by several passes of the
    exact deciles, so it is checkpointed once instead of re-aggregating the
    employment file for each pass.
    """
    return score_metros(checkpointed(_metro(spark, data_dir).drop("members")), end_year)


def employment_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """County employment totals spread to one column per measure and year, 2015-2018."""
    return spread_years(_county_totals(spark, data_dir))


def metro_industry_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private employment per metro, year and named industry, its share and its concentration against all metros."""
    rows = _clean(spark, data_dir).where(
        (F.col("own_code") == "5") & (F.col("size_code") == "0") & (F.col("qtr") == "A") & F.col("industry_code").isin(list(INDUSTRY_LABELS))
    )
    mix = (
        rows.join(county_metros(load_crosswalk(spark, data_dir, ["cbsa"])), rows["area_fips"] == F.col("county_fips"))
        .groupBy("cbsa", "year", "industry_code")
        .agg(F.sum("annual_avg_emplvl").alias("employment"), F.sum(F.col("suppressed").cast("long")).alias("suppressed"))
    )
    metros = mix.groupBy("cbsa", "year").agg(F.sum("employment").alias("_metro"))
    industries = mix.groupBy("year", "industry_code").agg(F.sum("employment").alias("_industry"))
    years = industries.groupBy("year").agg(F.sum("_industry").alias("_all"))
    compared = mix.join(metros, ["cbsa", "year"]).join(industries.join(years, "year"), ["year", "industry_code"])
    return compared.withColumn("share", safe_ratio("employment", "_metro")).select(
        "cbsa",
        "year",
        "industry_code",
        decode_codes("industry_code", INDUSTRY_LABELS).alias("industry"),
        "employment",
        "suppressed",
        "share",
        safe_ratio("share", safe_ratio("_industry", "_all")).alias("location_quotient"),
    )


def suppressed_employment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of each suppressed employment figure from the published figures around it."""
    return bound_suppressed(_clean(spark, data_dir))


def employment_slice(
    spark: SparkSession, data_dir: str, area: str = "us000", year: int = 2018, quarter: str = "a", size: str | None = None
) -> DataFrame:
    """The published rows of one area, year and quarter, or with ``size`` those of one establishment-size class.

    Size classes are published for the first quarter only. The letter case of area and quarter does not
    matter. Values are as published: suppressed rows keep their zeros. A slice without rows is empty.
    """
    rows = read_table(spark, data_dir, "employment_annual").where(F.col("year") == year)
    if size is None:
        rows = rows.where(F.col("area_fips").isin(_spellings(area)) & F.col("qtr").isin(_spellings(quarter)))
    else:
        rows = rows.where((F.col("size_code") == size) & (F.col("qtr") == "1"))
    return rows.select(
        "area_fips", "own_code", "industry_code", "agglvl_code", "size_code", F.col("year").cast("int"), "qtr", "disclosure_code", *MEASURES
    ).distinct()
