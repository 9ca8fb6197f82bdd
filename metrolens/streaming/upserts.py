"""Incremental loads with Structured Streaming: newly landed rows are upserted into a table.

Both loads read a landing folder as a file stream and append each micro-batch to
a Parquet table, every row with its version (fetch time, load time). Readers take
the newest version of each fetch or observation. Nothing that is stored is ever
rewritten, so a stop at any moment loses nothing; a batch that is replayed, or an
old revision that arrives late, leaves the result as it was. The stream's
checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from metrolens.plans.survey import latest_fetches, parse_payloads
from metrolens.sources import table_path
from metrolens.workspace import run_folder

SURVEY_TABLE_SCHEMA = StructType(
    [
        StructField("geo_id", StringType()),
        StructField("name", StringType()),
        StructField("value", DoubleType()),
        StructField("fetched_at", TimestampType()),
        StructField("fetch_id", LongType()),
        StructField("variable", StringType()),
        StructField("year", IntegerType()),
    ]
)
SERIES_TABLE_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("value", DoubleType()),
        StructField("loaded_at", TimestampType()),
        StructField("series_id", StringType()),
    ]
)


# --- survey fetches -------------------------------------------------------------------


def merge_survey_batch(batch: DataFrame, target: str) -> None:
    """Append the rows of the newest fetch of every variable and year in the batch.

    A fetch without any county leaves a row without ``geo_id``, so that it still
    takes the place of older fetches.
    """
    rows = parse_payloads(latest_fetches(batch), keep=["fetched_at", "fetch_id"], with_header=True)
    rows.select(*SURVEY_TABLE_SCHEMA.fieldNames()).repartition("variable", "year").write.mode("append").partitionBy(
        "variable", "year"
    ).parquet(target)


def load_survey_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every payload file landed so far into ``target``, then stop."""
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, _: merge_survey_batch(df, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_survey_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest fetch of every variable and year as (geo_id, year, variable, name, value)."""
    table = spark.read.schema(SURVEY_TABLE_SCHEMA).parquet(target)
    newest = table.groupBy("variable", "year").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    # A replayed batch stores a fetch twice; its rows are equal.
    return (
        table.join(newest, ["variable", "year", "fetch_id"], "left_semi")
        .where(F.col("geo_id").isNotNull())
        .select("geo_id", "year", "variable", "name", "value")
        .distinct()
    )


# --- series revisions -----------------------------------------------------------------


def _newest_loads(observations: DataFrame) -> DataFrame:
    """One row per series and date: the value that was loaded last, null values included."""
    return observations.groupBy("series_id", "date").agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")
    )


def merge_series_batch(batch: DataFrame, target: str) -> None:
    """Append the newest load of every observation in the batch; a null value withdraws older ones."""
    _newest_loads(batch).select(*SERIES_TABLE_SCHEMA.fieldNames()).write.mode("append").parquet(target)


def load_series_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every series file landed so far into ``target``, then stop."""
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, _: merge_series_batch(df, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_series_table(spark: SparkSession, target: str) -> DataFrame:
    """Current observations of the upserted series table."""
    stored = spark.read.schema(SERIES_TABLE_SCHEMA).parquet(target)
    return _newest_loads(stored).where(F.col("value").isNotNull()).select("series_id", "date", "value", "loaded_at")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def as_stream_source(path: str) -> str:
    """A file stream watches a folder or a glob; a table stored as one file is watched through a glob naming it."""
    return path + "*"


def survey_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed survey fetches into a fresh survey table and return it."""
    root = run_folder(spark, "survey_incremental")
    target = f"{root}/table"
    load_survey_stream(spark, as_stream_source(table_path(data_dir, "survey_payloads")), target, f"{root}/progress")
    return read_survey_table(spark, target)


def series_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed series observations into a fresh current-series table and return it."""
    root = run_folder(spark, "series_merge")
    target = f"{root}/table"
    load_series_stream(spark, as_stream_source(table_path(data_dir, "macro_series")), target, f"{root}/progress")
    return read_series_table(spark, target)
