"""Watching data series as they are loaded: which releases did not arrive in time.

Every date of a series makes its next one expected, and a release is overdue once its due time
has passed. The loads are read as a file stream. Each batch appends what arrived, and then a
report on every release whose state it may have changed: those that fell due since the batch
before, without waiting for them to arrive, and those whose dates the batch holds. Readers take
the latest report of each release, so one that turns out to have been in time is withdrawn.
Nothing stored is rewritten; a batch that is replayed after a stop reports the same again
under its own number, which readers count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources import read_table, table_path
from metrolens.streaming.upserts import as_stream_source
from metrolens.workspace import run_folder

#: Days after the expected date until a release is due.
GRACE_DAYS = 30
#: No release is expected later than this after the one before.
LONGEST_STEP_DAYS = 92
_ARRIVALS = "series_id string, date date, frequency string, arrived_at timestamp_ntz, latest timestamp_ntz, batch long"
_REPORTS = "series_id string, expected_date date, due_at timestamp_ntz, arrived_at timestamp_ntz, overdue boolean, batch long"


def next_release(date: Column, frequency: Column) -> Column:
    """The date expected after another: the next weekday (D), or the same day one (M) or three months (Q) later; null for other series."""
    weekday = F.weekday(date)
    return (
        F.when(frequency == "D", F.date_add(date, F.when(weekday == 4, 3).when(weekday == 5, 2).otherwise(1)))
        .when(frequency == "M", F.add_months(date, 1))
        .when(frequency == "Q", F.add_months(date, 3))
    )


def _due(expected: str) -> Column:
    return F.date_add(expected, GRACE_DAYS).cast("timestamp_ntz")


def report_batch(batch: DataFrame, number: int, series_catalog: DataFrame, target: str) -> None:
    """Store the arrivals of one batch and report on every release that it may have changed."""
    spark = batch.sparkSession
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    seen = batch.groupBy("series_id", "date").agg(F.min(loaded).alias("arrived_at"), F.max(loaded).alias("latest"))
    labelled = seen.join(series_catalog.select("series_id", "frequency"), "series_id", "left").withColumn("batch", F.lit(number).cast("long"))
    labelled.select("series_id", "date", "frequency", "arrived_at", "latest", "batch").write.mode("append").parquet(f"{target}/arrivals")

    stored = spark.read.schema(_ARRIVALS).parquet(f"{target}/arrivals").where(F.col("batch") <= number)
    now, before = stored.agg(F.max("latest"), F.max(F.when(F.col("batch") < number, F.col("latest")))).first()
    if now is None:
        return
    following = next_release(F.col("date"), F.col("frequency")).alias("expected_date")
    held = stored.where(F.col("batch") == number)
    # Releases that fell due since the last batch follow dates of a bounded time, which the scan can pick out.
    fell_due = stored if before is None else stored.where(F.col("date") >= F.lit((before - dt.timedelta(days=GRACE_DAYS + LONGEST_STEP_DAYS)).date()))
    fell_due = fell_due.select("series_id", following).where(_due("expected_date") < F.lit(now))
    if before is not None:
        fell_due = fell_due.where(_due("expected_date") >= F.lit(before))
    changed = held.select("series_id", F.col("date").alias("expected_date")).union(held.select("series_id", following)).union(fell_due)
    changed = changed.where("expected_date is not null").distinct()

    expected = stored.select("series_id", following).distinct()
    arrived = stored.groupBy("series_id", F.col("date").alias("expected_date")).agg(F.min("arrived_at").alias("arrived_at"))
    state = changed.join(expected, ["series_id", "expected_date"]).join(arrived, ["series_id", "expected_date"], "left")
    overdue = F.coalesce("arrived_at", F.lit(now)) > F.col("due_at")
    reports = state.withColumn("due_at", _due("expected_date")).select("series_id", "expected_date", "due_at", "arrived_at", overdue.alias("overdue"), F.lit(number).cast("long").alias("batch"))
    reports.write.mode("append").parquet(f"{target}/reports")


def watch_releases(spark: SparkSession, landing: str, series_catalog: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file of loads that has landed so far, then stop; the next call goes on from there."""
    reader = spark.readStream.schema(spark.read.parquet(landing).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, number: report_batch(df, number, series_catalog, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_overdue(spark: SparkSession, target: str) -> DataFrame:
    """Releases that arrived after their due time or are still missing: series_id, expected_date, due_at, arrived_at."""
    reports = spark.read.schema(_REPORTS).parquet(f"{target}/reports")
    latest = reports.groupBy("series_id", "expected_date").agg(F.max_by(F.struct("due_at", "arrived_at", "overdue"), "batch").alias("_last"))
    return latest.where("_last.overdue").select("series_id", "expected_date", "_last.due_at", "_last.arrived_at")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def overdue_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed series loads into a fresh table of reports and return the overdue releases."""
    root = run_folder(spark, "overdue_releases")
    catalog = read_table(spark, data_dir, "series_catalog")
    watch_releases(spark, as_stream_source(table_path(data_dir, "macro_series")), catalog, root, f"{root}/progress")
    return read_overdue(spark, root)
