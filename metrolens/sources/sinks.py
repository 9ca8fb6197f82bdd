"""Table writers.

Writes are plain DataFrame writes: Parquet by default, optionally partitioned.
A job that must publish a table writes it, then serves later steps from the
written copy, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from metrolens.workspace import run_folder


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    **options,
) -> str:
    """Write one table and return its path.

    A partitioned write first rebalances the rows on the partition columns:
    adaptive execution then gives each partition value a few well-sized
    files. It splits a value that holds a large share of the rows over
    several tasks, instead of every task writing a small file into every
    partition folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh run folder and return the written table.

    Partition columns come back last when Spark reads a partitioned folder, so
    the original column order is restored.
    """
    path = write_table(df, run_folder(spark, name), partition_by)
    # The written schema is known, so the read-back skips schema inference.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report_bundle(
    tables: Mapping[str, DataFrame], root: str, partition_by: Mapping[str, Sequence[str]] | None = None
) -> dict[str, str]:
    """Write several named report tables side by side under one root folder."""
    partition_by = partition_by or {}
    return {
        name: write_table(df, f"{root.rstrip('/')}/{name}", partition_by.get(name))
        for name, df in tables.items()
    }
