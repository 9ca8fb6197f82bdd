"""Access to a folder of corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from metrolens.workspace import shared_dir


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """The table `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back, for intermediates that several jobs read."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
