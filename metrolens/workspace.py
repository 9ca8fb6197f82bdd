"""Where jobs write their tables.

Written tables go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach. Each run writes to a fresh sub-folder, so reruns never overwrite or
delete earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Where ``spark.checkpoint.dir`` is not set, a folder in the session's warehouse
    serves, which tables written by the session have to share in any case.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's output under the shared folder."""
    return f"{shared_dir(spark)}/metrolens/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, cutting its lineage.

    Used where a plan reads the same intermediate table several times, so it
    is computed once instead of once per read.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
