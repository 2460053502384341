"""Intermediate tables on storage that the driver and all executors share.

The folder is the one the cluster names in ``spark.checkpoint.dir``. Where
none is named, the session's warehouse location is used, which every executor
reaches as well. Each run takes folders of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate data; also where checkpoints go."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name on shared storage that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back, so that later
    steps start from finished files: nothing before is computed twice, and a
    lost executor costs only the step it was working on."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
