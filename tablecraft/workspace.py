"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory, which must be accessible to all executors.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablecraft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique staging path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory; best when downstream reads need all columns."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``df`` as Parquet; best when downstream reads benefit from column pruning."""
    staging_path = new_staging_path(df.sparkSession, label)
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)
