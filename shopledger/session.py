"""Session helpers: the shared work folder and a few planner settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and streaming checkpoints.

    The folder is the cluster's ``spark.checkpoint.dir``, which also becomes
    the folder of ``DataFrame.checkpoint``. A local session without one gets a
    fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shopledger-")
        sc.setCheckpointDir(path)
        return path
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/shopledger/{job}/{uuid.uuid4().hex}"


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table of its own under the work folder: worked out once, with no plan behind it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a stored table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
