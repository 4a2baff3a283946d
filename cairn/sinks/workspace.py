"""Shared working folders for job outputs and streaming checkpoints.

On a cluster every executor and the driver must see the same storage, so folders are
placed under the session's ``spark.checkpoint.dir`` -- the shared folder the cluster names
for checkpoints -- or, when the session names none, under its warehouse folder
(``spark.sql.warehouse.dir``), which holds managed tables and is shared for that reason.
Never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_WORK_FOLDER = "_cairn_work"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else a work folder in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        root = f"{warehouse.rstrip('/')}/{WAREHOUSE_WORK_FOLDER}"
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared root, unique per call."""
    return f"{shared_root(spark)}/cairn/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps start from the files,
    also after an executor is lost, and never compute ``df`` again."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
