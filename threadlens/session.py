"""Session helpers: time zone, shared work folder and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every timestamp in the package is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, falls back to a relative path, which Spark places in
    the user's folder on the cluster's default file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = "threadlens_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that later steps read many times.

    Writes to the cluster's checkpoint folder (``spark.checkpoint.dir``),
    which survives the loss of an executor, unlike a local checkpoint. The
    context's checkpoint directory is set from that setting when unset.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return df.checkpoint(eager=True)
