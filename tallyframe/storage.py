"""Intermediate results kept in the folder that every executor shares.

The folder is the one the session names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's folder for intermediate data; sets one only where a local session has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet in the shared folder and return the stored rows.

    The result has no lineage, survives lost executors and carries its
    measured size, so later joins are planned (and split on skew) from it.
    """
    path = f"{shared_folder(df.sparkSession)}/saved/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_few(keys: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """``keys`` (a few numbers a row) marked for broadcast if they are at most ``most_rows`` rows; else they are joined by shuffling."""
    return F.broadcast(keys) if keys.count() <= most_rows else keys
