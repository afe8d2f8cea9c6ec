"""Intermediate results in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's checkpoint folder (``spark.checkpoint.dir``).

    Without that setting, as in a local test, a temporary folder takes its place.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="shared-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as a table in the shared folder and reads it again, so that a lost executor costs no rerun."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """Cuts the lineage of an iterated table with a reliable checkpoint."""
    shared_folder(df.sparkSession, "checkpoint")  # makes sure that a checkpoint folder is set
    return df.checkpoint()
