"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a local master without one, a fresh temporary folder is used; on a
    cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="panelkit-checkpoint-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Write the frame to the checkpoint folder and continue from it (cuts the lineage).

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compact(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """``materialize``, then about ``rows`` rows in a partition.

    What is left of a large table is often small, but still has as many partitions. Each later step would start a task
    for every one of them, and write files for it.
    """
    df = materialize(df)
    return df.coalesce(df.count() // rows + 1)
