"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that is used more than once.

    With a checkpoint folder configured the rows are written there once
    (reliable ``checkpoint``, which survives lost executors); without one the
    frame is returned unchanged and recomputed where it is used again.
    """
    return df.checkpoint() if has_checkpoint_root(df.sparkSession) else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and lineage-cutting tables go there,
    so that a lost executor or a restarted driver can find them again. The
    setting is the cluster's; jobs never invent a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    For results that several later steps use: none of them repeats the work, and the rows
    outlive the executors that made them. Fails where no checkpoint root is set.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
