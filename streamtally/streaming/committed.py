"""Reading what a stream published, up to its last committed micro-batch.

A micro-batch writes its folder ``batch_id=N`` before its checkpoint records it as done. If
the run ends in between, the folder is complete to look at, yet the micro-batch runs again
and may replace it. Readers therefore ask the checkpoint which micro-batches count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.streaming.tables import file_system


def last_committed(spark: SparkSession, checkpoint_dir: str) -> int:
    """Number of the last micro-batch that the checkpoint committed, or -1 if there is none."""
    hadoop_path, fs = file_system(spark, checkpoint_dir)
    commits = hadoop_path(checkpoint_dir, "commits")
    names = [status.getPath().getName() for status in fs.listStatus(commits)] if fs.exists(commits) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def read_committed(spark: SparkSession, out_dir: str, checkpoint_dir: str, fmt: str = "parquet") -> DataFrame:
    """All rows of committed micro-batches, with their ``batch_id``.

    The checkpoint is read first, so a micro-batch that ends meanwhile is left to the next read.
    """
    last = last_committed(spark, checkpoint_dir)
    return spark.read.format(fmt).load(out_dir).where(F.col("batch_id") <= last)
