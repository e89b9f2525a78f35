"""Working tables in the shared folder that the cluster names in spark.checkpoint.dir.

They cut the lineage of results that are used more than once, and outlive the
executors that wrote them. Only a local master, where driver and executors are
one process, gets a folder of its own when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for working tables; raises on a cluster that names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write df as Parquet, with the writer's options, to a new folder under the shared one and read it back."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
