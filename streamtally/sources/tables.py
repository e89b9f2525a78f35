"""Readers for the landing tables and raw text inputs.

Each landing table is stored as Parquet with the raw line in ``value`` and an
arrival-order column (``seq`` or ``line_no``) next to it. Readers select only
the columns a job needs so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Bounded text input, one record per line, as a ``value`` column.

    Spark's line reader already strips ``\\r\\n`` endings. Text files carry no
    line number, so jobs whose result depends on arrival order need a table with
    an explicit order column instead.
    """
    return spark.read.text(path)


def line_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of landed Parquet files with the given schema.

    New files dropped into ``landing_dir`` are picked up by later micro-batches;
    a checkpoint remembers which files were already read.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def text_line_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """An unbounded stream of text lines from files landing in a folder."""
    return spark.readStream.text(landing_dir)


def decoded_records(records: DataFrame) -> DataFrame:
    """Broker records with binary key and value as ``(partition, offset, ts, key, value)`` text rows.

    Bytes are read as UTF-8; a record without key or value (a tombstone) keeps its null. The
    broker coordinates stay, so that redelivered records can be recognised.
    """
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_values(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a Kafka topic from its earliest offset as text rows (see ``decoded_records``).

    ``max_offsets_per_trigger`` bounds a micro-batch, so that a long backlog is read in
    steps. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decoded_records(reader.load())
