"""Text sinks: templated lines, delimited rows, tuple text and hour folders.

Every sink renders rows to one string column with JVM-side expressions and
writes it with Spark's text writer, batch or streaming alike. Streaming writes
go through the file sink's commit log (files become visible at checkpoints) and
need a checkpoint location.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import hour_bucket_label


MAX_FILE_ROWS = 5_000_000  # a task starts a new file after so many rows


def _as_text(c: Column) -> Column:
    """A value as text, with null printed as ``null`` (string concatenation semantics)."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def formatted(df: DataFrame, template: str, *cols: str) -> DataFrame:
    """One ``value`` line per row from a ``{}``-style template, e.g. ``"{}: {}"``.

    Each ``{}`` takes the next column; nulls print as ``null``.
    """
    pieces = template.split("{}")
    if len(pieces) != len(cols) + 1:
        raise ValueError("template needs one {} per column")
    parts: list[Column] = [F.lit(pieces[0])]
    for c, tail in zip(cols, pieces[1:]):
        parts += [_as_text(F.col(c)), F.lit(tail)]
    return df.select(F.concat(*parts).alias("value"))


def delimited(df: DataFrame, sep: str = " ", cols: list[str] | None = None) -> DataFrame:
    """Fields joined by ``sep`` without quoting or trimming (the CSV writer would quote)."""
    cols = cols or df.columns
    return df.select(F.concat_ws(sep, *[_as_text(F.col(c)) for c in cols]).alias("value"))


def tuple_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows as ``(a,b,c)`` tuple text."""
    cols = cols or df.columns
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *[_as_text(F.col(c)) for c in cols]), F.lit(")")).alias("value"))


def write_lines(lines: DataFrame, path: str, checkpoint_dir: str | None = None, partition_by: str | None = None):
    """Write a one-column ``value`` frame as text files, batch or streaming.

    A batch replaces what an earlier run wrote to ``path``. Returns the started query for a stream, else None.
    """
    if lines.isStreaming:
        if not checkpoint_dir:
            raise ValueError("a streaming text sink needs a checkpoint location")
        w = lines.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint_dir)
        if partition_by:
            w = w.partitionBy(partition_by)
        return w.start(path)
    w = lines.write.mode("overwrite").option("maxRecordsPerFile", MAX_FILE_ROWS)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.text(path)
    return None


def write_in_hour_folder(lines: DataFrame, root: str, at: dt.datetime | None = None) -> str:
    """Write a batch result into ``root/yyyy-MM-dd--HH`` named by the (UTC) write hour.

    A second run within the hour replaces the first.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    path = os.path.join(root, at.strftime("%Y-%m-%d--%H"))
    write_lines(lines, path)
    return path


def write_hour_folders(df: DataFrame, path: str, hour_label: str, file_format: str = "parquet") -> None:
    """Write one folder per hour, ``path/yyyy-MM-dd--HH``, in place of what an earlier run wrote.

    Spark writes all hours in one job and names their folders ``column=value``;
    each is then renamed, so there are as many renames as hours.
    """
    w = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_FILE_ROWS).partitionBy(hour_label)
    w.format(file_format).save(path)
    spark = df.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(path)):
        name = status.getPath().getName()
        if name.startswith(f"{hour_label}=") and not fs.rename(status.getPath(), hadoop_path(path, name.split("=", 1)[1])):
            raise OSError(f"cannot rename {name} in {path}")


def with_hour_bucket(df: DataFrame, ts_col: str, name: str = "bucket") -> DataFrame:
    """Add the ``yyyy-MM-dd--HH`` UTC hour label of ``ts_col`` for folder partitioning."""
    return df.withColumn(name, hour_bucket_label(ts_col))


def start_text_stream(lines: DataFrame, path: str, checkpoint_dir: str, processing_time: str = "1 second",
                      available_now: bool = False) -> StreamingQuery:
    """A streaming text sink with files committed at every checkpoint."""
    w = lines.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint_dir)
    w = w.option("maxRecordsPerFile", MAX_FILE_ROWS)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start(path)
