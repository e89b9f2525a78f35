"""Stored tables maintained by streams: upserted lookups, merged deduplication, live as-of alerts.

Plain Parquet files cannot be updated in place, so a maintained table is split into parts
by a hash of its key, and every micro-batch writes new copies of just the parts that its
keys fall into: ``<path>/version=N/part=P`` with ``N = batch_id + 1``. A batch retried after
a failure reads what it read before and rewrites the same version, so the table stays
exactly-once. Readers take the newest copy of each part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import ingest
from streamtally.operators.lookups import as_of_join, latest_by_key


PARTS = 64  # of a maintained table; more for tables beyond some tens of gigabytes
KEPT_COPIES = 3  # older copies of a part that stay for readers that began before it was replaced


def file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbered(fs, folder, prefix: str) -> dict[int, object]:
    """Paths of the subfolders named ``<prefix>=<number>``, by their number."""
    found = [status.getPath() for status in fs.listStatus(folder)]
    return {int(f.getName().split("=", 1)[1]): f for f in found if f.getName().startswith(f"{prefix}=")}


def part_copies(spark: SparkSession, path: str, up_to: int | None = None) -> dict[int, int]:
    """The newest complete version of each part of a maintained table, up to a version if one is given."""
    hadoop_path, fs = file_system(spark, path)
    newest: dict[int, int] = {}
    if fs.exists(hadoop_path(path)):
        for version, folder in sorted(_numbered(fs, hadoop_path(path), "version").items()):
            if (up_to is None or version <= up_to) and fs.exists(hadoop_path(folder, "_SUCCESS")):
                newest |= dict.fromkeys(_numbered(fs, folder, "part"), version)
    return newest


def _read_parts(spark: SparkSession, path: str, copies: dict[int, int]) -> DataFrame | None:
    folders = [_part_folder(path, version, part) for part, version in sorted(copies.items())]
    return spark.read.parquet(*folders) if folders else None


def _part_folder(path: str, version: int, part: int) -> str:
    return os.path.join(path, f"version={version}", f"part={part}")


def read_latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The maintained table as it is now, or None before its first micro-batch."""
    return _read_parts(spark, path, part_copies(spark, path))


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """Upsert: the latest row per key over the stored table and new rows (no deletes).

    With ``count_as`` the stored count of rows per key is carried forward.
    """
    if count_as:
        updates = updates.withColumn(count_as, F.lit(1).cast("long"))
    rows = updates if current is None else current.unionByName(updates)
    if not count_as:
        return latest_by_key(rows, key)
    latest = latest_by_key(rows.drop(count_as), key)
    counts = rows.groupBy(key).agg(F.sum(count_as).alias(count_as))
    return latest.join(counts, key)


def merge_distinct_transactions(current: DataFrame | None, txn: DataFrame) -> DataFrame:
    """Fold new transaction rows into the deduplicated table, one row per raw line.

    First sequence number and arrival are minima, deliveries add up, so merging
    the same rows in any split gives the same table.
    """
    from streamtally.operators.feed_quality import distinct_transactions

    new = distinct_transactions(txn)
    if current is None:
        return new
    both = current.unionByName(new)
    return both.groupBy("raw").agg(
        F.min("first_seq").alias("first_seq"),
        F.min("first_arrival").alias("first_arrival"),
        F.min_by("txn_id", "first_seq").alias("txn_id"),
        F.min_by("customer_id", "first_seq").alias("customer_id"),
        F.sum("deliveries").alias("deliveries"),
    ).select("first_seq", "first_arrival", "txn_id", "customer_id", "raw", "deliveries")


def start_table_maintenance(
    stream: DataFrame,
    merge,
    key: str,
    path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    parts: int = PARTS,
    out_dir: str | None = None,
) -> StreamingQuery:
    """Apply ``merge(current_or_None, micro_batch)`` to a stored table after every micro-batch.

    With ``out_dir``, ``merge`` returns the new table and the micro-batch's results, which are
    written to ``batch_id=N`` there; ``committed.read_committed`` reads them.

    ``key`` is a column of the stream and of the table; rows of different keys must not
    affect each other in ``merge``. Only the parts that hold the micro-batch's keys are read
    and written. ``parts`` must stay the same for the life of a table. Copies that this query
    wrote are removed once ``KEPT_COPIES`` newer ones would serve a retried micro-batch.
    """
    written: dict[int, list[int]] = {}  # versions of each part that this query made

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
        batch.persist()
        touched = [row.part for row in batch.select(part.alias("part")).distinct().collect()]  # at most `parts` numbers
        if touched:
            copies = part_copies(spark, path, up_to=batch_id)
            merged = merge(_read_parts(spark, path, {p: copies[p] for p in touched if p in copies}), batch)
            if out_dir:
                merged, results = merged
                results.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
            target = os.path.join(path, f"version={batch_id + 1}")
            merged.withColumn("part", part).repartition("part").write.partitionBy("part").mode("overwrite").parquet(target)
        batch.unpersist()
        hadoop_path, fs = file_system(spark, path)
        for p in touched:
            mine = written.setdefault(p, [])
            while len([v for v in mine if v <= batch_id]) > KEPT_COPIES:
                fs.delete(hadoop_path(_part_folder(path, mine.pop(0), p)), True)
            mine.append(batch_id + 1)

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def start_as_of_alerts(
    feed: DataFrame,
    read_list,
    key: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
) -> StreamingQuery:
    """Alerts against a live list, re-read for every micro-batch of transactions.

    ``read_list()`` returns the list's current valid rows (``key``,
    ``arrived_at``); re-reading it per micro-batch picks up additions while the
    stream runs. A transaction alerts when its key was listed at or before its
    own arrival. Each micro-batch's alerts are written to ``batch_id=N``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        txn = ingest.transactions(batch)
        cols = ["customer_id", "seq", "raw", "card_id", "arrived_at"]
        alerts = as_of_join(txn.select(*cols), read_list().select(key, "arrived_at"), key)
        alerts.drop("arrived_at").write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    w = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
