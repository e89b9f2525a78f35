"""Running counts over streams, published through a stored update log.

A streaming ``groupBy(...).count()`` in update mode emits, after every
micro-batch, the keys whose count changed. File sinks take only appends, so
each micro-batch's updates are written with ``foreachBatch`` into their own
``batch_id=N`` folder of the log. Rewriting the same folder when a batch is
retried after a failure keeps the log exactly-once, and readers leave out batches
that the checkpoint has not committed. The current count of a key is its row in the
latest batch that touched it; counts only grow, so that is also its largest count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import space_token_array, strip_cr, utf16_length, word_array
from streamtally.streaming.committed import read_committed


def prefixed_lines_stream(lines: DataFrame, prefix: str = "N") -> DataFrame:
    """Raw lines (one trailing carriage return removed) that start with ``prefix``."""
    d = lines.select(strip_cr("value").alias("line"))
    return d.where(F.col("line").startswith(prefix))


def distinct_records_stream(topic: DataFrame, remember_us: int | None = None) -> DataFrame:
    """Topic records once per ``(partition, offset)``, in whatever order they are first delivered.

    Without a bound every key seen stays in the state; keep it in RocksDB. With
    ``remember_us`` a record is forgotten once the topic's time ``ts`` has moved on by so many
    microseconds, and records that come later than that are left out, repeated or not.
    ``operators.redelivery.redelivery_bounds`` measures how long repeats take.
    """
    if remember_us is None:
        return topic.dropDuplicates(["partition", "offset"])
    delay = f"{-(-remember_us // 1000) + 1} milliseconds"  # the end of the bound included
    return topic.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def word_counts_stream(text: DataFrame, col: str) -> DataFrame:
    return text.select(F.explode(word_array(col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def line_counts_stream(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def space_token_counts_stream(records: DataFrame) -> DataFrame:
    toks = records.where(F.col("value").isNotNull()).select(F.explode(space_token_array("value")).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def message_lengths_stream(records: DataFrame) -> DataFrame:
    return records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("value").alias("message"), utf16_length("value").alias("length")
    )


def start_update_log(
    counts: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    text_dir: str | None = None,
    render=None,
) -> StreamingQuery:
    """Run an update-mode aggregation, storing each micro-batch's changed rows.

    With ``text_dir`` and ``render`` (a function from the changed rows to a
    one-column ``value`` frame, e.g. ``sinks.files.tuple_text``) each
    micro-batch's updates are also written as text under ``batch_id=N``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not (text_dir and render):
            batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))
            return
        # Two writes of one micro-batch: keep it so the stateful plan runs once.
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))
            render(batch).write.mode("overwrite").text(os.path.join(text_dir, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    w = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def current_counts(spark: SparkSession, log_dir: str, checkpoint_dir: str, key: str, value: str = "n") -> DataFrame:
    """The latest committed count per key, read back from an update log and the checkpoint of its stream."""
    log = read_committed(spark, log_dir, checkpoint_dir)
    return log.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))
