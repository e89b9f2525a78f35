"""Stream jobs that write lines and topic records to files and resume from their checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.routing import parity_route
from streamtally.sinks.files import formatted, start_text_stream
from streamtally.streaming.fraud_stream import start_append
from streamtally.streaming.running_counts import distinct_records_stream, message_lengths_stream


def start_number_routes(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False,
                        processing_time: str = "1 second") -> StreamingQuery:
    """Even lines to ``even``, odd ones to ``odd`` and the rest, with their seq, to ``invalid`` under ``out_dir``.

    Each micro-batch has its own ``batch_id=N`` folder in each, which a retry
    rewrites, so that a restart neither loses nor repeats a line.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        routed = parity_route(batch).persist()
        try:
            for route in ("even", "odd"):
                kept = routed.where(F.col("route") == route).select(F.col("line").alias("value"))
                kept.write.mode("overwrite").text(os.path.join(out_dir, route, f"batch_id={batch_id}"))
            rejects = routed.where("route = 'invalid'").select("seq", "line")
            rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "invalid", f"batch_id={batch_id}"))
        finally:
            routed.unpersist()

    w = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def start_decoded_records(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Store every topic record once; the checkpoint remembers how far the topic was read."""
    return start_append(distinct_records_stream(topic), out_dir, checkpoint_dir, available_now=available_now)


def start_length_lines(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """A text line ``message length`` for every topic record."""
    lengths = message_lengths_stream(distinct_records_stream(topic))
    return start_text_stream(formatted(lengths, "{} {}", "message", "length"), out_dir, checkpoint_dir, available_now=available_now)
