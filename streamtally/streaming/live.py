"""Run the streaming fraud job from the command line.

    python -m streamtally.streaming.live LISTS_DIR FEED_DIR OUT_DIR CHECKPOINT_DIR [--once] [--text TEXT_DIR]

LISTS_DIR holds ``watchlist_feed.parquet`` and ``lost_card_feed.parquet``; both
lists are read completely before the first transaction. FEED_DIR is the landing
folder of transaction files ``(seq, arrived_at, value)``. Alerts are appended
to Parquet files under OUT_DIR, committed at every checkpoint; a restart with
the same CHECKPOINT_DIR continues without loss or duplicates. ``--once``
processes what has landed, closes the windows that are over by the clock, and stops;
otherwise the job triggers every second.
``--text TEXT_DIR`` also writes every alert as ``(tag,message)`` text lines
(a second query with its own checkpoint under CHECKPOINT_DIR).
"""

from __future__ import annotations

import os
import sys

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import ingest
from streamtally.sources.tables import line_stream, read_table
from streamtally.streaming.fraud_stream import fraud_alerts_stream, start_alert_text, start_append

FEED_SCHEMA = "seq bigint, arrived_at timestamp, value string"


def start(spark: SparkSession, lists_dir: str, feed_dir: str, out_dir: str, checkpoint_dir: str,
          once: bool = False) -> StreamingQuery:
    watch = ingest.watchlist(read_table(spark, lists_dir, "watchlist_feed"))
    lost = ingest.lost_cards(read_table(spark, lists_dir, "lost_card_feed"))
    feed = line_stream(spark, feed_dir, FEED_SCHEMA)
    return start_append(fraud_alerts_stream(feed, watch, lost), out_dir, checkpoint_dir, available_now=once)


def start_text(spark: SparkSession, lists_dir: str, feed_dir: str, text_dir: str, checkpoint_dir: str,
               once: bool = False) -> StreamingQuery:
    watch = ingest.watchlist(read_table(spark, lists_dir, "watchlist_feed"))
    lost = ingest.lost_cards(read_table(spark, lists_dir, "lost_card_feed"))
    alerts = fraud_alerts_stream(line_stream(spark, feed_dir, FEED_SCHEMA), watch, lost)
    return start_alert_text(alerts, text_dir, checkpoint_dir, available_now=once)


def land_heartbeat(spark: SparkSession, feed_dir: str, landing_delay: str = "1 minute") -> None:
    """Add a row without a transaction to the feed, so that windows close by the clock.

    Rows that arrived up to ``landing_delay`` ago may still be on their way to the folder;
    the heartbeat is dated that far back and leaves their windows open.
    """
    beat = spark.range(1).select(
        F.lit(None).cast("long").alias("seq"),
        (F.current_timestamp() - F.expr(f"INTERVAL {landing_delay}")).alias("arrived_at"),
        F.lit(None).cast("string").alias("value"),
    )
    beat.write.mode("append").parquet(feed_dir)


def drain(spark: SparkSession, feed_dir: str, jobs: list[Callable[[], StreamingQuery]]) -> None:
    """Run jobs over all that has landed, then let them emit every window that is over by now.

    The first heartbeat closes the windows; jobs emit them in the micro-batch of the second.
    """
    for beats in range(3):
        if beats:
            land_heartbeat(spark, feed_dir)
        for query in [job() for job in jobs]:
            query.awaitTermination()


def main(argv: list[str]) -> None:
    args = list(argv)
    once = "--once" in args
    if once:
        args.remove("--once")
    text_dir = None
    if "--text" in args:
        i = args.index("--text")
        text_dir = args[i + 1]
        del args[i : i + 2]
    lists_dir, feed_dir, out_dir, checkpoint_dir = args
    spark = SparkSession.builder.appName("streamtally-fraud-stream").getOrCreate()
    jobs = [lambda: start(spark, lists_dir, feed_dir, out_dir, os.path.join(checkpoint_dir, "alerts"), once)]
    if text_dir:
        jobs.append(lambda: start_text(spark, lists_dir, feed_dir, text_dir, os.path.join(checkpoint_dir, "text"), once))
    if once:
        drain(spark, feed_dir, jobs)
    else:
        for query in [job() for job in jobs]:
            query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
