"""Batch jobs that write their results: tables, quarantines and text outputs.

Each ``publish_*`` function computes a job from the landing tables in
``tables_dir`` and writes under ``out_dir``; it returns the paths it wrote.
Tables are Parquet; text outputs use the sinks in ``streamtally.sinks.files``.
Run one from the command line with ``python -m streamtally.plans.publish NAME
TABLES_DIR OUT_DIR``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import hour_bucket_label
from streamtally.operators import ingest, routing
from streamtally.plans import card_fraud, master_files, records, word_counts
from streamtally.sinks import files
from streamtally.sources.tables import read_table


def _table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def publish_transactions(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Typed transactions, rejected lines with their reason, and the parse-failure counts."""
    parsed = ingest.parse_transactions(read_table(spark, tables_dir, "txn_feed"))
    typed = _table(ingest.valid(parsed, ingest.TRANSACTION_COLUMNS), os.path.join(out_dir, "transactions"))
    rejects = _table(ingest.quarantine(parsed), os.path.join(out_dir, "transactions_quarantine"))
    unparsed = parsed.where(F.col("reason").isNull()).agg(
        F.count(F.when(F.col("txn_time").isNull(), 1)).alias("bad_time"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("bad_amount"),
    )
    counts = _table(unparsed, os.path.join(out_dir, "transactions_unparsed_counts"))
    return [typed, rejects, counts]


def publish_lists(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Typed watchlist and lost-card rows, their quarantines and the latest-entry lookups."""
    out = []
    for feed, parse, cols in (
        ("watchlist_feed", ingest.parse_watchlist, ["seq", "arrived_at", "customer_id", "account"]),
        ("lost_card_feed", ingest.parse_lost_cards, ["seq", "arrived_at", "card_id", "reported_at", "holder_name", "status"]),
    ):
        parsed = parse(read_table(spark, tables_dir, feed))
        out.append(_table(ingest.valid(parsed, cols), os.path.join(out_dir, feed.replace("_feed", ""))))
        out.append(_table(ingest.quarantine(parsed), os.path.join(out_dir, feed.replace("_feed", "_quarantine"))))
    out.append(_table(card_fraud.watchlist_latest(spark, tables_dir), os.path.join(out_dir, "watchlist_latest")))
    out.append(_table(card_fraud.lost_cards_latest(spark, tables_dir), os.path.join(out_dir, "lost_cards_latest")))
    return out


def publish_fraud_alerts(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """The merged alerts as a table and as ``(tag,message)`` tuple text."""
    alerts = card_fraud.card_fraud_alerts(spark, tables_dir)
    table = _table(alerts, os.path.join(out_dir, "fraud_alerts"))
    text = os.path.join(out_dir, "fraud_alerts_text")
    msgs = card_fraud.fraud_alert_messages(spark, tables_dir)
    files.write_lines(files.tuple_text(msgs, ["tag", "message"]), text)
    return [table, text]


def publish_prefix_word_count(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """``word: n`` lines in a folder named by the write hour."""
    counts = word_counts.prefix_word_count(spark, tables_dir)
    return [files.write_in_hour_folder(files.formatted(counts, "{}: {}", "word", "n"), out_dir)]


def publish_prefix_line_count(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    path = os.path.join(out_dir, "prefix_line_count")
    files.write_lines(files.delimited(word_counts.prefix_line_count(spark, tables_dir), " "), path)
    return [path]


def publish_word_count_hourly_buckets(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    path = os.path.join(out_dir, "word_count_hourly_buckets")
    counts = word_counts.word_count_hourly_buckets(spark, tables_dir)
    lines = counts.select(F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string")).alias("value"), "bucket")
    files.write_hour_folders(lines, path, "bucket", "text")
    return [path]


def publish_hourly_volume(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Hourly volume per city, one ``yyyy-MM-dd--HH`` folder per arrival hour."""
    path = os.path.join(out_dir, "hourly_transaction_volume")
    vol = card_fraud.hourly_transaction_volume(spark, tables_dir)
    files.write_hour_folders(vol.withColumn("bucket", hour_bucket_label("hour")), path, "bucket")
    return [path]


def publish_people_places(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Typed persons and places with quarantines, and every join variant as text lines."""
    out = []
    for table, label in (("person_lines", "name"), ("location_lines", "state")):
        parsed = ingest.parse_id_label(read_table(spark, tables_dir, table), label)
        out.append(_table(ingest.valid(parsed, ["line_no", "id", label]), os.path.join(out_dir, table.replace("_lines", "s"))))
        out.append(_table(ingest.quarantine(parsed, "line_no"), os.path.join(out_dir, table.replace("_lines", "_quarantine"))))
    for name in ("inner", "left", "right", "full"):
        df = getattr(master_files, f"people_places_{name}_join")(spark, tables_dir)
        path = os.path.join(out_dir, f"people_places_{name}_join")
        files.write_lines(files.formatted(df, "{},{},{}", "id", "name", "state"), path)
        out.append(path)
    for name, fn in (
        ("inner_join_legacy", master_files.people_places_inner_join_legacy),
        ("left_join_filled", master_files.people_places_left_join_filled),
        ("right_join_filled", master_files.people_places_right_join_filled),
        ("full_join_filled", master_files.people_places_full_join_filled),
    ):
        path = os.path.join(out_dir, f"people_places_{name}")
        files.write_lines(files.delimited(fn(spark, tables_dir), " "), path)
        out.append(path)
    return out


def publish_number_routes(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Even lines to the main folder, odd lines to the side folder, invalid lines to a reject table."""
    routed = routing.parity_route(read_table(spark, tables_dir, "number_lines"))
    main, side = os.path.join(out_dir, "even"), os.path.join(out_dir, "odd")
    files.write_lines(routed.where("route = 'even'").select(F.col("line").alias("value")), main)
    files.write_lines(routed.where("route = 'odd'").select(F.col("line").alias("value")), side)
    rejects = _table(routed.where("route = 'invalid'").select("seq", "line"), os.path.join(out_dir, "invalid"))
    labelled = records.number_split_select(spark, tables_dir)
    sel = []
    for label in ("even", "odd"):
        p = os.path.join(out_dir, f"selected_{label}")
        files.write_lines(routing.select_labels(labelled, label).select(F.col("number").cast("string").alias("value")), p)
        sel.append(p)
    strict_rejects = _table(routing.invalid_numbers(read_table(spark, tables_dir, "number_lines")),
                            os.path.join(out_dir, "not_an_int32"))
    return [main, side, rejects, *sel, strict_rejects]


def publish_keyed_and_sales(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Keyed-value and sales quarantines, block sums, and every-fifth totals as tuple text."""
    kv = ingest.parse_keyed_values(read_table(spark, tables_dir, "keyed_value_lines"))
    sales_lines = ingest.parse_profit_records(read_table(spark, tables_dir, "profit_lines"))
    out = [
        _table(ingest.quarantine(kv), os.path.join(out_dir, "keyed_values_quarantine")),
        _table(ingest.quarantine(sales_lines), os.path.join(out_dir, "profit_records_quarantine")),
        _table(records.keyed_block_sum(spark, tables_dir), os.path.join(out_dir, "keyed_block_sum")),
    ]
    fifth = os.path.join(out_dir, "monthly_profit_every_fifth")
    files.write_lines(files.tuple_text(records.monthly_profit_every_fifth(spark, tables_dir)), fifth)
    return out + [fifth]


JOBS = {
    "transactions": publish_transactions,
    "lists": publish_lists,
    "fraud_alerts": publish_fraud_alerts,
    "prefix_word_count": publish_prefix_word_count,
    "prefix_line_count": publish_prefix_line_count,
    "word_count_hourly_buckets": publish_word_count_hourly_buckets,
    "hourly_volume": publish_hourly_volume,
    "people_places": publish_people_places,
    "number_routes": publish_number_routes,
    "keyed_and_sales": publish_keyed_and_sales,
}


def main(argv: list[str]) -> None:
    name, tables_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"streamtally-{name}").getOrCreate()
    for path in JOBS[name](spark, tables_dir, out_dir):
        print(path)


if __name__ == "__main__":
    main(sys.argv[1:])
