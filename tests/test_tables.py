"""Maintained tables: lookups upserted per micro-batch, merged deduplication, live as-of alerts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from streamtally.compare import diff
from streamtally.operators import feed_quality, ingest, lookups
from streamtally.session import checkpoint_root
from streamtally.sources.tables import line_stream
from streamtally.streaming import tables

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FEED = "seq bigint, arrived_at timestamp, value string"


def scratch(spark):
    return os.path.join(checkpoint_root(spark), f"tables-{uuid.uuid4().hex[:10]}")


def watch_feed():
    values = ["c1,a1", "c2,a2", " c1,a3", "c1,a4\r", "c3,", "c2,a5 ", "c4,a6,x"]
    return [(i, T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]


def test_lookup_upsert_is_order_independent(spark):
    rows = watch_feed()
    expected = lookups.latest_by_key(ingest.watchlist(spark.createDataFrame(rows, FEED)), "customer_id").collect()
    for order in (rows, list(reversed(rows))):
        base = scratch(spark)
        landing = os.path.join(base, "landing")
        for i in range(0, len(order), 3):
            spark.createDataFrame(order[i:i + 3], FEED).coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.watchlist(line_stream(spark, landing, FEED, 1))
        q = tables.start_table_maintenance(
            stream, lambda cur, b: tables.merge_latest(cur, b, "customer_id"), "customer_id",
            os.path.join(base, "table"), os.path.join(base, "ckpt"))
        q.awaitTermination()
        got = tables.read_latest_version(spark, os.path.join(base, "table"))
        assert diff(got.select(*expected[0].__fields__).collect(), expected) is None


def test_update_of_one_key_leaves_other_parts_untouched(spark):
    base = scratch(spark)
    landing, table = os.path.join(base, "landing"), os.path.join(base, "table")

    def deliver(first, values):
        rows = [(first + i, T0 + dt.timedelta(minutes=first + i), v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(landing)

    def maintain():
        stream = ingest.watchlist(line_stream(spark, landing, FEED, 1))
        tables.start_table_maintenance(
            stream, lambda cur, b: tables.merge_latest(cur, b, "customer_id"), "customer_id", table,
            os.path.join(base, "ckpt"), parts=8).awaitTermination()
        return tables.part_copies(spark, table)

    deliver(0, [f"c{i},a" for i in range(40)])
    before = maintain()
    assert set(before.values()) == {1} and len(before) == 8
    for i in range(6):  # several in one run, so that the oldest copies of the part go
        deliver(40 + i, [f"c7,b{i}"])
    after = maintain()
    changed = [p for p in after if after[p] != before[p]]
    assert len(changed) == 1 and after[changed[0]] == 7
    copies = [v for v in range(1, 8) if os.path.exists(os.path.join(table, f"version={v}", f"part={changed[0]}"))]
    assert copies == [1, 4, 5, 6, 7]  # the first was written by an earlier run and stays
    accounts = {r.customer_id: r.account for r in tables.read_latest_version(spark, table).collect()}
    assert accounts == {f"c{i}": "b5" if i == 7 else "a" for i in range(40)}


def test_lost_card_upsert_counts_reports(spark):
    values = ["111,2026-03-01 00:00:00,Ann,reported", "111,,Ann,BLOCKED", "222 ,2026-03-01 00:00:00,Bo,closed"]
    rows = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], FEED)
    parsed = ingest.lost_cards(rows)
    first = tables.merge_latest(None, parsed.where("seq = 0"), "card_id", count_as="reports")
    merged = tables.merge_latest(first, parsed.where("seq > 0"), "card_id", count_as="reports")
    got = {r.card_id: (r.status, r.reports) for r in merged.collect()}
    assert got == {"111": ("BLOCKED", 2), "222 ": ("closed", 1)}


def test_merged_deduplication_equals_one_pass(spark):
    values = ["T1,2026-03-02 00:00:00,A,c1,a,1,5", "T2,2026-03-02 00:00:01,B,c2,a,2,6",
              "T1,2026-03-02 00:00:00,A,c1,a,1,5", "T1,2026-03-02 00:00:00,A,c1,a,1,5\r", "T2,x,B,c2,a,2,6"]
    txn = ingest.transactions(spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], FEED))
    once = feed_quality.distinct_transactions(txn).collect()
    halves = tables.merge_distinct_transactions(tables.merge_distinct_transactions(None, txn.where("seq < 2")),
                                                txn.where("seq >= 2"))
    assert diff(halves.collect(), once) is None
    assert sorted(r.deliveries for r in once) == [1, 1, 3]


def test_as_of_alerts_pick_up_list_additions(spark):
    base = scratch(spark)
    list_dir, feed_dir = os.path.join(base, "watch"), os.path.join(base, "feed")
    spark.createDataFrame([(0, T0, "c1,a")], FEED).write.mode("append").parquet(list_dir)

    def read_list():
        return ingest.watchlist(spark.read.parquet(list_dir))

    def txn(i, cust, minutes):
        return (i, T0 + dt.timedelta(minutes=minutes), f"T{i},2026-03-02 00:00:00,A,{cust},a,1,5")

    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    spark.createDataFrame([txn(1, "c1", 1), txn(2, "c2", 2)], FEED).write.mode("append").parquet(feed_dir)
    tables.start_as_of_alerts(line_stream(spark, feed_dir, FEED, 1), read_list, "customer_id", out, ckpt).awaitTermination()
    spark.createDataFrame([(1, T0 + dt.timedelta(minutes=3), "c2,b")], FEED).write.mode("append").parquet(list_dir)
    spark.createDataFrame([txn(3, "c2", 4), txn(4, "c3", 5)], FEED).write.mode("append").parquet(feed_dir)
    tables.start_as_of_alerts(line_stream(spark, feed_dir, FEED, 1), read_list, "customer_id", out, ckpt).awaitTermination()
    got = sorted((r.seq, r.customer_id) for r in spark.read.parquet(out).collect())
    assert got == [(1, "c1"), (3, "c2")]
