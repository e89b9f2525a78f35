"""Stream jobs: same rows as the table form, across micro-batches, stops and restarts.

Feeds are landed by the tests as small Parquet files, one file per micro-batch.
The customers, keys and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from streamtally.compare import diff
from streamtally.operators import blocks, ingest, sales
from streamtally.session import checkpoint_root
from streamtally.sources.tables import line_stream
from streamtally.streaming import keyed_state, running_counts
from streamtally.streaming.committed import read_committed

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FEED = "seq bigint, arrived_at timestamp, value string"


def scratch(spark) -> str:
    return os.path.join(checkpoint_root(spark), f"test-{uuid.uuid4().hex[:10]}")


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def carried(base, name):
    """Folders for the results, totals and checkpoint of a stream that carries totals."""
    return [os.path.join(base, f"{part}_{name}") for part in ("out", "totals", "ckpt")]


def published(spark, base, name):
    out, _, checkpoint = carried(base, name)
    return read_committed(spark, out, checkpoint).drop("batch_id")


def txn_rows(n=400, seed=5):
    rnd = random.Random(seed)
    rows, sec = [], 0.0
    for i in range(n):
        sec += rnd.choice([0.05, 0.1, 0.2, 1.5])
        cust = rnd.choice(["c1", "c1", "c2", "c3"])
        city = rnd.choice(["A", "a", "B", "", "C"])
        card = rnd.choice(["111", "222", "333"])
        rows.append((i, T0 + dt.timedelta(seconds=sec), f"T{i},2026-03-02 00:00:00,{city},{cust},acct,{card},5"))
    return rows


def test_block_and_every_fifth_streams_resume_mid_block(spark):
    base = scratch(spark)
    rnd = random.Random(11)
    kv = [(i, f"{rnd.choice([1, 1, 1, 2, 3])},{rnd.randint(-9, 9)}") for i in range(137)]
    kv_landing = os.path.join(base, "kv")
    for part in (kv[:13], kv[13:57]):
        land(spark, part, "seq bigint, value string", kv_landing)

    def run(collect):
        rows = ingest.keyed_values(line_stream(spark, kv_landing, "seq bigint, value string", 1))
        keyed_state.start_block_stream(rows, *carried(base, collect), collect=collect, parts=4).awaitTermination()

    run(False)
    run(True)
    land(spark, kv[57:], "seq bigint, value string", kv_landing)
    run(False)
    run(True)
    table_rows = ingest.keyed_values(spark.createDataFrame(kv, "seq bigint, value string"))
    assert diff(published(spark, base, False).collect(),
                blocks.block_sums(table_rows).collect()) is None
    got = published(spark, base, True).select("key", "block", "values_text", "block_sum")
    assert diff(got.collect(), blocks.block_collect(table_rows).collect()) is None

    months = ["June", "July", "june"]
    sales_lines = [(i, f"01-06-2018,{rnd.choice(months)},C{i},P{i},{rnd.randint(-5, 20)}") for i in range(83)]
    s_landing = os.path.join(base, "sales")
    for part in (sales_lines[:7], sales_lines[7:41], sales_lines[41:]):
        land(spark, part, "seq bigint, value string", s_landing)
        recs = ingest.profit_records(line_stream(spark, s_landing, "seq bigint, value string", 1))
        keyed_state.start_every_nth_stream(recs, *carried(base, "sales"), parts=4).awaitTermination()
    table = sales.every_nth_totals(ingest.profit_records(spark.createDataFrame(sales_lines, "seq bigint, value string")))
    assert diff(published(spark, base, "sales").collect(), table.collect()) is None


def test_running_counts_update_log_and_topic_dedup(spark):
    base = scratch(spark)
    topic_schema = "partition int, offset bigint, ts timestamp, key string, value string"
    recs = [(p, o, T0 + dt.timedelta(minutes=o), None, v) for p, o, v in
            [(0, 0, "a b a"), (0, 1, None), (1, 0, "b  c "), (1, 1, "")]]
    landing = os.path.join(base, "topic")
    land(spark, recs[:2] + recs[:1], topic_schema, landing)
    land(spark, recs[2:] + recs[2:3], topic_schema, landing)
    topic = line_stream(spark, landing, topic_schema, 1)
    counts = running_counts.space_token_counts_stream(running_counts.distinct_records_stream(topic))
    from streamtally.sinks import files

    q = running_counts.start_update_log(counts, os.path.join(base, "log"), os.path.join(base, "ckpt"),
                                        text_dir=os.path.join(base, "text"), render=files.tuple_text)
    q.awaitTermination()
    got = dict(running_counts.current_counts(spark, os.path.join(base, "log"), os.path.join(base, "ckpt"), "token").collect())
    assert got == {"a": 2, "b": 2, "": 2, "c": 1}
    text = {r.value for r in spark.read.text(os.path.join(base, "text")).collect()}
    assert "(a,2)" in text and "(c,1)" in text


def test_running_word_count_log_stream_equals_table_form(spark):
    from streamtally.operators import text

    base = scratch(spark)
    rnd = random.Random(2)
    names = ["Nia", "Noa", "met", "Nia's", "x_y", "Noël"]
    lines = [(i, " ".join(rnd.choice(names) for _ in range(rnd.randint(0, 4))) + rnd.choice(["", "\r"]))
             for i in range(120)]
    landing = os.path.join(base, "names")
    for part in (lines[:30], lines[30:31], lines[31:]):
        land(spark, part, "line_no bigint, value string", landing)
    stream = line_stream(spark, landing, "line_no bigint, value string", 1)
    words = text.word_tokens(text.with_prefix(text.lines(stream), "N"), ["line_no"])
    keyed_state.start_running_count_log(words, "word", ["line_no", "pos"], *carried(base, "log"), parts=4).awaitTermination()
    table_lines = text.lines(spark.createDataFrame(lines, "line_no bigint, value string"))
    table = text.running_count_log(text.word_tokens(text.with_prefix(table_lines, "N"), ["line_no"]), "word", ["line_no", "pos"])
    got = published(spark, base, "log").select("line_no", "pos", "word", "running_n")
    assert diff(got.collect(), table.collect()) is None


def test_live_fraud_job_entry(spark, tables_dir):
    from streamtally.streaming import live

    base = scratch(spark)
    feed_dir = os.path.join(base, "feed")
    spark.createDataFrame(txn_rows(60), FEED).write.mode("append").parquet(feed_dir)
    q = live.start(spark, tables_dir, feed_dir, os.path.join(base, "out"), os.path.join(base, "ckpt"), once=True)
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) >= 60
    t = live.start_text(spark, tables_dir, feed_dir, os.path.join(base, "text"), os.path.join(base, "ckpt_text"), once=True)
    t.awaitTermination()
    alerts = spark.read.parquet(os.path.join(base, "out")).count()
    lines = [r.value for r in spark.read.text(os.path.join(base, "text")).collect()]
    assert len(lines) == alerts
    assert all(v.startswith("(__ALARM__,") or v.startswith("(____ALARM___,") for v in lines)


def test_single_run_of_the_live_job_emits_the_last_windows(spark, tables_dir):
    from streamtally.streaming import live

    base = scratch(spark)
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    burst = [(i, start + dt.timedelta(milliseconds=i), f"T{i},2026-03-02 12:00:00,A,made-up,acct,0,5") for i in range(12)]
    spark.createDataFrame(burst, FEED).write.parquet(feed_dir)
    live.main([tables_dir, feed_dir, out, os.path.join(base, "ckpt"), "--once"])
    alerts = spark.read.parquet(out).where("customer_id = 'made-up'").collect()
    assert [(a.rule, a.seq, a.txn_count) for a in alerts] == [("velocity", 0, 12)]


def test_running_counts_per_record_and_per_batch(spark):
    from streamtally.operators import text

    base = scratch(spark)
    landing = os.path.join(base, "names")
    lines = [(0, "Nia met Nia"), (1, "met"), (2, "Nia")]
    land(spark, lines[:2], "line_no bigint, value string", landing)
    land(spark, lines[2:], "line_no bigint, value string", landing)
    words = text.word_tokens(text.lines(line_stream(spark, landing, "line_no bigint, value string", 1)), ["line_no"])
    keyed_state.start_running_count_log(words, "word", ["line_no", "pos"], *carried(base, "rec"), parts=4).awaitTermination()
    got = sorted((r.line_no, r.pos, r.word, r.running_n) for r in published(spark, base, "rec").collect())
    assert got == [(0, 1, "Nia", 1), (0, 2, "met", 1), (0, 3, "Nia", 2), (1, 1, "met", 2), (2, 1, "Nia", 3)]
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    q = running_counts.start_update_log(totals, os.path.join(base, "log"), os.path.join(base, "log_ckpt"))
    q.awaitTermination()
    counts = running_counts.current_counts(spark, os.path.join(base, "log"), os.path.join(base, "log_ckpt"), "word")
    assert dict(counts.collect()) == {"Nia": 3, "met": 2}


def test_uncommitted_batches_stay_unseen(spark):
    """A run that ends between writing a micro-batch and committing it shows nothing early, and nothing twice later."""
    base = scratch(spark)
    landing, log, ckpt = (os.path.join(base, p) for p in ("names", "log", "ckpt"))
    schema = "word string"
    land(spark, [("a",), ("b",)], schema, landing)
    counts = line_stream(spark, landing, schema, 1).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    running_counts.start_update_log(counts, log, ckpt).awaitTermination()
    land(spark, [("a",), ("a",)], schema, landing)

    def write_then_fail(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))
        raise RuntimeError("ended before the commit")

    broken = counts.writeStream.outputMode("update").foreachBatch(write_then_fail).option("checkpointLocation", ckpt)
    with pytest.raises(Exception, match="ended before the commit"):
        broken.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(log).where("batch_id = 1").count() == 1
    assert dict(running_counts.current_counts(spark, log, ckpt, "word").collect()) == {"a": 1, "b": 1}
    running_counts.start_update_log(counts, log, ckpt).awaitTermination()
    assert dict(running_counts.current_counts(spark, log, ckpt, "word").collect()) == {"a": 3, "b": 1}


def test_one_busy_key_is_numbered_by_many_tasks(spark):
    rows = spark.range(4000).select(F.lit(7).cast("long").alias("key"), F.col("id").alias("seq"), F.lit(1).cast("long").alias("val"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = blocks.numbered_blocks(rows)
        assert numbered.select(F.spark_partition_id()).distinct().count() >= 4
        totals, done = keyed_state.block_step()(None, rows)
        assert done.count() == 400 and totals.first().done == 400
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
