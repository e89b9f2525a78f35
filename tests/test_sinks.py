"""Sinks write what they render, and read back unchanged."""

from __future__ import annotations

import datetime as dt
import os

from streamtally.session import new_work_dir
from streamtally.sinks import files


def test_formatted_delimited_tuple_round_trip(spark):
    df = spark.createDataFrame([(1, "Ann", None), (2, "Bo b", "NY")], "id int, name string, state string")
    base = new_work_dir(spark, "sinks")
    files.write_lines(files.formatted(df, "{},{},{}", "id", "name", "state"), os.path.join(base, "fmt"))
    files.write_lines(files.delimited(df), os.path.join(base, "del"))
    files.write_lines(files.tuple_text(df), os.path.join(base, "tup"))
    read = lambda p: sorted(r.value for r in spark.read.text(os.path.join(base, p)).collect())
    assert read("fmt") == ["1,Ann,null", "2,Bo b,NY"]
    assert read("del") == ["1 Ann null", "2 Bo b NY"]
    assert read("tup") == ["(1,Ann,null)", "(2,Bo b,NY)"]


def test_hour_folders(spark):
    df = spark.createDataFrame([("a: 1",)], "value string")
    base = new_work_dir(spark, "hours")
    path = files.write_in_hour_folder(df, base, at=dt.datetime(2026, 3, 2, 14, 5, tzinfo=dt.timezone.utc))
    assert os.path.basename(path) == "2026-03-02--14"
    assert [r.value for r in spark.read.text(path).collect()] == ["a: 1"]
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 30, tzinfo=dt.timezone.utc), "x")], "ts timestamp, value string")
    for _ in range(2):  # a second run replaces the first
        files.write_hour_folders(files.with_hour_bucket(ts, "ts").select("value", "bucket"), os.path.join(base, "b"), "bucket", "text")
        assert [n for n in os.listdir(os.path.join(base, "b")) if not n.startswith((".", "_"))] == ["2026-03-02--01"]
        assert [r.value for r in spark.read.text(os.path.join(base, "b", "2026-03-02--01")).collect()] == ["x"]


def test_writing_lines_again_replaces_them(spark):
    path = os.path.join(new_work_dir(spark, "again"), "lines")
    for _ in range(2):
        files.write_lines(spark.createDataFrame([("a",), ("b",)], "value string"), path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a", "b"]


def test_text_scan_reads_crlf_lines(spark):
    from streamtally.operators import text
    from streamtally.sources.tables import text_scan

    base = new_work_dir(spark, "text-in")
    os.makedirs(base, exist_ok=True)
    with open(os.path.join(base, "names.txt"), "wb") as fh:
        fh.write(b"Noman\r\nNicole\r\nNoman\r\nalex\r\n\r\nNoman Nate\r\n")
    lines = text_scan(spark, base).withColumnRenamed("value", "line")
    counts = dict(text.word_count(text.with_prefix(lines, "N")).collect())
    assert counts == {"Noman": 3, "Nicole": 1, "Nate": 1}


def test_text_stream_to_committed_text_files(spark):
    from pyspark.sql import functions as F

    from streamtally.operators import text
    from streamtally.sources.tables import text_line_stream

    base = new_work_dir(spark, "text-stream")
    landing = os.path.join(base, "in")
    os.makedirs(landing, exist_ok=True)
    with open(os.path.join(landing, "a.txt"), "wb") as fh:
        fh.write("Hi \nHi\nHi\na\U0001F600\n".encode())
    lines = text_line_stream(spark, landing).select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value")
    rendered = files.formatted(text.message_lengths(lines), "{} {}", "message", "length")
    q = files.start_text_stream(rendered, os.path.join(base, "out"), os.path.join(base, "ckpt"), available_now=True)
    q.awaitTermination()
    got = sorted(r.value for r in spark.read.text(os.path.join(base, "out")).collect())
    assert got == sorted(["Hi 2", "Hi 2", "Hi  3", "a\U0001F600 3"])
