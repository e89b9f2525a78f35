"""Line and topic jobs stop and restart without losing or repeating a line. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from streamtally.session import new_work_dir
from streamtally.sources.tables import line_stream
from streamtally.streaming import line_jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_number_routes_across_a_restart(spark):
    base = new_work_dir(spark, "routes")
    landing, out, checkpoint = (os.path.join(base, n) for n in ("in", "out", "checkpoint"))
    for rows in ([(1, " 2"), (2, "-3"), (3, "x")], [(4, "2147483648"), (5, "7"), (6, "0"), (7, " 2")]):
        spark.createDataFrame(rows, "seq bigint, value string").write.mode("append").parquet(landing)
        lines = line_stream(spark, landing, "seq bigint, value string")
        line_jobs.start_number_routes(lines, out, checkpoint, available_now=True).awaitTermination()
    text = lambda route: sorted(r.value for r in spark.read.text(os.path.join(out, route)).collect())
    assert text("even") == [" 2", " 2", "0"]
    assert text("odd") == ["-3", "7"]
    rejects = spark.read.parquet(os.path.join(out, "invalid")).select("seq", "line").collect()
    assert sorted(map(tuple, rejects)) == [(3, "x"), (4, "2147483648")]


def test_topic_jobs_across_a_restart(spark):
    base = new_work_dir(spark, "topic")
    landing = os.path.join(base, "in")
    schema = "partition int, offset bigint, ts timestamp, value string"
    for rows in ([(0, 5, T0, "Hi"), (0, 5, T0, "Hi")], [(0, 3, T0, "late one"), (0, 5, T0, "Hi"), (1, 5, T0, None)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        topic = line_stream(spark, landing, schema)
        for name, start in (("records", line_jobs.start_decoded_records), ("lengths", line_jobs.start_length_lines)):
            start(topic, os.path.join(base, name), os.path.join(base, f"{name}-checkpoint"), available_now=True).awaitTermination()
    records = spark.read.parquet(os.path.join(base, "records")).select("partition", "offset").collect()
    assert sorted(map(tuple, records)) == [(0, 3), (0, 5), (1, 5)]
    assert sorted(r.value for r in spark.read.text(os.path.join(base, "lengths")).collect()) == ["Hi 2", "late one 8"]
