"""Published outputs read back as the jobs' results."""

from __future__ import annotations

import os

from streamtally.plans import publish, word_counts
from streamtally.session import new_work_dir


def test_publish_jobs_write_readable_outputs(spark, tables_dir):
    out = new_work_dir(spark, "publish")
    written = {}
    for name, job in publish.JOBS.items():
        written[name] = job(spark, tables_dir, os.path.join(out, name))
        assert all(os.path.exists(p) for p in written[name])
    [hour_dir] = written["prefix_word_count"]
    lines = sorted(r.value for r in spark.read.text(hour_dir).collect())
    expected = sorted(f"{r.word}: {r.n}" for r in word_counts.prefix_word_count(spark, tables_dir).collect())
    assert lines == expected
    routes = written["number_routes"]
    even = spark.read.text(routes[0]).count()
    odd = spark.read.text(routes[1]).count()
    invalid = spark.read.parquet(routes[2]).count()
    assert even + odd + invalid == spark.read.parquet(os.path.join(tables_dir, "number_lines.parquet")).count()


def test_published_join_lines_print_null(spark, tables_dir):
    out = new_work_dir(spark, "publish-joins")
    paths = publish.publish_people_places(spark, tables_dir, out)
    full = [p for p in paths if p.endswith("people_places_full_join")][0]
    filled = [p for p in paths if p.endswith("people_places_full_join_filled")][0]
    lines = [r.value for r in spark.read.text(full).collect()]
    assert any(v.startswith("null,null,") for v in lines)
    assert all(v.count(",") >= 2 for v in lines)
    legacy = [r.value for r in spark.read.text(filled).collect()]
    assert any(" NULL " in v or v.endswith(" NULL") for v in legacy)
    assert not any(v.startswith("null") for v in legacy)
