"""The skew-safe running aggregates equal a direct per-key scan."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from streamtally.operators.ordered import keyed_running


def test_keyed_running_matches_direct_scan(spark):
    rnd = random.Random(3)
    rows = []
    for seq in rnd.sample(range(100_000), 3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((seq, key, rnd.randint(-50, 50), rnd.choice([None, rnd.randint(0, 1000)])))
    df = spark.createDataFrame(rows, "seq bigint, key string, v long, t long").repartition(7)
    out = keyed_running(
        df,
        ["key"],
        ["seq"],
        {"n": ("count", None), "s": ("sum", F.col("v")), "m": ("max", F.col("t")), "lo": ("min", F.col("t"))},
        n_buckets=13,
    )
    prev = keyed_running(df, ["key"], ["seq"], {"pm": ("max", F.col("t")), "pn": ("count", None)},
                         include_current=False, n_buckets=5)
    got = {r.seq: (r.n, r.s, r.m, r.lo) for r in out.collect()}
    got_prev = {r.seq: (r.pm, r.pn) for r in prev.collect()}

    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    expected, expected_prev = {}, {}
    for items in by_key.values():
        items.sort()
        n, s, m, lo = 0, 0, None, None
        for seq, _k, v, t in items:
            expected_prev[seq] = (m, n)
            n += 1
            s += v
            if t is not None:
                m = t if m is None else max(m, t)
                lo = t if lo is None else min(lo, t)
            expected[seq] = (n, s, m, lo)
    assert got == expected
    assert got_prev == expected_prev


def test_null_keys_are_a_group(spark):
    from streamtally.operators.ordered import keyed_running

    rows = spark.createDataFrame([(1, None), (2, "a"), (3, None), (9, None)], "seq long, k string")
    got = keyed_running(rows, ["k"], ["seq"], {"n": ("count", None)}, n_buckets=3).collect()
    assert sorted((r.seq, r.n) for r in got) == [(1, 1), (2, 1), (3, 2), (9, 3)]
