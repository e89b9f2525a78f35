"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from streamtally.llm.conversation_trie import conversations_trie, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def built(rows, source, head):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    whole = {c: tuple(own.get(source(c), [])[:head(c)] + turns[head(c):]) for c, turns in list(own.items())}
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(whole[c]) == len(p)).encode()).hexdigest()
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], digest(p))
                   for p, m in members.items()), key=str)


def test_equals_trie_built_turn_by_turn(spark):
    # made-up chat turns with few distinct texts, so that many prefixes are shared
    draw = random.Random(5)
    rows = [(c, t if t else None, draw.choice(["user", "user", None]), draw.choice(["hi", "hi", "", None, "žluť"]))
            for c in [*range(0, 40), *range(103, 150), 4000, 9001] for t in range(draw.randrange(1, 9))]
    rows += [(5, 2000 + 3 * k, "user", "hi") for k in range(1500)]  # one long conversation, with gaps between its numbers
    source, head = lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"depth": F.lit("x"), "pos": F.lit(1)})
    got = prefix_trie(turns.repartition(5), lambda c: c - c % 100, lambda c: F.crc32(c.cast("string")) % 6, 5)
    assert sorted(map(tuple, got.collect()), key=str) == built(rows, source, head)


def test_empty_table_and_rows_without_conversation(spark):
    rows = spark.createDataFrame([(None, 1, "user", "hi")], SCHEMA)
    for table in (rows, rows.limit(0)):
        assert prefix_trie(table, lambda c: c, lambda c: F.lit(0), 5).count() == 0


def test_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    want = built(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    assert sorted(map(tuple, conversations_trie(spark, folder).collect()), key=str) == want
