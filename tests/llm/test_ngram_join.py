"""The similarity join against brute force over all pairs of small made-up texts."""

from __future__ import annotations

import random

import pytest

from streamtally.llm.components import components
from streamtally.llm.ngram_join import near_duplicates


def shingles(text: str | None) -> frozenset:
    w = (text or "").split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    near = {i: {j for j, b in sets.items() if j != i and (a == b or len(a & b) >= 0.8 * len(a | b) - 1e-9 and a & b)}
            for i, a in sets.items()}
    out = {}
    for i in near:
        group, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - group)
            group |= new
        out[i] = (min(group), len(near[i]))
    return out


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_every_link_is_found(spark, block_rows):
    rng = random.Random(3)
    base = [str(rng.randrange(10_000)) for _ in range(150)]
    texts = [None, "", "  \n", "one two", "one two", "one two three"]
    for k in range(40):  # near copies that drift apart, so that some are only linked through others
        base[rng.randrange(150)] = f"new{k}"
        texts += [" ".join(base)] * rng.choice([1, 1, 3])
    texts += [" ".join(str(rng.randrange(10_000)) for _ in range(60)) for _ in range(20)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, block_rows=block_rows).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other"), (None, "a b c d e f"), (None, "alone")]
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0, 0), (0, 1, 2), (1, 1, 0), (1, 1, 2), (1, 1, 2)]


def test_rows_without_ids_link_by_text(spark):
    words = [" ".join(f"t{i}w{k}" for k in range(30)) for i in range(60)]
    rows = [(None, t) for w in words for t in (w, w + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.class_id, r.n_links) for r in got] == [(None, None, 1)] * 120


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "u long, v long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
