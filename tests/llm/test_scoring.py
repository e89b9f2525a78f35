"""Language model, toxicity, quality votes and mixing on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtally.llm import byte_contexts, mixture, quality_votes, toxic_spans

DOCS = "doc_id long, text string, source string, lang string, row string"
ODD = [(1, None, None, None, "a"), (2, "", "s", "en", "b"), (3, " \n ", "s", "en", "b"), (3, " \n ", "s", "en", "b"), (None, "word " * 3000, "s", None, "c")]


@pytest.mark.parametrize("frequent", [1 << 20, 2])
def test_base_score_and_known_tokens(spark, frequent):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["the", "Of", "x%d" % rng.randrange(40), "é"]) for _ in range(20)) + "\nsame line", None, None, None) for i in range(40)]
    rows += [(50, None, None, None, None), (51, "unseen Words", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in byte_contexts.score_texts(docs, F.col("doc_id") % 3 == 0, frequent_words=frequent).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for i, t, *_ in rows}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(seen.values()), len(seen)
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), n)
        assert got[i].score < 0 and got[i].held_out == (i % 3 == 0)


def _tree_probability(seen: list[tuple[bytes, int]], context: bytes, byte: int) -> float:
    """Probability of a byte by context-tree weighting, computed node by node from the definition."""
    def estimate(zeros, ones):
        return math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi

    def counts(suffix, known, i):
        bits = [b >> 7 - i & 1 for c, b in seen if c.endswith(suffix) and b >> 8 - i == known]
        return bits.count(0), bits.count(1)

    def weighted(suffix, known, i):
        own = estimate(*counts(suffix, known, i))
        if len(suffix) == len(context):
            return own
        longer = {c[-len(suffix) - 1 :] for c, _ in seen if c.endswith(suffix)}
        return own / 2 + math.prod(weighted(s, known, i) for s in longer) / 2

    result = 1.0
    for i in range(8):
        one, left, last = 0.0, 1.0, 0.5
        for d in range(len(context) + 1):
            suffix = context[len(context) - d :]
            zeros, ones = counts(suffix, byte >> 8 - i, i)
            last = (ones + 0.5) / (zeros + ones + 1) if zeros + ones else last
            stop = 1.0 if d == len(context) else estimate(zeros, ones) / 2 / weighted(suffix, byte >> 8 - i, i)
            one, left = one + left * stop * last, left * (1 - stop)
        result *= one if byte >> 7 - i & 1 else 1 - one
    return result


@pytest.mark.parametrize("frequent", [1 << 21, 3])
def test_scores_follow_the_definition_of_the_tree(spark, frequent):
    texts = ["abab Abba", "baab cab", None, "é b\nab", "cabab", "zz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in byte_contexts.score_texts(docs, F.col("doc_id") >= 4, depth=4, frequent_events=frequent).collect()}
    pairs = {}
    for i, text in enumerate(texts):
        data = b"\xff" * 4 + (text or "").lower().encode() + b"\xff"
        pairs[i] = [(data[k - 4 : k], data[k]) for k in range(4, len(data))]
    seen = [x for i in range(4) for x in pairs[i]]
    for i in pairs:
        want = sum(math.log10(_tree_probability(seen, *x)) for x in pairs[i])
        assert got[i].score == pytest.approx(want, rel=1e-6)
        assert got[i].bits_per_byte == pytest.approx(-want * math.log2(10) / len(pairs[i]))


def test_byte_probabilities_sum_to_one(spark):
    seen, _ = byte_contexts.byte_events(pa.array(["abab abba baab cab"]), 4)
    keys, counts = np.unique(seen, return_counts=True)
    known = dict(zip(keys.tolist(), counts.tolist()))
    asked = [int.from_bytes(context) << 8 | b for context in (b"abab", b"\xff\xff\xffa", b"zzzz") for b in range(256)]
    rows = [(k, known.get(k, 0), 1) for k in known.keys() | set(asked)]
    scores = {r.event: r.score for r in byte_contexts.score_events(spark.createDataFrame(rows, "key long, n long, uses long"), 4).collect()}
    for a in range(0, len(asked), 256):
        assert sum(10 ** scores[k] for k in asked[a : a + 256]) == pytest.approx(1)


def test_word_order_counts(spark):
    rng = random.Random(3)
    names = ["w%s" % (chr(97 + k) * 2) for k in range(20)]
    texts = [" ".join(names[(a + k) % 20] for k in range(30)) for a in (rng.randrange(20) for _ in range(50))]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], " ".join(shuffled)])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in byte_contexts.score_texts(docs, F.col("doc_id") >= 50).collect()}
    assert got[50] > got[51] + 10
    assert byte_contexts.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emission, step, first = rng.normal(size=6), rng.normal(size=(2, 2)), np.array([0, 4, 4, 6])
    got = toxic_spans.marginals(emission, first, step)
    for a, b in zip(first[:-1], first[1:]):
        weight = np.zeros((b - a, 2))
        for path in np.ndindex(*(2,) * (b - a)):
            score = sum(emission[a + i] * y for i, y in enumerate(path)) + sum(step[x, y] for x, y in zip(path[:-1], path[1:]))
            for i, y in enumerate(path):
                weight[i, y] += np.exp(score)
        if b > a:
            assert got[a:b] == pytest.approx(weight[:, 1] / weight.sum(axis=1))


def test_toxic_words_are_learned_and_placed(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["w%d" % rng.randrange(300) for _ in range(30)]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(30), rng.choice(["blarg", "zorkish"]))  # made-up insults
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (10**6, 1), (7, None)], "doc_id long, toxic int")
    got = toxic_spans.score_toxicity(docs, known).collect()
    assert len(got) == len(rows) + len(ODD)
    wrong = sum((r.toxicity.score >= 0.5) != (r.doc_id % 4 == 0) for r in got[:600] if r.doc_id % 5 == 0)
    assert wrong <= 2
    found = {r.text[s.start : s.end] for r in got for s in r.toxicity.spans}
    assert found == {"blarg", "zorkish"}
    assert all(r.toxicity.score < 0.5 for r in got[600:])
    assert toxic_spans.score_toxicity(docs.limit(0), known.limit(0)).count() == 0


def test_quality_measures_and_votes(spark):
    rng = random.Random(4)
    good = [" ".join("abcdefgh"[rng.randrange(8)] * rng.randrange(3, 8) + str(k % 2 and "" or "s") + rng.choice("lmnop") for k in range(80)) for _ in range(60)]
    bad = ["!!! ### " * 60, "Same words here.\n" * 40, "$$$ X%% && " * 40]
    rows = [(i, t, None, None, None) for i, t in enumerate(good + bad)] + [(i and i + 1000, *r) for i, *r in ODD]
    got = quality_votes.vote_on_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & set(range(60))) >= 57 and not kept & set(range(60, 5000))
    m = quality_votes.measure(pa.array(["a b c a b c\n\nx #\nx #\n x", None, "é\n"]))
    assert [m[k].tolist() for k in quality_votes.MEASURES[:5]] == [[11, 0, 1], [11, 0, 1], [2, 0, 0], [1, 0, 0], [11, 0, 0]]


def test_raking_meets_every_target(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("longword%d" % rng.randrange(10**6) for _ in range(20)), "hot" if i % 3 == 0 else f"s{i % 7}", rng.choice(["en", "de", None]), None) for i in range(600)]
    got = mixture.mix_sources(spark.createDataFrame(rows + ODD, DOCS)).select("*", "mix.*").toPandas()
    assert len(got) == len(rows) + len(ODD)
    assert not got[got.n_tokens == 0].sampled.any() and got.probability.max() == pytest.approx(1)
    n = got.n_tokens.sum()
    for side in ("source", "lang", "topic"):
        key = got[side].fillna("none")
        share = got.n_tokens.groupby(key).sum() / n
        share = share[share > 0] ** mixture.TEMPER
        weighted = (got.n_tokens * got.weight).groupby(key).sum() / n
        assert (weighted[share.index] - share / share.sum()).abs().max() < 1e-4
    assert mixture.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rng = random.Random(7)
    rows = [(i, " ".join("longword%d" % rng.randrange(10**6) for _ in range(50)), f"s{i % 3 % 2}", "en", None) for i in range(300)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows + [(999, "alone", "rare", "en", None)], DOCS))
    got = mixed.select("*", "mix.*").toPandas()
    n = got.n_tokens.sum()
    assert (got.n_tokens * got.probability).sum() / n == pytest.approx(mixture.KEPT_SHARE)
    assert (got.n_tokens * got.sampled).sum() / n == pytest.approx(mixture.KEPT_SHARE, abs=0.1)
    assert got[got.source == "rare"].sampled.all()
    unmet = {(r.side, r.category): r for r in mixture.unmet_targets(mixed).collect()}
    assert unmet["source", "rare"].reached < unmet["source", "rare"].target
