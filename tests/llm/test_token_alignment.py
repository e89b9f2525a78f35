"""Token alignment against a direct computation over intervals."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from streamtally.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, ta.BYTE_VOCABULARY), os.path.join(FOLDER, ta.PIECE_VOCABULARY)]
# made up for the test: scripts, symbols, markup of special tokens, white space, a piece's own sign for a space
TEXTS = ["", None, "a", " ", "  two  spaces ", "Straße nach Gdańsk\n\n\tkostet 1.000 €", "日本語のテキスト 🙂🙂", "<|endoftext|> and <s> are text",
         "a▁b", "\x00\x01 control", "the cat and the dog and the cat", "the cat and the dog and the cat", "x" * 3000, "word " * 800]


def expected(texts):
    pair = ta.TokenPair(*PATHS)
    reference = Tokenizer.from_file(PATHS[0])
    reference.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = reference.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if text and b"".join(pair.b_bytes[i] for i in b) != (" " + text).encode():
            a, b = [], []
        spans = []
        for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
            at, out = 0, []
            for i in ids:
                out.append((at, at + len(table[i]), i))
                at += len(table[i])
            spans.append(out)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[",".join(str(i) for _, e, i in side if low < e <= high) for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        counts.update(links)
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(groups), links, digest))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(n_a, n_b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, g, links, digest in rows]


@pytest.mark.parametrize("copied", [ta.COPIED_PAIRS, 40, 0])
def test_equals_direct_computation(spark, copied):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n long")
    got = {r.doc_id: tuple(r)[1:] for r in ta.align_tokens(docs.repartition(3), *PATHS, copied_pairs=copied).collect()}
    want = expected(TEXTS)
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[8][0] == 0 and want[11][2] > 0


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, "the cat"), (7, "the cat"), (7, "the cat"), (8, None)], "doc_id long, text string")
    rows = ta.align_tokens(docs, *PATHS).collect()
    assert sorted(r.n_a for r in rows) == [0, 2, 2, 2]
    assert {r.count_sum for r in rows if r.n_a} == {6}
    assert ta.align_tokens(docs.limit(0), *PATHS).count() == 0
