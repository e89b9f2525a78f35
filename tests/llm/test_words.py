"""Vectorised words and hashes against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from streamtally.llm.words import find_words, hash_spans, slices, windows

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\t\x0b\x1f é😀", max_size=12)), max_size=6)


@given(TEXTS)
def test_words_are_the_runs_between_white_space(texts):
    words = find_words(pa.array(texts, pa.string()))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    wanted = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert found == [w for row in wanted for w in row]
    assert np.diff(words.first).tolist() == [len(row) for row in wanted]


@given(TEXTS)
def test_equal_words_and_runs_have_equal_hashes(texts):
    words = find_words(pa.array(texts, pa.string()))
    hashes = hash_spans(words.data, words.start, words.end)
    found = [bytes(words.data[a:b]) for a, b in zip(words.start, words.end)]
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))
    runs, bounds = windows(words, hashes, 3)
    plain = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        row = found[a:b]
        plain += [tuple(row[i : i + 3]) for i in range(max(1, len(row) - 2))] if row else []
    assert len(runs) == len(plain) == bounds[-1]
    assert len(set(zip(plain, runs.tolist()))) == len(set(plain)) == len(set(runs.tolist()))


def test_long_words_across_hash_blocks():
    text = "x" * 3_000_000 + " y " + "x" * 3_000_000
    words = find_words(pa.array([text]))
    h = hash_spans(words.data, words.start, words.end)
    assert h[0] == h[2] != h[1]


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": pa.array(["aaaa", None, "b" * 50, "", "cc"])})
    parts = list(slices(iter([batch]), "text", 6))
    assert [x for p in parts for x in p["text"].to_pylist()] == batch["text"].to_pylist()
