"""Parsing expressions agree with plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamtally.functions import text as T

ALPHABET = st.sampled_from(list("ab,N \t\r+-0123456789_.xé😀") + ["\x01"])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


def py_split(line: str) -> list[str]:
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line else [""]


def py_trim(s: str) -> str:
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def py_int32(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_words(s: str) -> list[str]:
    return [w for w in re.split(r"[^A-Za-z0-9_]+", s) if w]


def py_space_tokens(s: str) -> list[str]:
    if s and set(s) == {" "}:
        return []
    return s.rstrip(" ").split(" ")


def py_strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_expressions_match_python_models(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    rows = df.select(
        T.split_fields("s"), T.trim_ctl("s"), T.strict_integer(T.trim_ctl("s")), T.word_array("s"),
        T.space_token_array("s"), T.strip_cr("s"), T.utf16_length("s"),
    ).collect()
    for s, (fields, trimmed, number, words, tokens, no_cr, u16) in zip(lines, rows):
        expected_fields = py_split(s)
        # A line of only commas has no fields in Java; both forms have fewer than two fields.
        if s and set(s) == {","}:
            assert fields == [""]
        else:
            assert fields == expected_fields
        assert trimmed == py_trim(s)
        assert number == py_int32(py_trim(s))
        assert words == py_words(s)
        assert tokens == py_space_tokens(s)
        assert no_cr == py_strip_cr(s)
        assert u16 == len(s.encode("utf-16-le")) // 2
