"""Parsing expressions against hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamtally.functions import text as T


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_fields_drops_trailing_empty_fields(spark):
    df = one_col(spark, ["a,b,,", "1,", "x,,y", ",a"])
    got = [r[0] for r in df.select(T.split_fields("s")).collect()]
    assert got == [["a", "b"], ["1"], ["x", "", "y"], ["", "a"]]


def test_strict_integer_rejects_padding_and_non_ascii(spark):
    vals = ["0", "-3", "+5", " 4 ", "1.5", "x", "", "2147483648", "-2147483648", "007", "-0", "1e3", "١"]
    df = one_col(spark, vals)
    got = [r[0] for r in df.select(T.strict_integer("s")).collect()]
    assert got == [0, -3, 5, None, None, None, None, None, -2147483648, 7, 0, None, None]


def test_trim_removes_tabs_and_controls(spark):
    df = one_col(spark, [" \t 4 \r", "a b", "\x01x\x1f"])
    assert [r[0] for r in df.select(T.trim_ctl("s")).collect()] == ["4", "a b", "x"]


def test_timestamp_parse_is_strict_and_utc(spark):
    vals = ["2026-03-02 00:00:40", "2026-02-30 10:00:00", "2026-3-01 10:00:00", "2026-03-01T10:00:00", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(T.parse_utc_timestamp("s"))).collect()]
    expected = int(dt.datetime(2026, 3, 2, 0, 0, 40, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, None, None, None, None, None]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = one_col(spark, ["Hi ", "Hi", "a\U0001F600", ""])
    assert [r[0] for r in df.select(T.utf16_length("s")).collect()] == [3, 2, 3, 0]


def test_word_array_splits_on_non_ascii_word_characters(spark):
    df = one_col(spark, ["Noël it's a_b", "  ", "Nia met Nia"])
    got = [r[0] for r in df.select(T.word_array("s")).collect()]
    assert got == [["No", "l", "it", "s", "a_b"], [], ["Nia", "met", "Nia"]]


def test_space_tokens(spark):
    df = one_col(spark, ["a  b  ", " a", "", "  ", "a\tb c"])
    got = [r[0] for r in df.select(T.space_token_array("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"]]


def test_hour_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 1, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(T.hour_bucket_label("ts"), F.unix_seconds(T.hour_of("ts")), T.utc_date_of("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2026-03-02--23"
    assert row[1] == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp())
    assert row[2] == dt.date(2026, 3, 2)
