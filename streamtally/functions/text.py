"""Column expressions for parsing raw text lines.

Every feed in this library arrives as one headerless, unquoted, comma-separated
line. These helpers turn such a line into typed values with the exact rules the
jobs need, as plain JVM-side column expressions (no Python UDFs), so they stay
inside whole-stage code generation and work identically on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to and including U+0020 (space, tab, other control characters):
# the set a Java-style ``trim`` removes.
_CTL = r"[\x00-\x20]"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return (files saved with CRLF).

    A suffix test and a substring, cheaper than a regular expression on every row.
    """
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty fields, as ``String.split`` does.

    ``'1,'`` has one field and ``'a,b,,'`` has two. Leading and inner empty
    fields are kept.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    esc = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    return F.split(F.rtrim(col_of(line), F.lit(sep)), esc)


def field(fields: Column, i: int) -> Column:
    """1-based field ``i`` of a split line, null when the line is shorter."""
    return F.get(fields, i - 1)


def trim_ctl(c: Column | str) -> Column:
    """Trim characters up to U+0020 at both ends (``F.trim`` leaves tabs)."""
    return F.regexp_replace(col_of(c), rf"\A{_CTL}+|{_CTL}+\z", "")


def strict_integer(c: Column | str, bits: int = 32) -> Column:
    """Parse an optional sign and ASCII digits within the signed range, else null.

    Padding, decimals, exponents and non-ASCII digits are all rejected, unlike a
    plain cast which accepts surrounding spaces.
    """
    c = col_of(c)
    ok = c.rlike(r"\A[+-]?[0-9]+\z")
    target = "int" if bits == 32 else "bigint"
    return F.when(ok, c.try_cast(target))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Read exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null if malformed or unreal.

    The explicit ``Z`` keeps the result independent of the session time zone.
    """
    c = col_of(c)
    shape = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shape, F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts."""
    return (F.octet_length(F.encode(col_of(c), "UTF-16BE")) / 2).cast("int")


def normalised_city(c: Column | str) -> Column:
    """City with characters up to U+0020 trimmed from both ends and lower-cased."""
    return F.lower(trim_ctl(c))


# Word characters are ASCII letters, digits and underscore; every other character
# (punctuation, spaces, accented letters, emoji) separates words.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"


def word_array(c: Column | str) -> Column:
    """Non-empty pieces between runs of non-word characters, case kept."""
    return F.filter(F.split(col_of(c), WORD_SEPARATOR), lambda w: w != "")


def space_token_array(c: Column | str) -> Column:
    """Split on the single space: leading and inner empty tokens kept, trailing ones dropped.

    An empty value gives one empty token; a value of spaces only gives none.
    """
    c = col_of(c)
    return F.when(c.rlike(r"\A +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r" +\z", ""), " ")
    )


def hour_of(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def hour_bucket_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` label of the UTC hour, the file sink's folder name."""
    secs = F.unix_seconds(col_of(ts))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
