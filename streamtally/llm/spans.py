"""Spans of regular expressions in texts, as column expressions whose work grows with text and matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
COVER = "\x00"  # stands for each code point of a covered match
_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once, also where use names it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_total(numbers: Column) -> Column:
    """Sums of an int array up to and with each element.

    Sums run within blocks first and over the blocks' totals then, as appending to an array copies it.
    """
    def extended(parts: Column, number: Callable[[Column], Column]) -> Column:
        return F.aggregate(parts, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + number(x))))

    def joined(all_numbers: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_numbers) - 1) / _BLOCK).cast("int")),
                             lambda b: F.slice(all_numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
        inner = F.transform(blocks, lambda block: extended(block, lambda x: x))
        return let(inner, lambda sums: F.flatten(F.zip_with(sums, F.slice(extended(sums, lambda s: F.element_at(s, -1)), F.lit(1), F.size(sums)),
                                                            lambda s, past: F.transform(F.slice(s, F.lit(2), F.size(s) - 1), lambda x: x + past))))
    return let(numbers, lambda n: F.when(F.size(n) > 0, joined(n)).otherwise(F.array().cast("array<int>")))


def matches(text: Column, pattern: str, group: int = 0, around: int = 0, needs: Column | None = None) -> Column:
    """All matches of a pattern, leftmost first and without overlap, as an array of SPAN.

    start and end count code points, end exclusive; value is the given group; before and
    after hold up to around code points between this match and the ones beside it. needs is
    a cheaper condition that every text with a match fulfils. Texts must not be null.
    """
    def found(whole: Column) -> Column:
        between = F.split(text, pattern, -1)
        value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        sizes = lambda gaps: F.zip_with(F.slice(gaps, F.lit(1), F.size(whole)), whole, lambda g, w: F.length(g) + F.length(w))
        def built(gaps: Column) -> Column:
            near = F.zip_with(F.slice(gaps, F.lit(1), F.size(whole)), F.slice(gaps, F.lit(2), F.size(whole)), lambda b, a: F.struct(
                (F.right(b, F.lit(around)) if around else F.lit("")).alias("before"), (F.left(a, F.lit(around)) if around else F.lit("")).alias("after")))
            ends = F.zip_with(running_total(sizes(gaps)), whole, lambda e, w: F.struct((e - F.length(w)).alias("start"), e.alias("end")))
            return F.zip_with(F.zip_with(ends, value, lambda e, v: F.struct(e.start.alias("start"), e.end.alias("end"), v.alias("value"))), near,
                              lambda s, n: F.struct(s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), n.before.alias("before"), n.after.alias("after")))
        return F.when(F.size(whole) > 0, let(between, built))
    may = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    none = F.array().cast(f"array<{SPAN}>")
    return F.coalesce(F.when(may, let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found).cast(f"array<{SPAN}>")), none)


def covered(text: Column, pattern: str, ok: Callable[[Column], Column] | None = None) -> Column:
    """The text with every code point of the pattern's matches, or of those that are ok, replaced by COVER.

    text is named several times in the result; give a long expression through let.
    """
    def hidden(match: Column) -> Column:
        blank = F.repeat(F.lit(COVER), F.length(match))
        return blank if ok is None else F.when(ok(match), blank).otherwise(match)

    def built(whole: Column) -> Column:
        return F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), F.transform(whole, hidden), lambda g, m: F.array(g, F.coalesce(m, F.lit(""))))), "")
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), built)).otherwise(text)
