"""Routing integer lines to even, odd and invalid outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import strict_integer, strip_cr, trim_ctl


def parity_route(lines: DataFrame) -> DataFrame:
    """``(seq, line, route)``: trimmed integers route ``even`` or ``odd``, others ``invalid``.

    The emitted ``line`` is the original, untrimmed text. Negative odd numbers
    have remainder -1, so oddness is tested as "not divisible", never ``== 1``.
    """
    d = lines.select("seq", strip_cr("value").alias("line"))
    n = strict_integer(trim_ctl("line"), bits=32)
    route = F.when(n % 2 == 0, "even").when(n.isNotNull(), "odd").otherwise("invalid")
    return d.select("seq", "line", route.alias("route"))


def split_select(lines: DataFrame) -> DataFrame:
    """Strictly parsed integers (no trimming) labelled ``even`` or ``odd``; invalid lines dropped."""
    d = lines.select("seq", strict_integer(strip_cr("value"), bits=32).alias("number"))
    d = d.where(F.col("number").isNotNull())
    return d.select("seq", "number", F.when(F.col("number") % 2 == 0, "even").otherwise("odd").alias("label"))


def select_labels(labelled: DataFrame, *labels: str, col: str = "label") -> DataFrame:
    """The sub-streams carrying any of ``labels``."""
    return labelled.where(F.col(col).isin(*labels))


def invalid_numbers(lines: DataFrame) -> DataFrame:
    """Lines that are not strict 32-bit integers, with their seq, for a reject table."""
    d = lines.select("seq", strip_cr("value").alias("line"))
    return d.where(strict_integer("line", bits=32).isNull()).withColumn("reason", F.lit("not_an_int32"))
