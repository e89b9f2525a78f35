"""Per-key blocks of consecutive records.

Per key, rows in ``seq`` order are numbered 1, 2, 3 ... and cut into disjoint
blocks of ``size`` (block ``(n - 1) div size``, from 0). Only complete blocks
emit. Numbering uses the skew-safe running count, so one key holding a large
share of the rows is still processed by many tasks; the blocks themselves are
then ordinary ``(key, block)`` groups of at most ``size`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ordered import keyed_row_number

BLOCK_SIZE = 10


def numbered_blocks(
    rows: DataFrame, size: int = BLOCK_SIZE, key: str = "key", order_col: str = "seq", bounds=None
) -> DataFrame:
    d = keyed_row_number(rows, [key], [order_col], name="_rn", bounds=bounds)
    return d.withColumn("block", F.floor((F.col("_rn") - 1) / size).cast("long"))


def block_sums(rows: DataFrame, size: int = BLOCK_SIZE, bounds=None) -> DataFrame:
    """``(key, block, block_sum)`` for every complete block.

    ``bounds`` optionally gives a range covering ``seq`` (see ``ordered.range_bucket``).
    """
    g = numbered_blocks(rows, size, bounds=bounds).groupBy("key", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("val").alias("block_sum")
    )
    return g.where(F.col("_n") == size).drop("_n")


def _ordered_block_values(rows: DataFrame, size: int, bounds=None) -> DataFrame:
    """Complete blocks with their values as an array in ``seq`` order (at most ``size`` each)."""
    g = numbered_blocks(rows, size, bounds=bounds).groupBy("key", "block").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "val"))).alias("_items")
    )
    g = g.where(F.size("_items") == size)
    return g.select("key", "block", F.transform("_items", lambda x: x["val"]).alias("values"))


def block_reduce(
    rows: DataFrame,
    reducer: Callable[[Column, Column], Column] = lambda acc, x: acc + x,
    size: int = BLOCK_SIZE,
    bounds=None,
) -> DataFrame:
    """``(key, block, reduced)``: each complete block folded left to right by ``reducer``.

    ``reducer`` is a column function of (accumulator, value); the fold starts
    from the block's first value. The default is 64-bit addition.
    """
    b = _ordered_block_values(rows, size, bounds)
    folded = F.aggregate(F.slice("values", 2, size), F.col("values")[0], reducer)
    return b.select("key", "block", folded.alias("reduced"))


def block_collect(rows: DataFrame, size: int = BLOCK_SIZE, bounds=None) -> DataFrame:
    """``(key, block, values_text, block_sum)``: values in order, each after one space."""
    b = _ordered_block_values(rows, size, bounds)
    text = F.array_join(F.transform("values", lambda v: F.concat(F.lit(" "), v.cast("string"))), "")
    total = F.aggregate("values", F.lit(0).cast("long"), lambda acc, v: acc + v)
    return b.select("key", "block", text.alias("values_text"), total.alias("block_sum"))
