"""Skew-safe running aggregates per key in arrival order.

Several jobs number or accumulate a key's rows in arrival order: ten-record
blocks, every-fifth-record totals, running word counts, the largest earlier
transaction time. A plain ``Window.partitionBy(key).orderBy(seq)`` sends every
row of a key to one task, so a key holding a third of all rows (or a table
keyed by twelve months) would run on a handful of tasks however large the
cluster.

``keyed_running`` computes the same values as a two-level parallel prefix scan:

1. Cut the order column into ``n_buckets`` contiguous ranges. A hot key is then
   spread over many ``(key, bucket)`` partitions.
2. Aggregate each ``(key, bucket)`` (a small table: at most one row per
   non-empty pair) and take an exclusive running total over buckets per key.
   That window holds at most ``n_buckets`` rows per key.
3. Compute the running value inside each ``(key, bucket)`` with a window and
   add the carry from earlier buckets with an equi-join on ``(key, bucket)``.

The result is exact and identical to the single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def default_buckets(df: DataFrame) -> int:
    """Four ranges per shuffle partition: a hot key's slice of one range is at
    most a quarter of an average partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


def order_bounds(df: DataFrame, order_col: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of a numeric order column (one small aggregate).

    Run it on the stored table rather than on a derived frame: Parquet then
    reads only that one column.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def range_bucket(
    df: DataFrame, order_col: str, n_buckets: int, bounds: tuple[int | None, int | None] | None = None
) -> Column:
    """A monotone bucket number of ``order_col`` with ``n_buckets`` equal-width ranges.

    ``bounds`` (any range covering the column) avoids evaluating ``df`` to find it.
    """
    lo, hi = bounds if bounds is not None else order_bounds(df, order_col)
    if lo is None:
        return F.lit(0).cast("long")
    width = max(1, -(-(int(hi) - int(lo) + 1) // n_buckets))
    return F.floor((F.col(order_col) - F.lit(int(lo))) / F.lit(width)).cast("long")


def keyed_running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: dict[str, tuple[str, Column | None]],
    include_current: bool = True,
    n_buckets: int | None = None,
    bounds: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """Add running aggregates per key over rows ordered by ``order_cols``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``count`` (column ignored), ``sum``, ``max`` or ``min``. With
    ``include_current`` the row itself is part of its running value, otherwise
    only strictly earlier rows are (``max`` of nothing is null, ``count`` 0).
    The first order column defines the buckets and must be numeric;
    ``bounds`` may give a range covering it (see ``range_bucket``).
    """
    keys = list(keys)
    order_cols = list(order_cols)
    n_buckets = n_buckets or default_buckets(df)
    b = "_bucket"
    d = df.withColumn(b, range_bucket(df, order_cols[0], n_buckets, bounds))

    local_w = Window.partitionBy(*keys, b).orderBy(*order_cols)
    frame = local_w.rowsBetween(_UNBOUNDED, 0 if include_current else -1)

    locals_: dict[str, Column] = {}
    bucket_aggs: list[Column] = []
    for name, (kind, c) in aggs.items():
        if kind == "count":
            locals_[f"_l_{name}"] = (
                F.row_number().over(local_w) if include_current else F.row_number().over(local_w) - 1
            )
            bucket_aggs.append(F.count(F.lit(1)).alias(f"_t_{name}"))
        elif kind == "sum":
            locals_[f"_l_{name}"] = F.sum(c).over(frame)
            bucket_aggs.append(F.sum(c).alias(f"_t_{name}"))
        elif kind == "max":
            locals_[f"_l_{name}"] = F.max(c).over(frame)
            bucket_aggs.append(F.max(c).alias(f"_t_{name}"))
        elif kind == "min":
            locals_[f"_l_{name}"] = F.min(c).over(frame)
            bucket_aggs.append(F.min(c).alias(f"_t_{name}"))
        else:
            raise ValueError(f"unknown running aggregate kind: {kind}")

    totals = d.groupBy(*keys, b).agg(*bucket_aggs)
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(_UNBOUNDED, -1)
    carry_cols = []
    for name, (kind, _) in aggs.items():
        t = F.col(f"_t_{name}")
        if kind in ("count", "sum"):
            carry_cols.append(F.sum(t).over(earlier).alias(f"_c_{name}"))
        elif kind == "max":
            carry_cols.append(F.max(t).over(earlier).alias(f"_c_{name}"))
        else:
            carry_cols.append(F.min(t).over(earlier).alias(f"_c_{name}"))
    carry = totals.select(*keys, b, *carry_cols)

    local = d.select("*", *[v.alias(k) for k, v in locals_.items()])
    # null keys are a group like any other
    carry = carry.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], F.col(b).alias("_k_b"), *[f"_c_{name}" for name in aggs])
    same = F.col(b) == F.col("_k_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{i}"))
    out = local.join(carry, same, "inner")
    results = []
    for name, (kind, _) in aggs.items():
        lv, cv = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "count":
            results.append((lv + F.coalesce(cv, F.lit(0))).cast("long").alias(name))
        elif kind == "sum":
            results.append(
                F.when(lv.isNull() & cv.isNull(), F.lit(None)).otherwise(
                    F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0))
                ).alias(name)
            )
        elif kind == "max":
            results.append(F.greatest(lv, cv).alias(name))
        else:
            results.append(F.least(lv, cv).alias(name))
    return out.select(*df.columns, *results)


def keyed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    name: str = "rn",
    n_buckets: int | None = None,
    bounds: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """1-based position of each row among its key's rows in order (skew-safe)."""
    return keyed_running(df, keys, order_cols, {name: ("count", None)}, n_buckets=n_buckets, bounds=bounds)
