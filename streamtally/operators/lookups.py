"""Lookup lists: latest entry per key, size-checked broadcast joins, as-of checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is copied to every task only when its rows take at most about this many bytes.
# Beyond it the join falls back to a shuffle join (with adaptive skew handling),
# so a list that grows with the data can never exhaust executor memory.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` if the rows of ``df`` are measured to take at most ``max_bytes``.

    Text counts with its length and every column with 16 bytes more; each task
    sums its own rows. A larger side is returned unchanged and Spark shuffles
    both sides instead.
    """
    if df.isStreaming:
        return df
    width = F.lit(16 * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def semi_join(rows: DataFrame, lookup: DataFrame, key: str, max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Rows whose ``key`` equals some ``lookup`` key; each row appears at most once.

    A key listed several times still yields one row. Works for a streaming
    ``rows`` against a static lookup as well.
    """
    keys = lookup.select(F.col(key).alias("_lookup_key")).where(F.col("_lookup_key").isNotNull())
    keys = broadcast_if_small(keys, max_broadcast_bytes)
    return rows.join(keys, rows[key] == keys["_lookup_key"], "left_semi")


def flag_listed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    name: str,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    keys_are_distinct: bool = False,
) -> DataFrame:
    """Add boolean ``name``: whether the row's ``key`` appears in ``lookup``.

    A left join against the list's distinct keys: rows are neither dropped nor
    multiplied by repeated list entries, and a small list is broadcast so the
    rows are not shuffled. Pass ``keys_are_distinct`` when ``lookup`` already
    holds each key once (e.g. materialised ahead of a stream) to skip the
    deduplication.
    """
    lk = f"_lookup_{name}"
    keys = lookup.select(F.col(key).alias(lk)).where(F.col(lk).isNotNull())
    if not keys_are_distinct:
        keys = keys.distinct()
    keys = broadcast_if_small(keys, max_broadcast_bytes)
    joined = rows.join(keys, rows[key] == keys[lk], "left")
    return joined.withColumn(name, F.col(lk).isNotNull()).drop(lk)


def distinct_keys(lookup: DataFrame, key: str) -> DataFrame:
    """The list's distinct non-null keys, materialised once (for jobs that reuse them)."""
    from streamtally.session import materialize

    return materialize(lookup.select(key).where(F.col(key).isNotNull()).distinct())


def latest_by_key(df: DataFrame, key: str, order_col: str = "seq", count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col`` (later entries win).

    Nothing is ever deleted. ``count_as`` adds the number of rows per key. The
    result does not depend on the order in which rows were appended.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [key, *[F.col(f"_latest.{c}").alias(c) for c in others], F.col("_latest._o").alias(order_col)]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def listed_since(lookup: DataFrame, key: str, time_col: str = "arrived_at") -> DataFrame:
    """Per key, the earliest time it appeared on the list (``listed_at``)."""
    return lookup.groupBy(key).agg(F.min(time_col).alias("listed_at"))


def as_of_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_time: str = "arrived_at",
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Rows whose key was already listed when the row arrived, with ``listed_at``.

    A key was listed at time t exactly when its earliest listing is at or before
    t, so the as-of check reduces to an equi-join against one row per key.
    """
    since = broadcast_if_small(listed_since(lookup, key, row_time).withColumnRenamed(key, "_lookup_key"), max_broadcast_bytes)
    joined = rows.join(since, (rows[key] == since["_lookup_key"]) & (since["listed_at"] <= rows[row_time]), "inner")
    return joined.drop("_lookup_key")
