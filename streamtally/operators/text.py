"""Word, token, line and length counts over text lines and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import (
    hour_bucket_label,
    space_token_array,
    strip_cr,
    utf16_length,
    word_array,
)
from streamtally.operators.ordered import keyed_running


def lines(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """``(order_col, line)``: each value without one trailing carriage return."""
    return df.select(order_col, strip_cr("value").alias("line"))


def with_prefix(df: DataFrame, prefix: str = "N", col: str = "line") -> DataFrame:
    """Lines that begin with ``prefix``, compared case-sensitively on the raw line."""
    return df.where(F.col(col).startswith(prefix))


def word_tokens(df: DataFrame, keys: list[str], col: str = "line") -> DataFrame:
    """One row per word occurrence: ``keys``, 1-based ``pos`` and ``word``."""
    return df.select(*keys, F.posexplode(word_array(col)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def space_tokens(df: DataFrame, keys: list[str], col: str = "value") -> DataFrame:
    """One row per single-space token: ``keys``, 1-based ``pos`` and ``token``."""
    return df.select(*keys, F.posexplode(space_token_array(col)).alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Occurrences per distinct ``key`` (partial counts combine map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, col: str = "line", lower: bool = False) -> DataFrame:
    """``(word, n)`` over all words of ``col``; with ``lower`` words are case-folded."""
    arr = word_array(col)
    if lower:
        arr = F.transform(arr, F.lower)
    words = df.select(F.explode(arr).alias("word"))
    return count_by(words, "word")


def line_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``(line, n)``: how many rows carry each whole line (no splitting or trimming)."""
    return count_by(df.select(F.col(col).alias("line")), "line")


def running_count_log(
    df: DataFrame, key: str, order_cols: list[str], name: str = "running_n", n_buckets: int | None = None, bounds=None
) -> DataFrame:
    """Per row, how many rows with the same ``key`` came at or before it in order.

    The per-record form of a running count; skew-safe for Zipf-distributed keys.
    """
    return keyed_running(df, [key], order_cols, {name: ("count", None)}, n_buckets=n_buckets, bounds=bounds)


def distinct_records(topic: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(partition, offset)``; redelivered copies collapse.

    Copies of a record are identical rows, so a plain ``distinct`` over the
    needed columns (which include the coordinates) deduplicates with a hash
    aggregation and map-side combining, instead of keeping ``first`` values of
    the other columns in a sort-based aggregate.
    """
    cols = columns or topic.columns
    missing = {"partition", "offset"} - set(cols)
    return topic.select(*cols, *sorted(missing)).distinct()


def message_lengths(records: DataFrame) -> DataFrame:
    """Each non-null message with its length in UTF-16 code units."""
    return records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("value").alias("message"), utf16_length("value").alias("length")
    )


def top_k(counts: DataFrame, k: int = 20, key: str = "word", n: str = "n") -> DataFrame:
    """The ``k`` largest counts, ties by key ascending, with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps k
    rows); only those k rows are then ranked.
    """
    top = counts.orderBy(F.col(n).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(n).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, n)


def hourly_word_count(records: DataFrame) -> DataFrame:
    """Word counts per UTC hour of broker time, with the ``yyyy-MM-dd--HH`` bucket label."""
    words = records.select(hour_bucket_label("ts").alias("bucket"), F.explode(word_array("value")).alias("word"))
    return words.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n"))
