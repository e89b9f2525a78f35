"""Ingestion: raw landing lines to typed rows, with a quarantine for bad lines.

Each ``parse_*`` function keeps every input row and adds the typed fields plus a
``reason`` column that is null for a good line and names the first defect
otherwise. ``valid`` and ``quarantine`` then split that one parse, so a job that
needs both reads and parses the feed once. All parsing is column expressions,
so the same functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import (
    field,
    parse_utc_timestamp,
    split_fields,
    strict_integer,
    strip_cr,
    trim_ctl,
)

TRANSACTION_COLUMNS = [
    "seq",
    "arrived_at",
    "txn_id",
    "txn_time",
    "city",
    "customer_id",
    "account",
    "card_id",
    "amount",
    "raw",
]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when all pass."""
    out = None
    for failed, label in checks:
        out = F.when(failed, F.lit(label)) if out is None else out.when(failed, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that parsed, restricted to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantine(parsed: DataFrame, order_col: str = "seq") -> DataFrame:
    """Rejected rows with their order column, reason and original line."""
    return parsed.where(F.col("reason").isNotNull()).select(order_col, "reason", F.col("line"))


def parse_transactions(feed: DataFrame) -> DataFrame:
    """Card transactions ``txn_id,txn_time,city,customer_id,account,card_id,amount``.

    A transaction needs at least six fields (trailing empty fields dropped,
    extras ignored). Text fields are kept exactly as written; ``txn_time`` and
    ``amount`` are null when they do not parse, without rejecting the line.
    ``quality`` grades every row: its reject reason, else ``bad_time`` or
    ``bad_amount``, else ``ok``.
    """
    df = feed.select("seq", "arrived_at", strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    df = df.select(
        "seq",
        "arrived_at",
        "line",
        field(F.col("f"), 1).alias("txn_id"),
        parse_utc_timestamp(field(F.col("f"), 2)).alias("txn_time"),
        field(F.col("f"), 3).alias("city"),
        field(F.col("f"), 4).alias("customer_id"),
        field(F.col("f"), 5).alias("account"),
        field(F.col("f"), 6).alias("card_id"),
        strict_integer(field(F.col("f"), 7), bits=64).alias("amount"),
        F.col("line").alias("raw"),
        _first_reason(
            (F.col("line").isNull() | (F.col("line") == ""), "empty_line"),
            (F.size("f") < 6, "too_few_fields"),
        ).alias("reason"),
    )
    return df.withColumn(
        "quality",
        F.coalesce(
            F.col("reason"),
            F.when(F.col("txn_time").isNull(), "bad_time")
            .when(F.col("amount").isNull(), "bad_amount")
            .otherwise("ok"),
        ),
    )


def transactions(feed: DataFrame) -> DataFrame:
    """Typed transactions (lines with at least six fields), one row per ``seq``."""
    return valid(parse_transactions(feed), TRANSACTION_COLUMNS)


def parse_watchlist(feed: DataFrame) -> DataFrame:
    """Watched customers ``customer_id,account``, both exactly as written."""
    df = feed.select("seq", "arrived_at", strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    return df.select(
        "seq",
        "arrived_at",
        "line",
        field(F.col("f"), 1).alias("customer_id"),
        field(F.col("f"), 2).alias("account"),
        _first_reason((F.col("line") == "", "empty_line"), (F.size("f") < 2, "too_few_fields")).alias("reason"),
    )


def watchlist(feed: DataFrame) -> DataFrame:
    return valid(parse_watchlist(feed), ["seq", "arrived_at", "customer_id", "account"])


def parse_lost_cards(feed: DataFrame) -> DataFrame:
    """Lost-card reports ``card_id,reported_at,holder_name,status``."""
    df = feed.select("seq", "arrived_at", strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    return df.select(
        "seq",
        "arrived_at",
        "line",
        field(F.col("f"), 1).alias("card_id"),
        parse_utc_timestamp(field(F.col("f"), 2)).alias("reported_at"),
        field(F.col("f"), 3).alias("holder_name"),
        field(F.col("f"), 4).alias("status"),
        _first_reason((F.col("line") == "", "empty_line"), (F.size("f") < 4, "too_few_fields")).alias("reason"),
    )


def lost_cards(feed: DataFrame) -> DataFrame:
    return valid(
        parse_lost_cards(feed),
        ["seq", "arrived_at", "card_id", "reported_at", "holder_name", "status"],
    )


def parse_id_label(lines: DataFrame, label: str, trim: bool = True, order_col: str = "line_no") -> DataFrame:
    """``id,label`` master-file lines (persons or locations).

    With ``trim`` both fields lose surrounding characters up to U+0020 first;
    without it (the legacy loader) the id must be bare digits and the label is
    kept as written. The id must fit a 32-bit signed integer.
    """
    df = lines.select(order_col, strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    raw_id, raw_label = field(F.col("f"), 1), field(F.col("f"), 2)
    if trim:
        raw_id, raw_label = trim_ctl(raw_id), trim_ctl(raw_label)
    df = df.select(
        order_col,
        "line",
        F.size("f").alias("n_fields"),
        strict_integer(raw_id, bits=32).alias("id"),
        raw_label.alias(label),
    )
    return df.withColumn(
        "reason",
        _first_reason(
            (F.col("line") == "", "empty_line"),
            (F.col("n_fields") < 2, "too_few_fields"),
            (F.col("id").isNull(), "bad_id"),
        ),
    ).drop("n_fields")


def people(lines: DataFrame, trim: bool = True) -> DataFrame:
    return valid(parse_id_label(lines, "name", trim), ["line_no", "id", "name"])


def places(lines: DataFrame, trim: bool = True) -> DataFrame:
    return valid(parse_id_label(lines, "state", trim), ["line_no", "id", "state"])


def parse_keyed_values(lines: DataFrame) -> DataFrame:
    """``key,value`` lines; both must be bare 64-bit integers."""
    df = lines.select("seq", strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    df = df.select(
        "seq",
        "line",
        F.size("f").alias("n_fields"),
        strict_integer(field(F.col("f"), 1), bits=64).alias("key"),
        strict_integer(field(F.col("f"), 2), bits=64).alias("val"),
    )
    return df.withColumn(
        "reason",
        _first_reason(
            (F.col("line") == "", "empty_line"),
            (F.col("n_fields") < 2, "too_few_fields"),
            (F.col("key").isNull(), "bad_key"),
            (F.col("val").isNull(), "bad_value"),
        ),
    ).drop("n_fields")


def keyed_values(lines: DataFrame) -> DataFrame:
    return valid(parse_keyed_values(lines), ["seq", "key", "val"])


def parse_profit_records(lines: DataFrame) -> DataFrame:
    """Sales lines ``dd-MM-yyyy,Month,category,product,profit``; the date is dropped."""
    df = lines.select("seq", strip_cr("value").alias("line")).withColumn("f", split_fields("line"))
    df = df.select(
        "seq",
        "line",
        F.size("f").alias("n_fields"),
        field(F.col("f"), 2).alias("month"),
        field(F.col("f"), 3).alias("category"),
        field(F.col("f"), 4).alias("product"),
        strict_integer(field(F.col("f"), 5), bits=32).alias("profit"),
        F.lit(1).alias("cnt"),
    )
    return df.withColumn(
        "reason",
        _first_reason(
            (F.col("line") == "", "empty_line"),
            (F.col("n_fields") < 5, "too_few_fields"),
            (F.col("profit").isNull(), "bad_profit"),
        ),
    ).drop("n_fields")


def profit_records(lines: DataFrame) -> DataFrame:
    return valid(parse_profit_records(lines), ["seq", "month", "category", "product", "profit", "cnt"])
