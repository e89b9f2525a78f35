"""Monthly profit totals from sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ordered import keyed_running

TRIGGER_EVERY = 5


def monthly_firsts(records: DataFrame) -> DataFrame:
    """Per month: its ``first`` record (seq, category, product), ``record_count`` and ``profit_total``."""
    return records.groupBy("month").agg(
        F.min(F.struct("seq", "category", "product")).alias("first"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.col("profit").cast("long")).alias("profit_total"),
    )


def every_nth_totals(
    records: DataFrame, every: int = TRIGGER_EVERY, n_buckets: int | None = None, bounds=None, earlier: DataFrame | None = None
) -> DataFrame:
    """At every ``every``-th record of a month: cumulative profit and count.

    Carries the category and product of the month's first record. Totals never
    reset; a remainder after the last multiple emits nothing. Months are few,
    so the running totals use the skew-safe scan instead of one task per month.
    ``earlier`` gives the ``monthly_firsts`` of records before these, to go on from.
    """
    run = keyed_running(
        records.select("seq", "month", F.col("profit").cast("long").alias("profit")),
        ["month"],
        ["seq"],
        {"record_count": ("count", None), "profit_total": ("sum", F.col("profit"))},
        n_buckets=n_buckets,
        bounds=bounds,
    )
    firsts = monthly_firsts(records).select("month", "first")
    if earlier is not None:
        firsts = firsts.unionByName(earlier.select("month", "first")).groupBy("month").agg(F.min("first").alias("first"))
        before = earlier.select("month", F.col("record_count").alias("_count"), F.col("profit_total").alias("_total"))
        run = run.join(before, "month", "left").withColumns({
            "record_count": F.col("record_count") + F.coalesce("_count", F.lit(0)),
            "profit_total": F.col("profit_total") + F.coalesce("_total", F.lit(0)),
        })
    hits = run.where(F.col("record_count") % every == 0).select("month", "profit_total", "record_count")
    return hits.join(firsts, "month", "inner").select(
        "month",
        "first.category",
        "first.product",
        "profit_total",
        "record_count",
    )


def monthly_average(records: DataFrame) -> DataFrame:
    """Per month: total profit, record count and the average as a double."""
    g = records.groupBy("month").agg(
        F.sum(F.col("profit").cast("long")).alias("profit_total"), F.count(F.lit(1)).alias("record_count")
    )
    return g.withColumn("avg_profit", F.col("profit_total").cast("double") / F.col("record_count").cast("double"))


def category_totals_by_month(records: DataFrame) -> DataFrame:
    """Per calendar month and category: profit, records and the profit of the same month a year earlier.

    ``records`` has ``day`` (rows without one are left out), ``category`` and ``profit``.
    """
    totals = records.where(F.col("day").isNotNull()).groupBy(F.trunc("day", "month").alias("month"), "category").agg(
        F.sum(F.col("profit").cast("long")).alias("profit_total"), F.count(F.lit(1)).alias("record_count")
    )
    earlier = totals.select(
        F.add_months("month", 12).alias("month"), "category", F.col("profit_total").alias("profit_year_ago")
    )
    return totals.join(earlier, ["month", "category"], "left")
