"""Approximate aggregates with bounded memory per group.

These use mergeable sketches: HyperLogLog for distinct counts (one that grows
with its values where groups are many, HyperLogLog++ where they are few),
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, both
combined map-side as partial aggregates, and a Misra-Gries summary per task
(at most ``1 / eps`` counters) for frequent items. No group is ever gathered
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import hour_of, normalised_city
from streamtally.session import materialize

# Customers are many and most use few cities. Their sketches start as short lists
# and grow to 2^13 registers (8 KB) at most, with a relative standard deviation
# of 0.01, far inside 5%.
CITY_LG_REGISTERS = 13
# Relative standard deviation for hours, which are few (2^14 registers each).
HOUR_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy (0.1% here).
QUANTILE_ACCURACY = 1000


def approx_distinct_cities_per_customer(txn: DataFrame, lg_registers: int = CITY_LG_REGISTERS) -> DataFrame:
    d = txn.select("customer_id", normalised_city("city").alias("c")).where(F.col("c") != "")
    return d.groupBy("customer_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("c", lg_registers)).alias("est_cities"))


def approx_distinct_customers_per_hour(txn: DataFrame, rsd: float = HOUR_RSD) -> DataFrame:
    d = txn.select(hour_of("arrived_at").alias("hour"), "customer_id")
    return d.groupBy("hour").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("est_customers"))


def approx_amount_quantiles_per_city(txn: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    d = txn.where(F.col("amount").isNotNull()).select(normalised_city("city").alias("city"), "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "city",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def _misra_gries(k: int):
    """Per-task Misra-Gries summary over Arrow batches of one string column.

    Keeps at most ``k`` counters; each batch is counted with a vectorised
    ``value_counts``, added to the summary, and pruned by subtracting the
    ``(k+1)``-th largest counter. A word's counter then undercounts it by at
    most ``rows / (k + 1)`` of this task's rows, and never overcounts.
    """
    import pandas as pd

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            counts = pdf.iloc[:, 0].value_counts()
            rows += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        items = pd.DataFrame({"item": summary.index.astype(str), "est": summary.to_numpy(dtype="int64")})
        # One extra row with a null item carries the task's row count.
        yield pd.concat([items, pd.DataFrame({"item": [None], "est": [rows]})], ignore_index=True)

    return summarise


def task_summaries(items: DataFrame, col: str, eps: float) -> DataFrame:
    """Per-task summaries ``(item, est)`` of at most ``ceil(1 / eps)`` counters each.

    A row with a null ``item`` holds the task's row count.
    """
    k = max(1, int(-(-1 // eps)))
    rows = items.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    return rows.mapInPandas(_misra_gries(k), "item string, est long")


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """``(item, est)`` with ``true - eps * N <= est <= true`` for every item (N = rows).

    Summing the task summaries keeps the bound, since each task undercounts by
    at most ``eps`` of its own rows. Items missing have ``true <= eps * N``.
    """
    return summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("est").alias("est"))


def heavy_hitters(items: DataFrame, col: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Items whose share of rows is at least ``phi``, with estimated counts.

    Reports every item with ``true >= phi * N`` and none with
    ``true < (phi - eps) * N``; each estimate is within ``eps * N`` below the
    true count. The summaries (at most ``1 / eps`` rows per task) are
    materialised once; only the total ``N`` is read back to the driver.
    """
    summaries = materialize(task_summaries(items, col, eps))
    n = summaries.where(F.col("item").isNull()).agg(F.sum("est")).first()[0] or 0
    merged = merge_summaries(summaries)
    return merged.where(F.col("est") >= F.lit((phi - eps) * n)).select(
        F.col("item").alias(col), F.col("est").alias("est_n")
    )
