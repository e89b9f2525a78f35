"""Investigation cases: a customer's alerts between quiet periods.

A case may hold any share of all alerts, so alerts are first added up per customer
and slot of half the quiet time. Alerts of one slot always belong to one case, as they lie
closer together than the quiet time; only the slots, of which a customer has at most so
many as its history is long, are then put in order to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.fraud import window_start

QUIET_SECONDS = 1800
RULES = ["city_change", "lost_card", "velocity", "watchlist"]  # in ascending order


def alert_cases(alerted: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """One row per customer and case, from alerted transactions.

    ``alerted`` has one row per transaction: ``customer_id``, ``arrived_at``, ``amount`` and
    the ``rules`` it raised. An alert more than ``quiet_seconds`` after the customer's one
    before opens a new case. ``amount_total`` leaves out null amounts and is null if all are.
    """
    raised = {rule: F.array_contains("rules", rule) for rule in RULES}
    slots = alerted.groupBy("customer_id", window_start("arrived_at", max(1, quiet_seconds // 2)).alias("slot")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.sum(F.size("rules")).alias("alerts"),
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"), *(F.bool_or(has).alias(rule) for rule, has in raised.items()))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = slots.withColumn("opens", F.coalesce(pause > quiet_seconds * 1_000_000, F.lit(False)).cast("int"))
    numbered = opened.withColumn("case", F.sum("opens").over(in_order))
    return numbered.groupBy("customer_id", "case").agg(
        F.min("first").alias("case_start"), F.max("last").alias("case_end"), F.sum("alerts").alias("alerts"),
        F.sum("txns").alias("txns"), F.array_compact(F.array(*(F.when(F.bool_or(rule), F.lit(rule)) for rule in RULES))).alias("rules"),
        F.sum("amount").alias("amount_total"),
    ).drop("case")
