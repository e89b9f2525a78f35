"""Data-quality and activity reports over the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import field, hour_of, normalised_city, split_fields
from streamtally.operators.ordered import keyed_running


def distinct_transactions(txn: DataFrame) -> DataFrame:
    """One row per distinct raw line: first seq and arrival, ids, delivery count.

    Grouping by the raw line keeps every aggregate fixed-width (hash
    aggregation with map-side combining). Arrival time never decreases with
    ``seq``, so the earliest arrival is the arrival of the first delivery. The
    ids are re-read from the raw line after the shuffle rather than carried
    through it.
    """
    g = txn.groupBy("raw").agg(
        F.min("seq").alias("first_seq"),
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    f = split_fields("raw")
    return g.select(
        "first_seq",
        "first_arrival",
        field(f, 1).alias("txn_id"),
        field(f, 4).alias("customer_id"),
        "raw",
        "deliveries",
    )


def transaction_id_conflicts(txn: DataFrame) -> DataFrame:
    """Transaction ids carried by at least two different raw lines.

    First collapse deliveries to distinct raw lines (the id is part of the line,
    so it is re-read after that shuffle), then count versions per id: two
    map-side combined aggregations instead of a distinct count over the feed.
    """
    lines = txn.groupBy("raw").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("s"))
    versions = lines.select(field(split_fields("raw"), 1).alias("txn_id"), "n", "s")
    per_id = versions.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("deliveries"),
        F.min("s").alias("first_seq"),
    )
    return per_id.where(F.col("versions") >= 2)


def out_of_order_transactions(txn: DataFrame, n_buckets: int | None = None, bounds=None) -> DataFrame:
    """Rows whose ``txn_time`` is earlier than some earlier arrival of the same customer.

    The largest earlier time per customer is a running maximum in ``seq`` order,
    computed with the skew-safe two-level scan.
    """
    d = txn.where(F.col("txn_time").isNotNull()).select("seq", "customer_id", "txn_time")
    run = keyed_running(
        d,
        ["customer_id"],
        ["seq"],
        {"_prev_max": ("max", F.col("txn_time"))},
        include_current=False,
        n_buckets=n_buckets,
        bounds=bounds,
    )
    late = run.where(F.col("_prev_max").isNotNull() & (F.col("txn_time") < F.col("_prev_max")))
    return late.select(
        "seq",
        "customer_id",
        "txn_time",
        (F.unix_seconds("_prev_max") - F.unix_seconds("txn_time")).alias("behind_seconds"),
    )


def hourly_transaction_volume(txn: DataFrame) -> DataFrame:
    """Transactions and spend per UTC arrival hour and normalised city."""
    return (
        txn.select(hour_of("arrived_at").alias("hour"), normalised_city("city").alias("city"), "amount")
        .groupBy("hour", "city")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount_total"))
    )


def quarantine_report(parsed: DataFrame) -> DataFrame:
    """Rows per UTC arrival hour and quality class (reject reason, bad_time, bad_amount, ok)."""
    return (
        parsed.select(hour_of("arrived_at").alias("hour"), F.col("quality").alias("reason"))
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lost_card_usage(txn: DataFrame, lost: DataFrame) -> DataFrame:
    """Per listed card that was used: uses, distinct customers, seq range, uses after its report.

    The list collapses to one row per card (earliest non-null report time)
    before the join, so a card reported many times does not multiply rows.
    """
    cards = lost.groupBy("card_id").agg(F.min("reported_at").alias("reported"))
    used = txn.select("seq", "card_id", "customer_id", "txn_time").join(cards, "card_id", "inner")
    after = (F.col("txn_time").isNotNull() & F.col("reported").isNotNull() & (F.col("txn_time") >= F.col("reported")))
    per_customer = used.groupBy("card_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.sum(after.cast("long")).alias("after"),
    )
    return per_customer.groupBy("card_id").agg(
        F.sum("n").alias("txns"),
        F.count(F.lit(1)).alias("customers"),
        F.min("lo").alias("first_seq"),
        F.max("hi").alias("last_seq"),
        F.sum("after").alias("after_report"),
    )


def customer_activity(txn: DataFrame) -> DataFrame:
    """Per customer: transactions, spend, distinct normalised non-empty cities, first and last arrival.

    Distinct cities are counted from distinct ``(customer, city)`` pairs, which
    spreads a customer with a huge share of the feed over its cities.
    """
    d = txn.select("customer_id", "arrived_at", "amount", normalised_city("city").alias("c"))
    per_city = d.groupBy("customer_id", "c").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amt"),
        F.min("arrived_at").alias("lo"),
        F.max("arrived_at").alias("hi"),
    )
    return per_city.groupBy("customer_id").agg(
        F.sum("n").alias("txn_count"),
        F.sum("amt").alias("amount_total"),
        F.count(F.when(F.col("c") != "", F.lit(1))).alias("cities"),
        F.min("lo").alias("first_arrival"),
        F.max("hi").alias("last_arrival"),
    )


RULES = ["watchlist", "lost_card", "velocity", "city_change"]


def alert_counts_from_marks(marks: DataFrame) -> DataFrame:
    """Per customer, alerts per rule counted straight from the marked transactions.

    Each rule alerts at most once per marked row (velocity on the window's first
    row), so counting the rows where it fires equals counting alert rows.
    """
    from streamtally.operators.fraud import CITY_CHANGES_TO_ALERT, VELOCITY_LIMIT

    fires = {
        "watchlist": F.col("_watched"),
        "lost_card": F.col("_lost"),
        "velocity": (F.col("txn_count") > VELOCITY_LIMIT) & (F.col("seq") == F.col("first_seq")),
        "city_change": F.col("changes") >= CITY_CHANGES_TO_ALERT,
    }
    return marks.groupBy("customer_id").agg(
        *[F.count(F.when(fires[r], F.lit(1))).alias(f"{r}_alerts") for r in RULES]
    )


def customer_risk_summary(txn: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Customer activity joined with that customer's alert count per rule (0 if none).

    ``alert_counts`` has one row per customer with ``<rule>_alerts`` columns
    (see ``alert_counts_from_marks``).
    """
    out = customer_activity(txn).join(alert_counts, "customer_id", "left")
    return out.select(
        "customer_id",
        "txn_count",
        "amount_total",
        "cities",
        *[F.coalesce(F.col(f"{r}_alerts"), F.lit(0)).cast("long").alias(f"{r}_alerts") for r in RULES],
        "first_arrival",
        "last_arrival",
    )


def daily_alert_counts(alerts_with_arrival: DataFrame) -> DataFrame:
    """Alerts per UTC arrival day of the alerted transaction and rule."""
    from streamtally.functions.text import utc_date_of

    return (
        alerts_with_arrival.select(utc_date_of("arrived_at").alias("day"), "rule")
        .groupBy("day", "rule")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def unusual_amounts(txn: DataFrame, factor: int = 10, history: int = 10, bounds=None) -> DataFrame:
    """Transactions above ``factor`` times the mean of the customer's earlier amounts, given ``history`` of them.

    The comparison is made on exact sums. A busy customer's rows are spread over many tasks.
    """
    rows = txn.where(F.col("amount").isNotNull()).select("customer_id", "seq", "raw", "amount")
    run = keyed_running(
        rows, ["customer_id"], ["seq"],
        {"prior_count": ("count", None), "prior_sum": ("sum", F.col("amount").cast("decimal(19,0)"))},
        include_current=False, bounds=bounds,
    )
    over = F.col("amount").cast("decimal(19,0)") * F.col("prior_count") > F.col("prior_sum") * factor
    mean = F.col("prior_sum").cast("double") / F.col("prior_count")
    return run.where((F.col("prior_count") >= history) & over).select(
        "customer_id", "seq", "raw", "amount", "prior_count", mean.alias("prior_mean")
    )
