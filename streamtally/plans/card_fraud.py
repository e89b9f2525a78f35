"""Card-fraud jobs over the transaction, watchlist and lost-card feeds.

Each function takes a session and the folder holding the landing tables and
returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import cases, feed_quality, fraud, ingest, linked, list_audit, lookups, sketches
from streamtally.operators.ordered import order_bounds
from streamtally.sources.tables import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transactions(read_table(spark, data_dir, "txn_feed"))


def watch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.watchlist(read_table(spark, data_dir, "watchlist_feed"))


def lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.lost_cards(read_table(spark, data_dir, "lost_card_feed"))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions, raw line kept; lines with fewer than six fields are rejected."""
    return transactions(spark, data_dir)


def ingest_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_rows(spark, data_dir)


def ingest_lost_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_rows(spark, data_dir)


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir).select("customer_id", "seq", "raw")
    return fraud.watchlist_alerts(txn, watch_rows(spark, data_dir))


def lost_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir).select("customer_id", "card_id", "seq", "raw")
    return fraud.lost_card_alerts(txn, lost_rows(spark, data_dir)).drop("card_id")


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.velocity_alerts(transactions(spark, data_dir))


def city_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.city_change_alerts(transactions(spark, data_dir))


def velocity_alerts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.velocity_alerts(transactions(spark, data_dir), time_col="txn_time")


def city_change_alerts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.city_change_alerts(transactions(spark, data_dir), time_col="txn_time", order_cols=("txn_time", "seq"))


def _alerts_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.alerts_with_arrival(transactions(spark, data_dir), watch_rows(spark, data_dir), lost_rows(spark, data_dir))


def card_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud job: watchlist, lost-card, velocity and city-change alerts merged."""
    return _alerts_with_arrival(spark, data_dir).select(*fraud.ALERT_COLUMNS)


def fraud_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.alert_messages(card_fraud_alerts(spark, data_dir))


def fraud_alerts_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = fraud.marked_transactions(transactions(spark, data_dir), watch_rows(spark, data_dir), lost_rows(spark, data_dir))
    return fraud.alerts_per_transaction_from_marks(marks)


def fraud_alert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.daily_alert_counts(_alerts_with_arrival(spark, data_dir))


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir)
    marks = fraud.marked_transactions(txn, watch_rows(spark, data_dir), lost_rows(spark, data_dir))
    return feed_quality.customer_risk_summary(txn, feed_quality.alert_counts_from_marks(marks))


def watchlist_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.latest_by_key(watch_rows(spark, data_dir), "customer_id").select(
        "customer_id", "account", "seq", "arrived_at"
    )


def lost_cards_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.latest_by_key(lost_rows(spark, data_dir), "card_id", count_as="reports").select(
        "card_id", "reported_at", "holder_name", "status", "seq", "arrived_at", "reports"
    )


def watchlist_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir).select("customer_id", "seq", "raw", "arrived_at")
    out = lookups.as_of_join(txn, watch_rows(spark, data_dir).select("customer_id", "arrived_at"), "customer_id")
    return out.select("customer_id", "seq", "raw", "listed_at")


def lost_card_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = transactions(spark, data_dir).select("customer_id", "seq", "raw", "card_id", "arrived_at")
    out = lookups.as_of_join(txn, lost_rows(spark, data_dir).select("card_id", "arrived_at"), "card_id")
    return out.select("customer_id", "seq", "raw", "card_id", "listed_at")


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.distinct_transactions(transactions(spark, data_dir))


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.transaction_id_conflicts(transactions(spark, data_dir))


def out_of_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = order_bounds(read_table(spark, data_dir, "txn_feed").select("seq"), "seq")
    return feed_quality.out_of_order_transactions(transactions(spark, data_dir), bounds=bounds)


def hourly_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.hourly_transaction_volume(transactions(spark, data_dir))


def transaction_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.quarantine_report(ingest.parse_transactions(read_table(spark, data_dir, "txn_feed")))


def lost_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.lost_card_usage(transactions(spark, data_dir), lost_rows(spark, data_dir))


def approx_distinct_cities_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_cities_per_customer(transactions(spark, data_dir))


def approx_distinct_customers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_hour(transactions(spark, data_dir))


def approx_amount_quantiles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles_per_city(transactions(spark, data_dir))


def velocity_window_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customer arrival windows per transaction count, for tuning the velocity limit."""
    return fraud.velocity_histogram(transactions(spark, data_dir))


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted transactions per combination of rules that fired on them."""
    return fraud.rule_overlap(fraud_alerts_per_transaction(spark, data_dir))


def unusual_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far above the customer's own earlier spending."""
    bounds = order_bounds(read_table(spark, data_dir, "txn_feed").select("seq"), "seq")
    return feed_quality.unusual_amounts(transactions(spark, data_dir), bounds=bounds)


def fraud_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's alerts grouped into cases between quiet periods of half an hour."""
    marks = fraud.marked_transactions(
        transactions(spark, data_dir), watch_rows(spark, data_dir), lost_rows(spark, data_dir), extra=("amount",))
    return cases.alert_cases(fraud.alerts_per_transaction_from_marks(marks, ("arrived_at", "amount")))


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers tied together by shared accounts or cards."""
    return linked.linked_customers(transactions(spark, data_dir), watch_rows(spark, data_dir))


def list_alerts_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the list rules miss through padding, letter case or a malformed list line."""
    txn = transactions(spark, data_dir).select("seq", "customer_id", "card_id", "raw")
    return list_audit.missed_alerts(txn, {
        "watchlist": ("customer_id", watch_rows(spark, data_dir), read_table(spark, data_dir, "watchlist_feed")),
        "lost_card": ("card_id", lost_rows(spark, data_dir), read_table(spark, data_dir, "lost_card_feed")),
    })
