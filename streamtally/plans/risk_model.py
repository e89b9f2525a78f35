"""The learned fraud score job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import risk_model
from streamtally.operators.ordered import order_bounds
from streamtally.plans.card_fraud import lost_rows, transactions, watch_rows
from streamtally.session import materialize
from streamtally.sources.tables import read_table


def fraud_alert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: a fraud score in [0, 1], its rule-alert label and its train/held-out split."""
    txn, watch, lost = transactions(spark, data_dir), watch_rows(spark, data_dir), lost_rows(spark, data_dir)
    bounds = order_bounds(read_table(spark, data_dir, "txn_feed").select("seq"), "seq")
    data = materialize(risk_model.labelled_features(txn, watch, lost, bounds))
    return risk_model.fit_and_score(data)
