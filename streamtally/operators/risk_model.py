"""A learned fraud score per transaction, from what the customer did before.

The fixed rules fire on hard thresholds of the transaction at hand. The score is the
probability that a transaction raises any of their alerts, judged without the values
that the rules read: a logistic regression (Spark ML, distributed gradients) over

* the customer's earlier transactions: how many, and what share of them alerted;
* ``log_amount`` and ``amount_missing``;
* ``lag_hours``: how far the transaction time trails its arrival, clipped, and ``time_missing``.

The model learns from the earlier part of the feed and is measured on the later part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.fraud import alerted, marked_transactions
from streamtally.operators.ordered import keyed_running, order_bounds

FEATURES = ["log_earlier", "alert_share", "log_amount", "amount_missing", "lag_hours", "time_missing"]
HELD_OUT_SHARE = 0.2  # the last part of the range of seq
FIT_ROWS = 1_000_000  # about so many training rows are used; every row is scored


def labelled_features(txn: DataFrame, watch: DataFrame, lost: DataFrame, bounds=None) -> DataFrame:
    """One row per transaction: ``seq``, ``customer_id``, the features, ``label`` and ``split``.

    ``bounds`` is the range of ``seq``. A customer without earlier transactions has a share of 0.
    """
    low, high = bounds or order_bounds(txn, "seq")
    marked = marked_transactions(txn, watch, lost, extra=("txn_time", "amount"))
    lag = (F.unix_seconds("arrived_at") - F.unix_seconds("txn_time")) / 3600.0
    rows = marked.select(
        "seq",
        "customer_id",
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.least(F.greatest(lag, F.lit(-48.0)), F.lit(48.0)), F.lit(0.0)).alias("lag_hours"),
        F.col("txn_time").isNull().cast("double").alias("time_missing"),
        alerted().cast("double").alias("label"),
    )
    past = keyed_running(
        rows, ["customer_id"], ["seq"], {"earlier": ("count", None), "alerts": ("sum", F.col("label"))},
        include_current=False, bounds=(low, high),
    )
    split_at = (high or 0) - HELD_OUT_SHARE * ((high or 0) - (low or 0))
    return past.select(
        *rows.columns,
        F.log1p("earlier").alias("log_earlier"),
        (F.coalesce("alerts", F.lit(0.0)) / F.greatest("earlier", F.lit(1))).alias("alert_share"),
        F.when(F.col("seq") > split_at, "held_out").otherwise("train").alias("split"),
    )


def fit_and_score(data: DataFrame, reg: float = 0.01, max_iter: int = 50, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Train on about ``fit_rows`` rows of the ``train`` split, chosen by a hash of ``seq``, and score every row.

    Returns ``seq, customer_id, score, label, split``.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    train = data.where(F.col("split") == "train")
    share = min(1.0, fit_rows / max(1, train.count()))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train.where(F.pmod(F.xxhash64("seq"), F.lit(1_000_000)) < share * 1e6))
    return model.transform(data).select(
        "seq",
        "customer_id",
        vector_to_array("probability")[1].alias("score"),
        F.col("label").cast("int").alias("label"),
        "split",
    )
