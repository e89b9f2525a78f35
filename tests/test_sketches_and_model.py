"""Approximate jobs stay inside their error bounds; the learned score beats chance on held-out rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from streamtally.functions.text import hour_of, normalised_city
from streamtally.operators import ingest, sketches
from streamtally.operators import risk_model as risk_model_operator
from streamtally.plans import card_fraud, risk_model, word_counts


def test_distinct_cities_per_customer(spark, tables_dir):
    txn = card_fraud.transactions(spark, tables_dir)
    exact = dict(
        txn.select("customer_id", normalised_city("city").alias("c")).where("c != ''")
        .groupBy("customer_id").agg(F.countDistinct("c")).collect()
    )
    est = dict(card_fraud.approx_distinct_cities_per_customer(spark, tables_dir).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v + 1 for k, v in exact.items())


def test_few_cities_are_counted_exactly(spark):
    # sketches of few values hold the values themselves, not thousands of registers for each customer
    rows = spark.range(2000).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.explode(F.sequence(F.lit(0), F.col("id") % 60)).alias("n"))
    txn = rows.select("customer_id", F.concat_ws(" ", F.lit("City"), "customer_id", "n").alias("city"))
    est = dict(sketches.approx_distinct_cities_per_customer(txn.union(txn)).collect())
    assert est == {f"c{i}": i % 60 + 1 for i in range(2000)}


def test_distinct_customers_per_hour(spark, tables_dir):
    txn = card_fraud.transactions(spark, tables_dir)
    exact = dict(txn.groupBy(hour_of("arrived_at")).agg(F.countDistinct("customer_id")).collect())
    est = dict(card_fraud.approx_distinct_customers_per_hour(spark, tables_dir).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v + 1 for k, v in exact.items())


def test_amount_quantiles_rank_bounds(spark, tables_dir):
    txn = card_fraud.transactions(spark, tables_dir).where("amount IS NOT NULL")
    amounts = defaultdict(list)
    for city, amount in txn.select(normalised_city("city"), "amount").collect():
        amounts[city].append(amount)
    for row in card_fraud.approx_amount_quantiles_per_city(spark, tables_dir).collect():
        vals = amounts[row.city]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)


def test_heavy_hitters_bounds(spark, tables_dir):
    words = Counter()
    recs = word_counts._records(spark, tables_dir).where("value IS NOT NULL")
    for (w,) in recs.select(F.explode(F.filter(F.split("value", "[^A-Za-z0-9_]+"), lambda x: x != ""))).collect():
        words[w] += 1
    total = sum(words.values())
    got = dict(word_counts.heavy_hitter_words(spark, tables_dir).collect())
    for w, n in words.items():
        if n >= 0.001 * total:
            assert w in got
        if n < (0.001 - 0.0001) * total:
            assert w not in got
    assert all(abs(got[w] - words[w]) <= 0.0001 * total for w in got)


def test_risk_model_held_out_auc(spark, tables_dir):
    scored = risk_model.fraud_alert_risk_model(spark, tables_dir)
    held = scored.where("split = 'held_out'").select(F.col("score").alias("rawPrediction"), F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
    assert held.count() > 0
    print(f"held-out AUC {auc:.3f}")
    assert auc > 0.6
    assert scored.count() == card_fraud.transactions(spark, tables_dir).count()


def test_risk_features_leave_out_what_the_rules_read(spark):
    """A list entry or a busy window changes a transaction's label, never its own features. Rows are made up."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    feed = "seq bigint, arrived_at timestamp, value string"
    lines = [(i, t0 + dt.timedelta(minutes=i), f"T{i},2026-03-02 00:00:00,A,c{i},a,k{i},5") for i in range(4)]
    txn = ingest.transactions(spark.createDataFrame(lines, feed))
    lost = ingest.lost_cards(spark.createDataFrame([(0, t0, "k2,2026-03-01 00:00:00,Ann,BLOCKED")], feed))
    rows = {}
    for watched in ("c1,a", "c9,a"):
        watch = ingest.watchlist(spark.createDataFrame([(0, t0, watched)], feed))
        rows[watched] = risk_model_operator.labelled_features(txn, watch, lost).orderBy("seq").collect()
    assert [r.label for r in rows["c1,a"]] == [0, 1, 1, 0]
    assert [r.label for r in rows["c9,a"]] == [0, 0, 1, 0]
    features = [[[r[f] for f in risk_model_operator.FEATURES] for r in found] for found in rows.values()]
    assert features[0] == features[1]


def test_misra_gries_bounds_when_summaries_prune(spark):
    import random

    from streamtally.operators import sketches

    rnd = random.Random(9)
    items = [f"w{min(int(rnd.paretovariate(1.1)), 50)}" if rnd.random() < 0.5 else f"u{rnd.randint(0, 100_000)}"
             for _ in range(40_000)]
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    eps = 0.002
    true = Counter(items)
    n = len(items)
    merged = dict(sketches.merge_summaries(sketches.task_summaries(df, "word", eps)).collect())
    assert len(merged) < len(true)  # the summaries really pruned
    for w, c in true.items():
        est = merged.get(w, 0)
        assert c - eps * n <= est <= c
    phi = 0.01
    hh = dict(sketches.heavy_hitters(df, "word", phi=phi, eps=eps).collect())
    for w, c in true.items():
        if c >= phi * n:
            assert w in hh
        if c < (phi - eps) * n:
            assert w not in hh
