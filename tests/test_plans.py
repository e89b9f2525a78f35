"""Physical plans: pruned scans, no Python in table jobs, broadcast list lookups, no single-task windows."""

from __future__ import annotations

import pytest

from streamtally.plans import card_fraud, master_files, records, word_counts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TABLE_JOBS = [
    card_fraud.card_fraud_alerts,
    card_fraud.customer_risk_summary,
    card_fraud.out_of_order_transactions,
    card_fraud.distinct_transactions,
    records.keyed_block_collect,
    records.monthly_profit_every_fifth,
    word_counts.running_word_count_log,
    master_files.people_places_full_join,
]


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda j: j.__name__)
def test_table_jobs_stay_in_the_jvm(spark, tables_dir, job):
    p = plan(job(spark, tables_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "SinglePartition" not in p


def test_list_rules_broadcast_and_scans_prune(spark, tables_dir):
    p = plan(card_fraud.watchlist_alerts(spark, tables_dir))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    scan = card_fraud.hourly_transaction_volume(spark, tables_dir)
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<arrived_at:timestamp,value:string>" in text


def test_fraud_job_shuffles_the_feed_once(spark, tables_dir):
    p = plan(card_fraud.card_fraud_alerts(spark, tables_dir))
    assert p.count("hashpartitioning(customer_id") == 1
    assert p.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in p


def test_velocity_rule_pre_aggregates(spark, tables_dir):
    p = plan(card_fraud.velocity_alerts(spark, tables_dir))
    assert "Window" not in p
    assert "partial_count" in plan(card_fraud.velocity_window_histogram(spark, tables_dir))
