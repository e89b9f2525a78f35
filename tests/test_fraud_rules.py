"""Fraud rules on small feeds built here, and against a brute-force model.

The customers, cards and cities below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from streamtally.operators import fraud, ingest

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    """rows: (seconds after T0, customer, city, card); seq follows list order."""
    data = []
    for i, (sec, cust, city, card) in enumerate(rows):
        line = f"T{i},2026-03-02 00:00:00,{city},{cust},acct,{card},10"
        data.append((i, T0 + dt.timedelta(seconds=sec), line))
    return ingest.transactions(spark.createDataFrame(data, "seq bigint, arrived_at timestamp, value string"))


def lists(spark, watched=(), lost=()):
    w = spark.createDataFrame([(i, T0, f"{c},acct") for i, c in enumerate(watched)], "seq bigint, arrived_at timestamp, value string")
    lc = spark.createDataFrame([(i, T0, f"{c},2026-03-01 00:00:00,Name,blocked") for i, c in enumerate(lost)],
                               "seq bigint, arrived_at timestamp, value string")
    return ingest.watchlist(w), ingest.lost_cards(lc)


def test_velocity_threshold_is_strict(spark):
    ten = feed(spark, [(0.1 * i, "c1", "A", "k") for i in range(10)])
    eleven = feed(spark, [(0.1 * i, "c1", "A", "k") for i in range(11)])
    assert fraud.velocity_alerts(ten).count() == 0
    rows = fraud.velocity_alerts(eleven).collect()
    assert [(r.txn_count, r.first_seq) for r in rows] == [(11, 0)]


def test_velocity_does_not_span_window_boundary(spark):
    txn = feed(spark, [(4 + 0.1 * i, "c1", "A", "k") for i in range(6)] + [(10 + 0.1 * i, "c1", "A", "k") for i in range(6)])
    assert fraud.velocity_alerts(txn).count() == 0


def city_alert_seqs(spark, cities, secs=None):
    secs = secs or [i * 0.5 for i in range(len(cities))]
    txn = feed(spark, [(s, "c1", c, "k") for s, c in zip(secs, cities)])
    return sorted(r.seq for r in fraud.city_change_alerts(txn).collect())


def test_city_change_cases(spark):
    assert city_alert_seqs(spark, ["A", "B", "A", "A"]) == [2, 3]
    assert city_alert_seqs(spark, ["A", "a", "B"]) == []
    assert city_alert_seqs(spark, ["A", "", "B"]) == []
    assert city_alert_seqs(spark, ["A", "B", "A"], secs=[1, 2, 11]) == []
    assert city_alert_seqs(spark, ["A ", "A", "B"]) == [2]


def test_list_rules(spark):
    txn = feed(spark, [(0, "w1", "A", "111"), (1, "w1", "A", "999"), (2, "x", "A", "999"), (3, " w1", "A", "1")])
    watch, lost = lists(spark, watched=["w1", "w1", " w2"], lost=["999", "999 "])
    alerts = fraud.card_fraud_alerts(txn, watch, lost).collect()
    got = sorted((r.rule, r.seq) for r in alerts)
    assert got == [("lost_card", 1), ("lost_card", 2), ("watchlist", 0), ("watchlist", 1)]


def brute_force(rows, size=10):
    """Velocity and city-change alerts by direct iteration over the feed."""
    groups = defaultdict(list)
    for seq, (sec, cust, city, _card) in enumerate(rows):
        win = int(sec // size)
        groups[(cust, win)].append((seq, city.lower()))
    vel, cc = set(), set()
    for (cust, win), items in groups.items():
        items.sort()
        if len(items) > 10:
            vel.add((cust, items[0][0], len(items)))
        changes = 0
        for i, (seq, c) in enumerate(items):
            if i > 0 and items[i - 1][1] != "" and c != items[i - 1][1]:
                changes += 1
            if changes >= 2:
                cc.add(seq)
    return vel, cc


def test_window_rules_match_brute_force(spark):
    rnd = random.Random(7)
    rows, sec = [], 0.0
    for _ in range(600):
        sec += rnd.choice([0.05, 0.1, 0.3, 1.0, 4.0])
        rows.append((sec, rnd.choice(["c1", "c1", "c1", "c2", "c3"]), rnd.choice(["A", "a", "B", "", "C ", "Ünï"]), "k"))
    txn = feed(spark, rows).repartition(5)
    vel, cc = brute_force(rows)
    got_vel = {(r.customer_id, r.first_seq, r.txn_count) for r in fraud.velocity_alerts(txn).collect()}
    got_cc = {r.seq for r in fraud.city_change_alerts(txn).collect()}
    assert got_vel == vel and vel
    assert got_cc == cc and cc


def test_alert_messages(spark):
    txn = feed(spark, [(0.1 * i, "w1", "A", "999") for i in range(11)])
    watch, lost = lists(spark, watched=["w1"], lost=["999"])
    msgs = fraud.alert_messages(fraud.card_fraud_alerts(txn, watch, lost)).collect()
    by_rule = {}
    for m in msgs:
        by_rule.setdefault(m.rule, m)
    raw0 = "T0,2026-03-02 00:00:00,A,w1,acct,999,10"
    assert by_rule["watchlist"].tag == "____ALARM___"
    assert by_rule["watchlist"].message.endswith(") is by an ALARMED customer")
    assert by_rule["velocity"].message == f"(w1,{raw0},11) marked for >10 TXNs"
    assert by_rule["lost_card"].tag == "__ALARM__"
