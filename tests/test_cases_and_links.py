"""Alert cases, linked customers, missed list alerts and redelivery bounds on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from streamtally.operators import cases, fraud, ingest, linked, list_audit, redelivery
from streamtally.plans import card_fraud

T0 = dt.datetime(2026, 3, 2, 11, 50, tzinfo=dt.timezone.utc)
FEED = "seq bigint, arrived_at timestamp, value string"
ALERTED = "customer_id string, arrived_at timestamp, amount bigint, rules array<string>"


def test_case_edges(spark):
    at = lambda minutes, us=0: T0 + dt.timedelta(minutes=minutes, microseconds=us)
    rows = [("c", at(0), 5, ["watchlist"]), ("c", at(30), None, ["velocity", "city_change"]), ("c", at(30), 7, ["watchlist"]),
            ("c", at(60, 1), 1, ["lost_card"]), ("C", at(10), None, ["watchlist"])]
    got = cases.alert_cases(spark.createDataFrame(rows, ALERTED).repartition(3)).orderBy("customer_id", "case_start").collect()
    assert [tuple(r)[3:] for r in got] == [
        (1, 1, ["watchlist"], None), (4, 3, ["city_change", "velocity", "watchlist"], 12), (1, 1, ["lost_card"], 1)]
    assert [(r.case_end - r.case_start).total_seconds() for r in got] == [0, 1800, 0]


def test_long_case_of_a_busy_customer(spark):
    """One customer holds nearly all alerts, in a case of many days and slots, and a second one after a pause."""
    draw, rows, minutes = random.Random(2), [], 0.0
    for i in range(4000):
        minutes += draw.uniform(0, 30) if i != 3000 else 30.1
        rows.append(("busy", T0 + dt.timedelta(minutes=minutes), 1, ["watchlist"]))
    got = cases.alert_cases(spark.createDataFrame(rows, ALERTED)).orderBy("case_start").collect()
    assert [r.alerts for r in got] == [3000, 1000]
    assert sum(r.amount_total for r in got) == 4000


def groups_of(memberships):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    first = {}
    for member, link in memberships:
        a, b = find(member), find(first.setdefault(link, member))
        root[max(a, b)] = min(a, b)
    sizes = Counter(find(m) for m in list(root))
    return {m: find(m) for m in list(root) if sizes[find(m)] > 1}


def test_long_chain_and_shared_card(spark):
    draw = random.Random(4)
    order = draw.sample(range(700), 700)
    chain = [(f"m{order[i + k]:05}", f"account {i}") for i in range(699) for k in (0, 1)]
    shared = [(f"s{i:05}", "card 1") for i in range(30000)]
    loose = [(f"z{draw.randrange(900)}", f"account z{draw.randrange(1500)}") for _ in range(900)]
    rows = chain + shared + loose + shared[:50]
    got = linked.members_sharing(spark.createDataFrame(rows, "member string, link string")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == groups_of(rows)


def test_busy_keys_are_joined_whole(spark, monkeypatch):
    monkeypatch.setattr(linked, "BUSY_KEYS", 3)
    rows = [(k, i) for k in (1, 2, 3, 4) for i in range(10 ** k // 10)] + [(None, 0)]
    facts = spark.createDataFrame([(k, 10 ** k // 10, -k) for k in (1, 2, 3, 4)], "k int, uses long, fact int")
    got = linked.join_facts(spark.createDataFrame(rows, "k int, i int"), facts, "k", "uses")
    assert Counter(r.fact for r in got.collect()) == {-1: 1, -2: 10, -3: 100, -4: 1000}


def test_linked_customers_of_the_tables(spark, tables_dir):
    trim = lambda text: (text or "").strip("".join(map(chr, range(33))))
    memberships, everyone = [], set()
    for r in card_fraud.transactions(spark, tables_dir).select("customer_id", "account", "card_id").collect():
        memberships += [(trim(r.customer_id), (kind, trim(key))) for kind, key in (("a", r.account), ("c", r.card_id)) if trim(key)]
    watched = card_fraud.watch_rows(spark, tables_dir).collect()
    memberships += [(trim(r.customer_id), ("a", trim(r.account))) for r in watched if trim(r.account)]
    want = groups_of([m for m in memberships if m[0]])
    sizes, on_list = Counter(want.values()), {trim(r.customer_id) for r in watched}
    got = card_fraud.linked_customers(spark, tables_dir).collect()
    assert {tuple(r) for r in got} == {(c, g, sizes[g], c in on_list) for c, g in want.items()}
    assert len(got) == len(want) > 0


def test_padding_a_list_key_changes_nothing(spark):
    """Exact and missed alerts together stay the same, however the list's keys are padded."""
    draw = random.Random(6)
    lines = [(i, T0, f"T{i},,Oslo,{draw.choice(['c1', ' c1', 'C2', 'c3', '', 'é'])},a,{draw.choice(['11', '22 ', '33'])},5") for i in range(60)]
    txn = ingest.transactions(spark.createDataFrame(lines, FEED))

    def caught(pad):
        watch = spark.createDataFrame([(1, T0, f"{pad}c1,a"), (2, T0, f"c2{pad}"), (3, T0, f"{pad}É{pad},"), (4, T0, ",x"), (5, T0, "")], FEED)
        lost = spark.createDataFrame([(1, T0, f"{pad}22{pad},2026-03-01 00:00:00,N,blocked"), (2, T0, f"33{pad}")], FEED)
        parsed = ingest.watchlist(watch), ingest.lost_cards(lost)
        rules = {"watchlist": ("customer_id", parsed[0], watch), "lost_card": ("card_id", parsed[1], lost)}
        missed = {(r.rule, r.seq) for r in list_audit.missed_alerts(txn, rules).collect()}
        exact = {("watchlist", r.seq) for r in fraud.watchlist_alerts(txn, parsed[0]).collect()}
        exact |= {("lost_card", r.seq) for r in fraud.lost_card_alerts(txn, parsed[1]).collect()}
        assert not missed & exact
        return missed | exact

    assert caught("") == caught(" ") == caught("\t  ") != set()


def test_redelivery_bounds(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [(0, 1, at(40)), (0, 1, at(0)), (0, 1, at(70)), (0, 2, at(9)), (1, 1, at(500))]
    got = redelivery.redelivery_bounds(spark.createDataFrame(rows, "partition int, offset long, delivered_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(0, 2, 1, 70_000_000), (1, 1, 0, 0)]
