"""Groups of things tied together by what they share, over any distance.

``connected`` finds the connected components of an edge list. In each pass every node
hands its larger neighbours to the smallest node it knows, then its smaller ones, until
each component is a star around its smallest node; the passes grow with the logarithm of
a component's size, also along a chain. Nodes are aggregated and joined, never gathered. A
node with very many edges would fill one task of such a join, so the few nodes that hold
more than a ten-thousandth of all edges are joined by broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import trim_ctl
from streamtally.session import saved

BUSY_KEYS = 10_000  # at most so many keys are broadcast


def join_facts(rows: DataFrame, facts: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the one row of ``facts`` for their ``key``, spread evenly however often a key is used.

    ``uses`` names the column of ``facts`` that counts a key's rows. Keys used more often than
    a ``BUSY_KEYS``-th of all uses are fewer than ``BUSY_KEYS`` and go to every task.
    """
    total = facts.agg(F.sum(uses)).first()[0] or 0
    busy = F.broadcast(facts.where(F.col(uses) > total / BUSY_KEYS + BUSY_KEYS))
    others = facts.where(F.col(uses) <= total / BUSY_KEYS + BUSY_KEYS)
    return rows.join(busy, key).unionByName(rows.join(busy.select(key), key, "left_anti").join(others, key))


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges from each node's larger (or smaller) neighbours to the smallest node it knows, itself included."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = saved(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count(F.lit(1)).alias("uses")), "least")
    handed = join_facts(near.where("b > a") if larger else near, least, "a", "uses").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        handed = handed.unionByName(least.select("a", F.col("least").alias("b")))
    return saved(handed.where("a <> b").distinct(), "edges")


def connected(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``edges`` (``a``, ``b``); ``root`` is the smallest node tied to it.

    Nodes of any ordered type. Repeated edges and their direction don't matter; edges from
    a node to itself, or with a null end, tie nothing.
    """
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            break
        now, before = _hand_over(_hand_over(now, larger=True), larger=False), mark
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def members_sharing(memberships: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for members tied by a common ``link``; ``memberships`` has ``member`` and ``link``.

    Each link ties its members to its smallest one, so a link shared by n members gives n - 1 edges.
    """
    pairs = saved(memberships.where("member IS NOT NULL AND link IS NOT NULL").distinct(), "memberships")
    least = saved(pairs.groupBy("link").agg(F.min("member").alias("least"), F.count(F.lit(1)).alias("uses")).where("uses > 1"), "links")
    return connected(join_facts(pairs, least, "link", "uses").select(F.col("member").alias("a"), F.col("least").alias("b")))


def linked_customers(txn: DataFrame, watch: DataFrame) -> DataFrame:
    """Customers tied together by accounts or cards, directly or through others.

    One row per customer of a group of two or more: ``customer_id``, ``group_id`` (its smallest
    customer), ``group_size`` and ``watched``, whether the customer itself is on the watchlist.
    Texts are compared without surrounding control characters and spaces; empty ones tie nobody.
    """
    def named(kind: str, column: str):
        return F.when(trim_ctl(column) != "", F.concat(F.lit(kind), trim_ctl(column)))

    used = txn.select("customer_id", "account", "card_id").distinct().select(
        trim_ctl("customer_id").alias("member"), F.explode(F.array(named("account ", "account"), named("card ", "card_id"))).alias("link"))
    listed = watch.select(trim_ctl("customer_id").alias("member"), named("account ", "account").alias("link"))
    groups = saved(members_sharing(used.unionByName(listed).where("member <> ''")), "groups")
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    on_list = listed.select("member", F.lit(True).alias("watched")).distinct()
    return join_facts(groups, sizes, "root", "group_size").join(on_list, F.col("node") == F.col("member"), "left").select(
        F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "group_size", F.coalesce("watched", F.lit(False)).alias("watched"))
