"""The four card-fraud rules and their merged alert feed.

* watchlist: a transaction by a customer on the watchlist (account not compared);
* lost_card: a transaction on a card on the lost-card list (report time and
  status ignored);
* velocity: more than ten transactions of one customer in a 10-second window;
* city_change: within a customer's 10-second window, every transaction from the
  second change of city onward.

The list rules check lookups that are loaded completely before any
transaction is checked: on their own as broadcast semi-joins, in the merged job
as broadcast flag joins on the marked rows. Both window rules partition by
``(customer_id, window_start)``: a customer who owns a large share of the feed
is still spread over all of its windows, and in the merged job both rules share
one shuffle of the transactions. The standalone velocity rule needs no row
order and runs as a map-side combined aggregation instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.lookups import BROADCAST_MAX_BYTES, broadcast_if_small, flag_listed, semi_join
from streamtally.session import materialize

WINDOW_SECONDS = 10
VELOCITY_LIMIT = 10
CITY_CHANGES_TO_ALERT = 2

ALERT_COLUMNS = ["rule", "customer_id", "seq", "raw", "window_start", "txn_count"]


def window_start(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def watchlist_alerts(txn: DataFrame, watch: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Transactions whose ``customer_id`` is on the watchlist, exact text match."""
    return semi_join(txn, watch, "customer_id", max_broadcast_bytes)


def lost_card_alerts(txn: DataFrame, lost: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Transactions whose ``card_id`` is on the lost-card list, exact text match."""
    return semi_join(txn, lost, "card_id", max_broadcast_bytes)


def windowed_rule_marks(
    txn: DataFrame,
    time_col: str = "arrived_at",
    seconds: int = WINDOW_SECONDS,
    order_cols: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Per row: its window, the window's count and first row, and its city-change count.

    ``changes`` counts, up to and including this row, neighbours in window order
    where the previous lower-cased city is non-empty and differs. Rows whose
    time is null are left out.
    """
    d = txn.where(F.col(time_col).isNotNull()).withColumn("window_start", window_start(time_col, seconds))
    part = Window.partitionBy("customer_id", "window_start")
    ordered = part.orderBy(*order_cols)
    city = F.lower(F.col("city"))
    prev = F.lag(city).over(ordered)
    change = (prev.isNotNull() & (prev != "") & (city != prev)).cast("int")
    d = d.withColumn("_change", change)
    return d.select(
        "*",
        F.sum("_change").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("changes"),
        F.count(F.lit(1)).over(part).alias("txn_count"),
        F.min("seq").over(part).alias("first_seq"),
    ).drop("_change")


def velocity_alerts(
    txn: DataFrame,
    time_col: str = "arrived_at",
    limit: int = VELOCITY_LIMIT,
    seconds: int = WINDOW_SECONDS,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """More than ``limit`` transactions per customer in a 10-second window of ``time_col``.

    Counts and first ``seq`` per ``(customer_id, window)`` are fixed-width hash
    aggregates combined map-side, so only small partial rows are shuffled. The
    alerting windows are materialised under the checkpoint folder (when one is
    configured) and their first raw lines fetched with a join on ``seq``,
    broadcast when the alert set is proven small.
    """
    d = txn.where(F.col(time_col).isNotNull()).select("customer_id", "seq", window_start(time_col, seconds).alias("window_start"))
    windows = (
        d.groupBy("customer_id", "window_start")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.min("seq").alias("first_seq"))
        .where(F.col("txn_count") > limit)
    )
    windows = materialize(windows)
    firsts = broadcast_if_small(windows, max_broadcast_bytes)
    lines = txn.select(F.col("seq").alias("_seq"), "raw")
    out = lines.join(firsts, lines["_seq"] == firsts["first_seq"], "inner")
    return out.select("customer_id", "window_start", "txn_count", "first_seq", "raw")


def city_change_alerts(
    txn: DataFrame,
    time_col: str = "arrived_at",
    order_cols: tuple[str, ...] = ("seq",),
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Every row from the second change of city within a customer's window.

    Only the columns the rule reads (customer, city, time, order) go through
    the window shuffle; the alerting rows are materialised and their raw lines
    fetched with a join on ``seq``, broadcast when the alert set is proven small.
    """
    cols = dict.fromkeys(["seq", "customer_id", "city", time_col, *order_cols])
    marks = windowed_rule_marks(txn.select(*cols), time_col, order_cols=order_cols)
    hits = materialize(marks.where(F.col("changes") >= CITY_CHANGES_TO_ALERT).select("customer_id", "window_start", "seq"))
    hits = broadcast_if_small(hits.withColumnRenamed("seq", "_hit_seq"), max_broadcast_bytes)
    lines = txn.select("seq", "raw")
    out = lines.join(hits, lines["seq"] == hits["_hit_seq"], "inner")
    return out.select("customer_id", "window_start", "seq", "raw")


def alerts_with_arrival(
    txn: DataFrame, watch: DataFrame, lost: DataFrame, max_broadcast_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """The merged alert feed plus ``arrived_at`` of the transaction each alert names.

    One scan and one shuffle of the feed: every transaction is marked with its
    window counts, then flagged against both lists with broadcast existence
    joins, and each marked row yields zero to four alert rows.
    """
    return rule_alerts(marked_transactions(txn, watch, lost, max_broadcast_bytes))


def marked_transactions(
    txn: DataFrame,
    watch: DataFrame,
    lost: DataFrame,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Transactions with their window marks and the ``_watched`` / ``_lost`` list flags.

    ``extra`` names further transaction columns to carry along.
    """
    base = txn.select("seq", "arrived_at", "customer_id", "card_id", "city", "raw", *extra)
    marks = windowed_rule_marks(base)
    marks = flag_listed(marks, watch, "customer_id", "_watched", max_broadcast_bytes)
    return flag_listed(marks, lost, "card_id", "_lost", max_broadcast_bytes)


def rule_alerts(marks: DataFrame, limit: int = VELOCITY_LIMIT, changes: int = CITY_CHANGES_TO_ALERT) -> DataFrame:
    """Alert rows from marked transactions; each row yields zero to four alerts.

    ``marks`` carries the window columns of ``windowed_rule_marks`` and, when
    present, the list flags ``_watched`` and ``_lost``.
    """

    def hit(cond, rule, count=None):
        n = F.lit(None).cast("long") if count is None else count.cast("long")
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), n.alias("txn_count"), F.lit(rule in ("velocity", "city_change")).alias("windowed")))

    parts = []
    if "_watched" in marks.columns:
        parts.append(hit(F.col("_watched"), "watchlist"))
    if "_lost" in marks.columns:
        parts.append(hit(F.col("_lost"), "lost_card"))
    parts.append(hit((F.col("txn_count") > limit) & (F.col("seq") == F.col("first_seq")), "velocity", F.col("txn_count")))
    parts.append(hit(F.col("changes") >= changes, "city_change"))
    hits = F.filter(F.array(*parts), lambda x: x.isNotNull())
    out = marks.select("customer_id", "seq", "raw", "window_start", "arrived_at", F.explode(hits).alias("_a"))
    return out.select(
        F.col("_a.rule").alias("rule"),
        "customer_id",
        "seq",
        "raw",
        F.when(F.col("_a.windowed"), F.col("window_start")).alias("window_start"),
        F.col("_a.txn_count").alias("txn_count"),
        "arrived_at",
    )


def card_fraud_alerts(txn: DataFrame, watch: DataFrame, lost: DataFrame, **kw) -> DataFrame:
    """All four rules merged; duplicates kept, a transaction may raise several."""
    return alerts_with_arrival(txn, watch, lost, **kw).select(*ALERT_COLUMNS)


# Alarm tag and message template of each rule in the rendered alert text.
# {C} is the customer id, {R} the raw transaction line, {N} the window's count.
ALERT_TEXT = {
    "watchlist": ("____ALARM___", "Transaction: ({C},{R}) is by an ALARMED customer"),
    "lost_card": ("__ALARM__", "Transaction: ({C},{R}) issued via LOST card"),
    "velocity": ("__ALARM__", "({C},{R},{N}) marked for >10 TXNs"),
    "city_change": ("__ALARM__", "({C},{R})marked for FREQUENT city changes"),
}


def _render(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{X}`` placeholders of ``template`` with columns; values are inserted unchanged."""
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{([A-Z])\}", template):
        parts += [F.lit(template[pos : m.start()]), values[m.group(1)]]
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Render each alert as its tag and alarm text (see ``ALERT_TEXT``)."""
    values = {"C": F.col("customer_id"), "R": F.col("raw"), "N": F.col("txn_count").cast("string")}
    rule = F.col("rule")
    tag, message = None, None
    for name, (t, template) in ALERT_TEXT.items():
        cond = rule == name
        tag = F.when(cond, F.lit(t)) if tag is None else tag.when(cond, F.lit(t))
        text = _render(template, values)
        message = F.when(cond, text) if message is None else message.when(cond, text)
    return alerts.select("rule", "seq", tag.alias("tag"), message.alias("message"))


def alerted() -> Column:
    """True for a marked transaction (see ``marked_transactions``) that raises at least one rule alert."""
    return (
        F.col("_watched")
        | F.col("_lost")
        | ((F.col("txn_count") > VELOCITY_LIMIT) & (F.col("seq") == F.col("first_seq")))
        | (F.col("changes") >= CITY_CHANGES_TO_ALERT)
    )


def alerts_per_transaction_from_marks(marks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per alerted transaction, straight from its marked row, with the ``extra`` columns of ``marks``.

    Every alert a transaction can carry (its two list flags, the velocity alert
    of the window it opens, its city-change alert) comes from that
    transaction's own marked row, so no shuffle by ``seq`` is needed.
    """
    per_row = marks.select(
        "seq", "customer_id", "raw", *extra,
        F.filter(
            F.array(
                F.when(F.col("_watched"), F.lit("watchlist")),
                F.when(F.col("_lost"), F.lit("lost_card")),
                F.when((F.col("txn_count") > VELOCITY_LIMIT) & (F.col("seq") == F.col("first_seq")), F.lit("velocity")),
                F.when(F.col("changes") >= CITY_CHANGES_TO_ALERT, F.lit("city_change")),
            ),
            lambda x: x.isNotNull(),
        ).alias("_rules"),
    )
    out = per_row.where(F.size("_rules") > 0)
    return out.select("seq", "customer_id", "raw", *extra, F.array_sort("_rules").alias("rules"), F.size("_rules").alias("alert_count"))


def velocity_histogram(txn: DataFrame, time_col: str = "arrived_at", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """How many (customer, window) groups hold exactly ``txn_count`` transactions.

    The distribution behind the velocity threshold: it shows how many windows
    a different limit would flag. Two hash aggregations, both combined map-side.
    """
    d = txn.where(F.col(time_col).isNotNull()).select("customer_id", window_start(time_col, seconds).alias("w"))
    per_window = d.groupBy("customer_id", "w").agg(F.count(F.lit(1)).alias("txn_count"))
    return per_window.groupBy("txn_count").agg(F.count(F.lit(1)).alias("windows"))


def rule_overlap(per_transaction: DataFrame) -> DataFrame:
    """Alerted transactions per combination of rules, e.g. ``watchlist+lost_card``."""
    combo = F.array_join(F.col("rules"), "+")
    return per_transaction.groupBy(combo.alias("rules")).agg(F.count(F.lit(1)).alias("transactions"))
