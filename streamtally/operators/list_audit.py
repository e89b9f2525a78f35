"""Transactions that the list rules miss only through how a key is written.

The watchlist and lost-card rules compare texts exactly and skip malformed list lines. A
padded key, another letter case or a line without its other fields therefore lets a listed
customer or card pass unseen. This audit compares normalised keys of every list line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import trim_ctl
from streamtally.operators.lookups import flag_listed


def normalised_key(key: Column | str) -> Column:
    """A key without surrounding control characters and spaces, in lower case; null if nothing is left."""
    text = F.lower(trim_ctl(key))
    return F.when(text != "", text)


def line_keys(feed: DataFrame, name: str) -> DataFrame:
    """The normalised key of every line of a list, malformed ones included: the text before the first comma."""
    return feed.select(normalised_key(F.substring_index("value", ",", 1)).alias(name))


def missed_alerts(txn: DataFrame, rules: dict[str, tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row ``(rule, seq, customer_id, raw)`` per transaction that a list rule should have caught and did not.

    ``rules`` maps a rule to its transaction column, its parsed list with a column of the
    same name, and the list's raw lines. Every list is read whole before any transaction is
    checked, and a key listed many times still gives one row.
    """
    rows, missed = txn, []
    for rule, (key, parsed, feed) in rules.items():
        exact, loose = f"_{rule}_exact", f"_{rule}_loose"
        rows = flag_listed(rows, parsed, key, exact).withColumn(f"{loose}_key", normalised_key(key))
        rows = flag_listed(rows, line_keys(feed, f"{loose}_key"), f"{loose}_key", loose)
        missed.append(F.when(F.col(loose) & ~F.col(exact), F.lit(rule)))
    return rows.select(F.explode(F.array_compact(F.array(*missed))).alias("rule"), "seq", "customer_id", "raw")
