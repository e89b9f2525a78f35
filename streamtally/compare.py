"""Multiset comparison of a Spark result with rows from another engine.

Values are normalised so that the same result compares equal whatever engine
produced it: timestamps become UTC microseconds, dates ISO text, floats are
rounded, and lists become tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from collections.abc import Iterable


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def as_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(left: Iterable[Iterable], right: Iterable[Iterable], limit: int = 5) -> str | None:
    """None when both row collections are equal multisets, else a short report."""
    a, b = as_multiset(left), as_multiset(right)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; "
        f"only left: {list(only_a.items())[:limit]}; only right: {list(only_b.items())[:limit]}"
    )
