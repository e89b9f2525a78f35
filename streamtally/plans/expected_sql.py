"""Expected results of the exactly specified jobs, stated as DuckDB SQL.

Each ``sql/<job>.sql`` file computes one job's result directly from the landing
tables (registered as views under their table names). The test suite runs
them next to the Spark jobs and compares the two as multisets.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def sql_for(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()
