"""Every exactly specified job equals its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import inspect
import os

import duckdb
import pytest

from streamtally.compare import diff
from streamtally.plans import card_fraud, expected_sql, master_files, records, word_counts

JOBS = {}
for _mod in (card_fraud, master_files, records, word_counts):
    for _name, _fn in inspect.getmembers(_mod, inspect.isfunction):
        if _fn.__module__ == _mod.__name__ and not _name.startswith("_"):
            JOBS[_name] = _fn

BATCH_NAMES = [n for n in expected_sql.names() if n in JOBS]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(expected_sql.sql_for(name)).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert diff(got, expected) is None


def test_every_sql_file_has_a_job():
    assert set(expected_sql.names()) <= set(JOBS)
