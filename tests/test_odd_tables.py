"""Every job with a SQL statement, run on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, name)}')")
    yield con
    con.close()


def test_reply_parsing_on_odd_tables(spark, odd_duck, odd_dir):
    from keelson.plans import agent

    got = sorted((r.run_id, r.question_id, r.error is not None) for r in agent.parse_agent_responses(spark, odd_dir).collect())
    want = odd_duck.execute("SELECT run_id, question_id, status_code IS DISTINCT FROM 200 FROM raw_responses").fetchall()
    assert got == sorted(want)
