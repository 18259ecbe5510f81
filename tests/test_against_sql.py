"""Every job that has a DuckDB statement returns the same multiset of rows."""

import collections
import os

import duckdb
import pytest

from orderpulse.plans import jobs
from orderpulse.plans.oracle import oracle_queries

TABLES = ["order_logs", "order_elements", "order_docs", "receipt_logs", "notification_logs", "branches", "branch_hierarchy", "users", "products"]
SQL = oracle_queries()


def bag(rows):
    def plain(v):
        return float(f"{v:.12g}") if isinstance(v, float) else tuple(v) if isinstance(v, list) else v

    return collections.Counter(tuple(map(plain, r)) for r in rows)


@pytest.fixture(scope="module")
def duck_by_dir():
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, duck_by_dir, folder, name):
    base = f"{data_dir}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    df = getattr(jobs, name)(spark, base)
    cur = duck_by_dir(base).execute(SQL[name])
    expected = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert bag(tuple(r) for r in df.collect()) == bag(expected)
