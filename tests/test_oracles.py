"""Each job that has a DuckDB statement beside it returns the same rows as that statement."""

import datetime as dt
import json
import os

import duckdb
import pytest

from cdcweave.plans import queries
from cdcweave.plans.sql import oracle_statements

TABLES = ["feed_pages", "registry_pages", "catalogue_pulls", "tenant_pulls", "change_cursor", "change_audit",
          "user_dim"]


def _norm(v, col):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if col in ("payload", "display_payload") and v is not None:
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def _rows(rows, cols):
    return sorted((tuple(_norm(v, c) for v, c in zip(r, cols)) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(oracle_statements()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = getattr(queries, name)(spark, root)
    cols = df.columns
    got = _rows(df.collect(), cols)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    cur = con.execute(oracle_statements()[name])
    exp = _rows(cur.fetchall(), [d[0] for d in cur.description])
    assert len(got) == len(exp)
    assert got == exp
