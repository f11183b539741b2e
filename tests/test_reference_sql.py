"""Every query with reference SQL gives the same rows in Spark and in DuckDB.

Run on the 0.01 sample and on the small folder of odd rows (nulls, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from claimsight import runs
from claimsight.plans import reference_sql


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("patients", "claims", "billing"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no sample folder {path}")
    return path


@pytest.mark.parametrize("name", reference_sql.NAMES)
def test_matches_reference_sql(spark, folder, name):
    df = getattr(runs, name)(spark, folder)
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    res = _duck(folder).execute(reference_sql.query(name))
    cols = [d[0] for d in res.description]
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())
    assert df.columns == cols
    assert got == want
