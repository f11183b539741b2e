"""Column profiles against NumPy, and next events against all pairs."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from claimsight import runs
from claimsight.operators.joins import next_event
from claimsight.plans.data_checks import profile


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_profile_of_all_raw_columns(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    got = {(r["source_table"], r["column"]): r for r in runs.raw_data_profile(spark, folder).collect()}
    assert len(got) == 31
    for (table, column), r in got.items():
        values = pd.read_parquet(os.path.join(folder, f"{table}.parquet"), columns=[column])[column]
        known = values.dropna()
        assert (r.n_rows, r.n_null, r.n_distinct) == (
            len(values), len(values) - len(known), known.nunique())
        text = not pd.api.types.is_numeric_dtype(values) and column != "received_at"
        assert r.n_blank == (sum(not v.strip() for v in known) if text else 0)
        if pd.api.types.is_numeric_dtype(values):
            x = known.to_numpy(float)
            want = [x.mean(), x.std(ddof=1), x.min(), np.median(x), np.quantile(x, 0.99), x.max()]
            assert [r["mean"], r["stddev"], r["min"], r["median"], r["p99"], r["max"]] == pytest.approx(
                want, rel=1e-9)
        else:
            assert r["mean"] is None and r["max"] is None


def test_profile_without_values(spark):
    df = spark.createDataFrame([(None, None, float("nan"), 4)], "a string, b int, c double, d int")
    rows = {r["column"]: r for r in profile(df, "t").collect()}
    assert [rows[c].n_null for c in "abcd"] == [1, 1, 1, 0]
    assert (rows["d"]["median"], rows["d"]["stddev"], rows["b"]["mean"]) == (4.0, None, None)
    assert {r.n_rows for r in profile(df.limit(0), "t").collect()} == {0}


def test_next_event_equals_all_pairs(spark):
    rng, start = random.Random(8), date(2020, 12, 1)
    day = lambda: rng.choice([None, *[start + timedelta(rng.randint(0, 150))] * 9])
    rows = [(i, rng.choice(["a", "b", None, "c"]), day(), day()) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, who string, came date, left date")
    got = {r.id: r.days for r in next_event(df, "left", df, "came", "who", 30, "days").collect()}
    for i, who, _, left in rows:
        later = [(came - left).days for _, other, came, _ in rows
                 if who and who == other and came and left and 1 <= (came - left).days <= 30]
        assert got[i] == min(later, default=None)
    assert len(got) == 300 and sum(d is not None for d in got.values()) > 100
