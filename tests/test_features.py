"""Feature vectors against an independent pandas computation over the same master rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from claimsight import runs
from claimsight.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, build_features


def _expected(master: pd.DataFrame):
    df = master[master["readmit_30day"].notna()].copy()
    cols, names = [], []
    for c in NUMERIC_FEATURES:
        x = df[c].astype("float64")
        x = x.fillna(x.median()) if x.notna().any() else x
        cols.append(x.to_numpy())
        names.append(c)
    for c in CATEGORICAL_FEATURES:
        levels = sorted(v for v in df[c].dropna().unique())
        for v in levels[1:]:
            cols.append((df[c] == v).astype("float64").to_numpy())
            names.append(f"{c}_{v}")
    keys = list(zip(df["claim_id"], df["billing_row_id"].astype("float64").fillna(-1)))
    return names, dict(zip(keys, np.column_stack(cols)))


def test_features_match_pandas(spark, sf001):
    master = runs.master_build(spark, sf001)
    local = master.toPandas()
    names, want = _expected(local)
    table = build_features(master)
    assert table.names == names
    assert table.rows.schema["features"].metadata["feature_names"] == names
    got = table.rows.toPandas()
    assert len(got) == len(want)
    for _, r in got.iterrows():
        key = (r["claim_id"], float(r["billing_row_id"]) if pd.notna(r["billing_row_id"]) else -1.0)
        np.testing.assert_allclose(np.array(r["features"]), want[key], rtol=0, atol=1e-9)
