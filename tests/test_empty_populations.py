"""Columns without values and tables without rows give nulls, not errors."""

from __future__ import annotations

import numpy as np
import pytest

from claimsight.operators.cleaning import cap_at_quantile, impute_median
from claimsight.operators.ranking import exact_quantile
from claimsight.plans.evaluation import roc_auc, roc_curve


def test_no_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, x double")
    assert exact_quantile(df, "x", 0.5).first().asDict() == {"n": 0, "quantile": None}
    assert [r.x for r in impute_median(df, ["x"]).collect()] == [None, None]
    assert [r.x for r in cap_at_quantile(df, "x").collect()] == [None, None]


def test_no_rows_to_score(spark):
    df = spark.createDataFrame([], "score double, label int")
    assert tuple(roc_auc(df, "score", "label").first()) == (0, 0, None)
    assert roc_curve(df, "score", "label").count() <= 1


@pytest.mark.parametrize("size", [1, 2, 7, 9_999, 10_001, 30_000])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.99, 1.0])
def test_quantile_at_any_group_size(spark, size, q):
    values = np.random.default_rng(size).normal(size=size).tolist()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantile(df, "x", q).first()["quantile"] == pytest.approx(np.quantile(values, q))
