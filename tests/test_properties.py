"""Generated inputs checked against plain Python and NumPy in one Spark pass each."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimsight.functions import round_half_even, strict_date

DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(
        lambda d: d.isoformat()),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.text(alphabet="0123456789-/ \t", max_size=12),
)


def _python_strict(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_strict_date_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [_python_strict(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=50,
                max_size=200), st.integers(min_value=0, max_value=4))
def test_round_half_even_agrees_with_numpy(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", places)).collect()]
    assert got == [float(v) for v in np.round(np.array(values), places)]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.integers(min_value=-50, max_value=50).map(lambda v: v / 4)),
                min_size=1, max_size=300),
       st.sampled_from([0.0, 0.25, 0.5, 0.9, 0.99, 1.0]))
def test_exact_quantile_agrees_with_numpy(spark, rows, q):
    from claimsight.operators.ranking import exact_quantile
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["n"], r["quantile"]) for r in exact_quantile(df, "x", q, ["g"]).collect()}
    for g in {g for g, _ in rows}:
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g][0] == len(xs)
        assert abs(got[g][1] - float(np.quantile(xs, q))) < 1e-9
