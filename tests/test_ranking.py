"""Distributed ranks, prefix sums and exact quantiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimsight.functions.hashing import seeded_hash
from claimsight.operators.ranking import (column_quantiles, exact_quantile, prefix_by_value,
                                          rank_by_hash, top_k)


def _linear_quantile(values, q):
    xs = sorted(values)
    h = q * (len(xs) - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_rank_by_hash_matches_a_global_row_number(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3).cast("int")).withColumn(
        "h", seeded_hash(7, "t", "id"))
    ours = rank_by_hash(df, "h", ["id"], groups=["g"], out="r")
    brute = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")))
    joined = ours.join(brute.select("id", "r2"), "id")
    assert joined.filter(F.col("r") != F.col("r2")).count() == 0
    assert joined.count() == 5000


def test_prefix_by_value_many_buckets_and_ties(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.choice([0.5, 1.0, 2.0, 2.0, 7.25]) + rnd.randint(0, 40)), rnd.randint(0, 3))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "v double, w long")
    grouped = df.groupBy("v").agg(F.sum("w").alias("w"))
    ours = prefix_by_value(grouped, "v", ["w"]).collect()
    local = {}
    for v, w in rows:
        local[v] = local.get(v, 0) + w
    running, expected = 0, {}
    for v in sorted(local):
        running += local[v]
        expected[v] = running
    assert {r["v"]: r["cum_w"] for r in ours} == expected
    desc = prefix_by_value(grouped, "v", ["w"], descending=True).collect()
    running, expected_desc = 0, {}
    for v in sorted(local, reverse=True):
        running += local[v]
        expected_desc[v] = running
    assert {r["v"]: r["cum_w"] for r in desc} == expected_desc


def test_exact_quantile_matches_linear_interpolation(spark):
    rnd = random.Random(11)
    data = []
    for g, n in (("a", 1), ("b", 2), ("c", 4), ("d", 997), ("e", 5000)):
        for _ in range(n):
            data.append((g, round(rnd.lognormvariate(7, 1.2), 2)))
    data += [("c", None), ("f", None)]
    df = spark.createDataFrame(data, "g string, x double")
    for q in (0.0, 0.5, 0.99, 1.0):
        got = {r["g"]: r["quantile"] for r in exact_quantile(df, "x", q, ["g"]).collect()}
        for g in "abcde":
            vals = [x for gg, x in data if gg == g and x is not None]
            assert abs(got[g] - _linear_quantile(vals, q)) < 1e-9, (g, q)
        assert "f" not in got
    whole = exact_quantile(df, "x", 0.99).first()
    vals = [x for _, x in data if x is not None]
    assert whole["n"] == len(vals)
    assert abs(whole["quantile"] - _linear_quantile(vals, 0.99)) < 1e-9


def test_exact_quantile_small_vector(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert abs(exact_quantile(df, "x", 0.99).first()["quantile"] - 9.79) < 1e-12
    assert exact_quantile(df, "x", 0.5).first()["quantile"] == 2.5


def test_top_k_ties_break_on_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5), ("d", None)],
                               "k string, v double")
    got = [(r["rank"], r["k"]) for r in top_k(df, "v", 3, True, ["k"]).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_exact_quantile_keeps_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, x double")
    got = {r["g"]: r["quantile"] for r in exact_quantile(df, "x", 0.5, ["g"]).collect()}
    assert got == {None: 2.0, "a": 5.0}


@pytest.mark.parametrize("band_rows", [1_000_000, 300])
def test_quantiles_of_many_columns(spark, band_rows):
    rng = np.random.default_rng(4)
    columns = {"flag": rng.integers(0, 2, 6000), "money": np.round(rng.lognormal(7, 1.2, 6000), 2),
               "few": rng.choice([1, 2, 1000], 6000, p=[0.5, 0.49, 0.01]), "same": np.full(6000, 7)}
    rows = [tuple(float(v[i]) for v in columns.values()) + (None, [1.0, 4.0, None][i % 3] if i < 5 else None)
            for i in range(6000)]
    df = spark.createDataFrame(rows + [(float("nan"), None, None, None, None, None)],
                               "flag double, money double, few double, same double, none double, two double")
    probs = [0.0, 0.5, 0.99, 1.0]
    got = column_quantiles(df, df.columns, probs, band_rows)
    for name, values in {**columns, "two": np.array([1.0, 4.0, 1.0, 4.0])}.items():
        assert [got[name, q] for q in probs] == pytest.approx(list(np.quantile(values, probs)))
    assert {got["none", q] for q in probs} == {None}


def test_running_sums_within_groups(spark):
    df = spark.range(4000).selectExpr("id % 3 as g", "cast(id * 7919 % 4001 as double) as v", "id % 5 as w")
    got = {(r.g, r.v): r.cum_w for r in prefix_by_value(df, "v", ["w"], groups=["g"]).collect()}
    sums = {}
    for g, v, w in sorted(map(tuple, df.collect())):
        sums[g] = sums.get(g, 0) + w
        assert got[g, v] == sums[g]
