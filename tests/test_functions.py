"""Column expressions: rounding, money sums, strict dates, text clean-up, seeded hashing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsight.functions import (money_sum, round_half_even, seeded_uniform,
                                  strict_date, strip_upper)


def test_round_half_even_on_exact_ties(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-0.125,), (1.0049,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.38, 2.5, -0.12, 1.0]
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 0.0, 2.0,
                                                                            -0.0, 1.0]


def test_money_sum_is_exact_and_zero_when_all_null(spark):
    vals = [(0.1,)] * 10 + [(0.2,)] * 10 + [(None,)]
    df = spark.createDataFrame(vals, "x double").repartition(7)
    assert df.agg(money_sum("x")).first()[0] == 3.0
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert empty.agg(money_sum("x")).first()[0] == 0.0


def test_strict_date_accepts_only_real_iso_days(spark):
    texts = ["2024-02-29", "2023-02-30", "12/31/2023", "2022-13-01", "", " 2023-01-05",
             "2023-1-5", "not-a-date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 8


def test_strip_upper_removes_tabs_and_no_break_spaces(spark):
    # Made-up gender codes as typed at registration desks.
    texts = [" m", "\tf", "F ", "male ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_upper("t")).collect()] == ["M", "F", "F", "MALE",
                                                                       None]


def test_seeded_uniform_is_layout_independent(spark):
    df = spark.range(1000)
    a = {r["id"]: r["u"] for r in df.select("id", seeded_uniform(42, "t", "id").alias("u"))
         .collect()}
    b = {r["id"]: r["u"] for r in df.repartition(13).select(
        "id", seeded_uniform(42, "t", "id").alias("u")).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    assert 0.4 < sum(a.values()) / len(a) < 0.6
