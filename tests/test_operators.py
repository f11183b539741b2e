"""Generic operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from claimsight.operators.aggregates import flag_lift
from claimsight.operators.cleaning import (bin_values, clip, keep_first, normalize_category,
                                           null_outside_range, swap_inverted, duration_days,
                                           cap_to_column, gap_and_ratio, zscore_flag)
from claimsight.operators.joins import (attach_detail, enrich, find_orphans, hot_keys,
                                        keep_referenced)


def test_keep_first_per_key_with_null_keys_as_one_group(spark):
    rows = [("a", 2, "late"), ("a", 1, "early"), (None, 5, "n-late"), (None, 3, "n-early"),
            ("b", 9, "only")]
    df = spark.createDataFrame(rows, "k string, seq long, v string").repartition(3)
    got = {r["v"] for r in keep_first(df, ["k"], ["seq"]).collect()}
    assert got == {"early", "n-early", "only"}


def test_range_clip_and_bins(spark):
    df = spark.createDataFrame([(10.0,), (70.0,), (None,), (18.5,), (25.0,), (30.0,)],
                               "b double")
    out = df.select(clip("b", 15.0, 60.0).alias("c"),
                    bin_values("b", [0, 18.5, 25, 30, 100],
                               ["Underweight", "Normal", "Overweight", "Obese"]).alias("bin"),
                    null_outside_range("b", 15, 60).alias("n")).collect()
    assert [r["c"] for r in out] == [15.0, 60.0, None, 18.5, 25.0, 30.0]
    assert [r["bin"] for r in out] == ["Underweight", "Obese", None, "Underweight", "Normal",
                                       "Overweight"]
    assert [r["n"] for r in out] == [None, None, None, 18.5, 25.0, 30.0]


def test_normalize_category(spark):
    # Made-up registration codes, including a tab and a no-break space.
    df = spark.createDataFrame([(" m",), ("\tf",), ("x",), (None,), ("F ",)], "g string")
    got = [r[0] for r in df.select(normalize_category("g", {"M": "M", "F": "F"},
                                                      "Unknown")).collect()]
    assert got == ["M", "F", "Unknown", "Unknown", "F"]


def test_swap_and_duration(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2021, 1, 5), d(2021, 1, 2)), (d(2021, 1, 5), None),
                                (d(2021, 1, 1), d(2021, 12, 31))], "a date, b date")
    out = swap_inverted(df, "a", "b").select("a", "b", duration_days("a", "b", 180).alias("los"))
    rows = out.collect()
    assert (rows[0]["a"], rows[0]["b"], rows[0]["los"]) == (d(2021, 1, 2), d(2021, 1, 5), 3)
    assert (rows[1]["a"], rows[1]["b"], rows[1]["los"]) == (d(2021, 1, 5), None, None)
    assert rows[2]["los"] == 180


def test_cap_to_column_gap_and_ratio(spark):
    df = spark.createDataFrame([(5.0, None), (0.0, 0.0), (10.0, 12.5), (None, 3.0)],
                               "charge double, paid double")
    capped = df.withColumn("paid", cap_to_column("paid", "charge"))
    out = gap_and_ratio(capped, "charge", "paid").collect()
    assert [r["paid"] for r in out] == [5.0, 0.0, 10.0, 3.0]
    assert [r["revenue_gap"] for r in out] == [0.0, 0.0, 0.0, None]
    assert [r["collection_rate"] for r in out] == [1.0, None, 1.0, None]


def test_zscore_flag_constant_column_has_no_outliers(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    m = df.agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).first()
    flagged = df.select(zscore_flag("x", F.lit(m["m"]), F.lit(m["s"]), 4.0)).collect()
    assert [r[0] for r in flagged] == [False, False, False]


def test_semi_anti_partition_the_child_with_and_without_hot_split(spark):
    # One hot parent key carrying most child rows, plus a null key and an orphan.
    child = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
        "k string, v long")
    parent = spark.createDataFrame([("hot",), ("a",), ("b",), ("b",)], "k string")
    for split in (False, True):
        kept = keep_referenced(child, parent, "k", max_hot=4, split_hot=split)
        lost = find_orphans(child, parent, "k", max_hot=4, split_hot=split)
        assert kept.count() == 302
        assert {(r["k"], r["v"]) for r in lost.collect()} == {(None, 3), ("zz", 4)}
    assert [r["k"] for r in hot_keys(child, "k", max_hot=4).collect()] == ["hot"]


def test_enrich_and_attach_detail_with_hot_split(spark):
    fact = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p2"), ("c4", None)],
                                 "claim string, patient string")
    dim = spark.createDataFrame([("p1", 30), ("p2", 40)], "patient string, age int")
    detail = spark.createDataFrame([("c1", 1), ("c1", 2), ("c2", 3)] + [("c3", i) for i in
                                   range(10, 60)], "claim string, row long")
    for split in (False, True):
        e = enrich(fact, dim, "patient", ["age"], max_hot=2, split_hot=split)
        assert sorted((r["claim"], r["age"]) for r in e.collect()) == [
            ("c1", 30), ("c2", 30), ("c3", 40), ("c4", None)]
        m = attach_detail(fact, detail, "claim", max_hot=2, split_hot=split)
        rows = m.collect()
        assert len(rows) == 2 + 1 + 50 + 1
        assert [r["row"] for r in rows if r["claim"] == "c4"] == [None]


def test_flag_lift_with_an_empty_group(spark):
    rows = [(1, 1)] + [(1, 0)] * 9 + [(None, 1)]
    df = spark.createDataFrame(rows, "flag int, y int")
    r = flag_lift(df, ["flag"], "y").first()
    assert (r["a"], r["b"]) == (0.0, 10.0)
    assert abs(r["lift"] - 1_000_000.0) < 1e-6


def test_impute_median_cap_at_quantile_and_zscore(spark):
    from claimsight.operators.cleaning import cap_at_quantile, flag_zscore, impute_median
    df = spark.createDataFrame([(52.0, 1.0), (55.0, 2.0), (None, 3.0), (None, 10.0)],
                               "age double, x double")
    assert [r[0] for r in impute_median(df, ["age"]).select("age").collect()] == [
        52.0, 55.0, 53.5, 53.5]
    assert [r[0] for r in cap_at_quantile(df, "x", 0.99).select("x").collect()] == [
        1.0, 2.0, 3.0, 9.79]
    flags = flag_zscore(df.select("x"), "x", 1.0).collect()
    assert [r["x_outlier"] for r in flags] == [False, False, False, True]


def test_rollup_quarterly_and_ratio_of_sums(spark):
    from claimsight.operators.aggregates import ratio_of_sums, rollup_quarterly
    d = dt.date
    df = spark.createDataFrame([(d(2022, 1, 3), 10.0, 5.0), (d(2022, 2, 3), 10.0, 10.0),
                                (d(2022, 7, 1), 0.0, 0.0), (None, 1.0, 1.0)],
                               "day date, charged double, paid double")
    out = rollup_quarterly(df, "day", {"pct": ratio_of_sums("paid", "charged")})
    assert {r["quarter"]: r["pct"] for r in out.collect()} == {"2022Q1": 75.0, "2022Q3": None}


def test_report_round_trip_keeps_nulls(spark, scratch_dir):
    from claimsight.sources.tables import read_report, write_reports
    df = spark.createDataFrame([("a", None, float("nan")), ("b", 1.5, 2.0)],
                               "k string, x double, y double")
    write_reports({"demo": df}, scratch_dir)
    back = read_report(spark, scratch_dir, "demo", df.schema)
    assert sorted(back.collect()) == [("a", None, None), ("b", 1.5, 2.0)]
    text = "".join(open(os.path.join(scratch_dir, "demo", f)).read()
                   for f in os.listdir(os.path.join(scratch_dir, "demo")) if f.endswith(".json"))
    assert '"x":null' in text and "NaN" not in text


def test_csv_round_trip_keeps_codes_and_dates(spark, scratch_dir):
    from claimsight.sources.tables import read_csv, write_csv
    df = spark.createDataFrame([("00815", dt.date(2023, 1, 5)), ("0457T", None)],
                               "cpt_code string, day date")
    write_csv(df, os.path.join(scratch_dir, "t.csv"))
    back = read_csv(spark, os.path.join(scratch_dir, "t.csv"), df.schema)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
