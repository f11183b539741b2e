"""Defect injection and sampling: exact counts, reproducibility, layout independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimsight.functions.hashing import seeded_hash
from claimsight.operators import defects
from claimsight.operators.defects import (inject_date_inversions, inject_duplicates,
                                          inject_nulls, inject_outliers, inject_sentinels,
                                          sample_weighted, shuffle_rows)
from claimsight.plans.stress import defect_roundtrip
from claimsight.sources.schemas import CLAIMS_RAW


def _table(spark, n=3000):
    return (spark.range(n).withColumnRenamed("id", "load_seq")
            .withColumn("code", F.when(F.col("load_seq") % 17 == 0, None)
                        .otherwise(F.concat(F.lit("C"), F.col("load_seq").cast("string"))))
            .withColumn("amount", F.when(F.col("load_seq") % 23 == 0, None)
                        .otherwise(F.col("load_seq") * 1.5))
            .withColumn("start", F.when(F.col("load_seq") % 11 == 0, F.lit("junk"))
                        .otherwise(F.date_format(F.date_add(F.lit("2021-01-01").cast("date"),
                                                            (F.col("load_seq") % 900).cast("int")),
                                                 "yyyy-MM-dd")))
            .withColumn("end", F.col("start")))


def test_nulls_rate_and_layout_independence(spark):
    df = _table(spark)
    a = inject_nulls(df, "code", 0.04, "load_seq").select("load_seq", "code", "nulled")
    b = inject_nulls(df.repartition(16), "code", 0.04, "load_seq").select(
        "load_seq", "code", "nulled")
    assert sorted(a.collect()) == sorted(b.collect())
    m = df.filter(F.col("code").isNotNull()).count()
    k = a.filter("nulled").count()
    assert abs(k - 0.04 * m) <= 4 * math.sqrt(0.0384 * m)
    assert a.filter("nulled and code is not null").count() == 0


def test_duplicates_outliers_sentinels_inversions(spark):
    df = _table(spark)
    d = inject_duplicates(df, 80, "load_seq")
    assert d.count() == 3080
    assert d.groupBy("load_seq").count().filter("count = 2").count() == 80
    o = inject_outliers(df, "amount", 30, 8.0, "load_seq")
    hit = o.filter("outlier").join(df.select("load_seq", F.col("amount").alias("a0")), "load_seq")
    assert hit.count() == 30
    assert hit.filter(F.col("amount") != F.col("a0") * 8).count() == 0
    s = inject_sentinels(df.withColumn("age", F.lit(40)), "age", 10, [-1, 0, 150, 999],
                         "load_seq")
    assert s.filter("sentinel").count() == 10
    assert {r[0] for r in s.filter("sentinel").select("age").collect()} <= {-1, 0, 150, 999}
    i = inject_date_inversions(df, "start", "end", 15, "load_seq")
    inv = i.filter("inverted")
    assert inv.count() == 15
    gap = inv.select(F.datediff(F.col("start").cast("date"), F.col("end").cast("date")).alias("d"))
    assert {r[0] for r in gap.collect()} <= {1, 2, 3, 4, 5}
    small = df.limit(5)
    assert inject_outliers(small, "amount", 30, 8.0, "load_seq").filter("outlier").count() == \
        small.filter("amount is not null").count()


def test_shuffle_is_a_permutation_and_reproducible(spark):
    df = _table(spark, 2000)
    a = shuffle_rows(df.select("load_seq"), "load_seq", 42)
    b = shuffle_rows(df.select("load_seq").repartition(9), "load_seq", 42)
    assert sorted(a.collect()) == sorted(b.collect())
    positions = sorted(r["position"] for r in a.collect())
    assert positions == list(range(1, 2001))


def test_weighted_sample_share(spark):
    items = spark.range(400).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("pid"),
                                    (F.col("id") % 4 == 0).alias("chronic"))
    w = F.when(F.col("chronic"), F.lit(4)).otherwise(F.lit(1))
    draws = sample_weighted(items, "pid", w, 20000, 42)
    assert draws.count() == 20000
    assert sorted(r["draw"] for r in draws.select("draw").collect()) == list(range(1, 20001))
    heavy = draws.join(items.filter("chronic"), "pid").count() / 20000
    h, n = 100, 400
    p = 4 * h / (4 * h + n - h)
    assert abs(heavy - p) <= 4 * math.sqrt(p * (1 - p) / 20000)


def test_any_number_of_rows_is_chosen_in_the_order_of_their_hashes(spark, monkeypatch):
    monkeypatch.setattr(defects, "_FEW", 1)
    df = _table(spark).select("load_seq").withColumn("h", seeded_hash(42, "t", "load_seq"))
    ordered = [r.load_seq for r in df.orderBy("h", "load_seq").collect()]
    for n in (0, 1, 700, 2999, 3000, 9000):
        got = {r.load_seq for r in df.filter(defects.chosen(df, "load_seq", n, 42, "t")).collect()}
        assert got == set(ordered[:n])


def test_cleaning_finds_exactly_the_planted_defects(spark):
    """The clean claims are made up for the test."""
    day = F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 500).cast("int"))
    made = {"load_seq": F.col("id"), "claim_id": F.format_string("C%d", "id"),
            "patient_id": F.format_string("P%d", F.col("id") % 50), "charge_amount": F.col("id") + 10.0,
            "admission_date": day, "discharge_date": F.date_add(day, 3)}
    claims = spark.range(300).select(*[made.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
                                       for f in CLAIMS_RAW])
    patients = claims.select("patient_id").distinct()
    found = {r.check: r for r in defect_roundtrip(claims, patients).collect()}
    assert {check: (r.injected, r.detected) for check, r in found.items()} == {
        "duplicate_claim_id": (80, 80), "no_matching_patient": (0, 0), "discharge_before_admission": (15, 15)}
    assert {r.clean_rows for r in found.values()} == {300}
