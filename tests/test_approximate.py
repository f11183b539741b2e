"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight import runs
from claimsight.functions.dates import month_label


def test_distinct_patients_within_five_percent(spark, sf001):
    master = runs.master_build(spark, sf001)
    approx = {r["month"]: r for r in runs.approx_unique_patients_by_month(spark, sf001).collect()}
    exact = (master.filter(F.col("admission_date").isNotNull())
             .groupBy(month_label("admission_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("d")))
    for r in exact.collect():
        a = approx[r["month"]]
        assert a["n_rows"] == r["n"]
        allowed = 2 if r["d"] < 40 else 0.05 * r["d"]
        assert abs(a["approx_patients"] - r["d"]) <= allowed


def test_charge_quantiles_within_one_percent_rank(spark, sf001):
    master = runs.master_build(spark, sf001).filter(F.col("charge_amount").isNotNull())
    got = {r["cpt_code"]: r for r in runs.approx_charge_quantiles_by_cpt(spark, sf001).collect()}
    values = {}
    for r in master.select("cpt_code", "charge_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for code, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[code]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[code][col]
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
