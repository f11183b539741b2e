"""Invariants of the cleaning job on the 0.01 sample: layout independence and partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight.operators import joins
from claimsight.plans.cleaning import Cleaning, charge_cap
from claimsight.sources.tables import read_raw


def _raw(spark, folder, parts=None):
    t = [read_raw(spark, folder, n) for n in ("patients", "claims", "billing")]
    return [x.repartition(parts) for x in t] if parts else t


def test_master_does_not_depend_on_input_layout(spark, sf001):
    a = Cleaning(*_raw(spark, sf001), materialize_stages=False).master
    b = Cleaning(*_raw(spark, sf001, 13)).master
    assert sorted(a.collect()) == sorted(b.collect())


def test_kept_and_orphans_partition_the_deduplicated_claims(spark, sf001):
    run = Cleaning(*_raw(spark, sf001))
    dedup = run.claims_dedup.select("claim_id")
    kept = run.claims_kept.select("claim_id")
    orphans = run.orphan_claims().select("claim_id")
    assert kept.count() + orphans.count() == dedup.count()
    assert kept.join(orphans, "claim_id").count() == 0
    billing_kept = run.billing.select("load_seq")
    billing_orphans = run.orphan_billing().select("load_seq")
    raw_billing = run.billing_raw.count()
    assert billing_kept.count() + billing_orphans.count() == raw_billing
    assert billing_kept.join(billing_orphans, "load_seq").count() == 0


def test_master_rows_equal_claims_times_billing_rows(spark, sf001):
    run = Cleaning(*_raw(spark, sf001))
    per_claim = run.billing.groupBy("claim_id").agg(F.count(F.lit(1)).alias("k"))
    expected = (run.claims.join(per_claim, "claim_id", "left")
                .select(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)))).first()[0])
    assert run.master.count() == expected
    cap = charge_cap(run.claims_kept).first()
    assert run.claims.filter(F.col("charge_amount") > cap["p99"] + 0.005).count() == 0


def test_master_is_built_without_shuffling_claims_again(spark, sf0001):
    run = Cleaning(*_raw(spark, sf0001))
    _ = run.claims, run.billing
    run._stage = lambda df, output=None: df
    plan = run.master._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_claims_are_sorted_in_partitions_that_follow_their_number(spark, sf0001, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SORT", 50)
    run = Cleaning(*_raw(spark, sf0001))
    parts = -(-run.claims_raw.count() // 50)
    assert parts > 30 and run.claims_dedup.rdd.getNumPartitions() == parts
    _ = run.patients
    run._stage = lambda df, output=None: df
    plan = run.matched._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [patient_id" in plan and "SortMergeJoin [patient_id" not in plan


def test_claims_with_very_many_rows_are_cleaned_like_others(spark, sf0001):
    patients, claims, billing = _raw(spark, sf0001)
    often = claims.orderBy("load_seq").first()["claim_id"]
    copies = spark.range(300).select((-F.col("id") - 1).alias("load_seq"))
    billing = billing.unionByName(billing.limit(1).drop("load_seq").withColumn(
        "claim_id", F.lit(often)).crossJoin(copies))
    claims = claims.unionByName(claims.filter(F.col("claim_id") == often).drop("load_seq").crossJoin(copies))
    split, plain = (Cleaning(patients, claims, billing, materialize_stages=m) for m in (True, False))
    assert often in split.hot_claims
    for table in ("claims", "billing", "master"):
        a, b = getattr(split, table), getattr(plain, table)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), table
