"""Plan shapes that matter at scale: partial dedup, pruned scans, hot-key broadcast."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimsight.operators.cleaning import keep_first
from claimsight.operators.joins import keep_referenced
from claimsight.plans.reports import payer_leakage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_limits_each_key_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("seq"))
    plan = df.transform(lambda d: keep_first(d, ["k"], ["seq"]))._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_the_columns_they_use(spark, scratch_dir):
    path = os.path.join(scratch_dir, "master")
    spark.createDataFrame(
        [("C1", "Medicare", "I10", 10.0, 8.0, 2.0, 0.8, 0, 3, 2)],
        "claim_id string, payer_type string, icd10_primary string, charge_amount double, "
        "reimbursed_amt double, revenue_gap double, collection_rate double, "
        "claim_denied int, payment_delay_days int, length_of_stay int").write.parquet(path)
    plan = _plan(payer_leakage(spark.read.parquet(path)))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "charge_amount" in schema and "icd10_primary" not in schema
    assert "claim_id" not in schema and "length_of_stay" not in schema


def test_hot_keys_go_through_a_broadcast_and_a_pushed_filter(spark, scratch_dir):
    child = spark.createDataFrame([("hot", i) for i in range(500)] + [("a", 1), ("b", 2)],
                                  "k string, v long")
    path = os.path.join(scratch_dir, "parent")
    spark.createDataFrame([("hot",), ("a",), ("b",)], "k string").write.parquet(path)
    parent = spark.read.parquet(path)
    joined = keep_referenced(child, parent, "k", max_hot=4, split_hot=True)
    assert joined.count() == 502
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan
    # One hot value is planned as an equality, several as an In list; both reach the scan.
    assert "EqualTo(k,hot)" in plan or "In(k, [hot]" in plan
