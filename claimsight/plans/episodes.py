"""Episodes of care: the overlapping stays of a patient, with what they cost together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.numeric import round_half_even
from claimsight.plans.data_checks import UNIDENTIFIED_PATIENT


def _cents(amount: str):
    return F.coalesce(F.sum(F.rint(F.col(amount) * 100.0).cast("long")), F.lit(0))


def care_episodes(claims_clean: DataFrame) -> DataFrame:
    """One row per episode: claims of a patient whose days overlap, directly or through others.

    A claim covers the days from admission to discharge, both included, or the admission day
    alone. Claims without an admission date, and those of the placeholder for
    unidentified patients, are left out.

    Claims are first reduced to one row per patient and admission day, which is summed before the
    shuffle. However many claims a patient has, the window then orders one row per day at most.
    """
    claims = claims_clean.filter(F.col("admission_date").isNotNull()
                                 & (F.col("patient_id") != UNIDENTIFIED_PATIENT))
    days = claims.groupBy("patient_id", F.col("admission_date").alias("first_day")).agg(
        F.max(F.coalesce("discharge_date", "admission_date")).alias("last_day"),
        F.count(F.lit(1)).alias("n_claims"), F.collect_set("department").alias("departments"),
        _cents("charge_amount").alias("charged"), _cents("reimbursed_amt").alias("collected"))
    in_order = Window.partitionBy("patient_id").orderBy("first_day")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_day") <= F.col("covered"), 0).otherwise(1)
    numbered = days.withColumn("covered", covered).withColumn(
        "episode", F.sum(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    money = lambda cents: round_half_even(F.sum(cents) / 100.0, 2)
    episodes = numbered.groupBy("patient_id", "episode").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.sum("n_claims").alias("n_claims"),
        F.size(F.array_distinct(F.flatten(F.collect_list("departments")))).cast("long").alias("n_departments"),
        money("charged").alias("total_charged"), money("collected").alias("total_collected"))
    previous = F.lag("last_day").over(in_order)
    return episodes.withColumn("days_since_previous", F.date_diff("first_day", previous)).drop("episode")
