"""Money still to be had: charges of open claims by age, and claims paid far below the usual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.numeric import money_sum, round_half_even

REPORTING_DAY = date(2024, 12, 31)
OPEN_STATUSES = ("Pending", "In Appeal")
AGE_BANDS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"))
OLDEST_BAND = "121+"
FAR_BELOW = 4.0                         # standard deviations, as for outlying charges


def receivables_aging(claims_clean: DataFrame, billing_clean: DataFrame,
                      day: date = REPORTING_DAY) -> DataFrame:
    """Open claims and their charges per payer and age on the reporting day.

    A claim is open while its latest billing row is pending or in appeal, and before it has one.
    Each claim counts once. Claims that arrived after the day are left out; claims without a payer
    are a group of their own.
    """
    latest = billing_clean.groupBy("claim_id").agg(
        F.max_by("billing_status", "load_seq").alias("status"), F.lit(True).alias("billed"))
    arrived = claims_clean.withColumn("_days", F.date_diff(F.lit(day), F.to_date("received_at"))).filter(
        "_days >= 0")
    unbilled = F.col("billed").isNull()
    open_claims = arrived.join(latest, "claim_id", "left").filter(
        unbilled | F.col("status").isin(*OPEN_STATUSES))
    band = F.lit(OLDEST_BAND)
    for upto, name in reversed(AGE_BANDS):
        band = F.when(F.col("_days") <= upto, name).otherwise(band)
    return open_claims.groupBy("payer_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if(unbilled).alias("n_unbilled"),
        money_sum("charge_amount").alias("open_charges"))


def underpaid_claims(claims_clean: DataFrame, deviations: float = FAR_BELOW) -> DataFrame:
    """Claims whose collection rate lies far below the mean of their payer and procedure, with what
    is missing from the usual payment. Denied claims and claims without a payer are left out."""
    paid = claims_clean.filter("claim_denied = 0 and payer_type is not null and collection_rate is not null")
    pair = ["payer_type", "cpt_code"]
    usual = paid.groupBy(*pair).agg(F.avg("collection_rate").alias("usual_rate"),
                                    F.stddev_samp("collection_rate").alias("_spread"))
    low = paid.join(usual, pair).filter(
        (F.col("_spread") > 0) & (F.col("collection_rate") < F.col("usual_rate") - deviations * F.col("_spread")))
    return low.select("claim_id", *pair, "charge_amount", "reimbursed_amt", "usual_rate", round_half_even(
        F.col("charge_amount") * F.col("usual_rate") - F.col("reimbursed_amt"), 2).alias("shortfall"))
