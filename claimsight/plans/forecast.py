"""What recent months' charges will reach once their late claims have arrived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import month_label
from claimsight.functions.numeric import round_half_even

CUT_OFF = date(2024, 12, 1)


def _month_number(day) -> Column:
    return F.year(day) * 12 + F.month(day)


def final_charges_forecast(claims_clean: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Known, estimated and final charges of each admission month up to the month of ``cut_off``.

    Claims received by the end of that month are known. Earlier months show by what factor charges
    grow from each month of delay to the next; a month's known charges are multiplied by the
    factors of the delays that it has yet to see (the chain-ladder method).

    Claims are summed by admission month and delay in one shuffle. All further steps work on that
    table, whose size depends on the calendar, not on the claims.
    """
    last = cut_off.year * 12 + cut_off.month
    admitted, received = _month_number("admission_date"), _month_number("received_at")
    cells = claims_clean.filter(admitted <= last).groupBy(
        F.trunc("admission_date", "month").alias("first_day"),
        (F.lit(last) - admitted).alias("age"), F.greatest(received - admitted, F.lit(0)).alias("delay"),
        F.coalesce(received <= last, F.lit(False)).alias("known")).agg(
        F.coalesce(F.sum(F.rint(F.col("charge_amount") * 100.0).cast("long")), F.lit(0)).alias("cents"))

    # Each month counts for every delay that it has fully seen.
    seen = cells.filter("age > 0").select("delay", F.when(F.col("known"), F.col("cents")).otherwise(0).alias(
        "cents"), F.explode(F.sequence(F.lit(1), "age")).alias("k"))
    upto = lambda k: F.sum(F.when(F.col("delay") <= k, F.col("cents")).otherwise(0))
    growth = seen.groupBy("k").agg(upto(F.col("k")).alias("now"), upto(F.col("k") - 1).alias("before"))
    factor = F.when(F.col("before") == 0, 1.0).otherwise(F.col("now") / F.col("before"))
    # Months as old as k - 1 have yet to see delay k and all longer ones.
    ahead = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    to_come = growth.withColumn("factor", factor).select(
        (F.col("k") - 1).alias("age"), F.product("factor").over(ahead).alias("to_come"))

    months = cells.groupBy("first_day", "age").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("cents"))), F.lit(0)).alias("known"),
        F.sum("cents").alias("final"))
    money = lambda cents: round_half_even(cents / 100.0, 2)
    return months.join(to_come, "age", "left").select(
        month_label("first_day").alias("month"), money(F.col("known")).alias("known_charged"),
        money(F.col("known") * F.coalesce("to_come", F.lit(1.0))).alias("estimated_charged"),
        money(F.col("final")).alias("final_charged"))
