"""Revenue, denial, readmission and trend reports over the master table.

Conventions shared by every report:

* Money totals are exact cent sums (see :func:`claimsight.functions.money_sum`), 0 when a
  group has only nulls, rounded half to even.
* Means skip nulls. Rates shown as percentages are 100 x the mean.
* Report groupings ignore null keys unless a report says otherwise.
* Several reports round a fraction to 2 places before turning it into a percentage with 1
  place; the unrounded rates are available from the denial reports.
* Ordered reports return a sorted DataFrame; ties break on the group key ascending.

Each report is one grouped aggregate (partial aggregation in every map task, so a hot
group never moves more than one partial row per task) followed by work on the small
aggregated result.

The exploratory and revenue reports need only sums and counts per department, payer, procedure,
month, risk flag or patient. They take master itself, or the :func:`summary` of it, from which a
job derives all of its reports after reading master once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.dates import month_label, quarter_label
from claimsight.functions.numeric import lift_pct, money_sum, round_half_even, safe_ratio
from claimsight.functions.text import strip_upper
from claimsight.operators.aggregates import flag_lift
from claimsight.operators.ranking import exact_quantile, sort_by, top_k
from claimsight.operators.timeseries import growth_pct, resample_monthly, rolling_mean

RISK_FLAGS = ["has_diabetes", "has_hypertension", "is_smoker", "is_high_risk"]


def _r(c, places: int) -> Column:
    return round_half_even(c, places)


def _rows() -> Column:
    return F.count(F.lit(1))


def _non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


# ---------------------------------------------------------------- sums and counts of master

EVERYTHING = "everything"
MONTH = "month"
MONEY = ["charge_amount", "reimbursed_amt", "revenue_gap", "write_off_amount"]
NUMBERS = ["collection_rate", "claim_denied", "readmit_30day", "length_of_stay",
           "payment_delay_days"]


def summary(master: DataFrame, groupings: Sequence[str]) -> DataFrame:
    """For each grouping (a column, ``MONTH`` of admission or ``EVERYTHING``), one row per value:
    ``grouping, value, n_rows`` and the sum and count of every measure, money in whole cents.

    All groupings come from one scan. Rows of several summaries can be added up. Measures that
    master lacks are left out.
    """
    def value(grouping: str) -> Column:
        if grouping == EVERYTHING:
            return F.lit(EVERYTHING)
        source = F.trunc("admission_date", "month") if grouping == MONTH else F.col(grouping)
        return source.cast("string")
    if len(groupings) == 1:
        keyed = master.select("*", F.lit(groupings[0]).alias("grouping"), value(groupings[0]).alias("value"))
    else:
        keyed = master.select("*", F.inline(F.array(*[
            F.struct(F.lit(g).alias("grouping"), value(g).alias("value")) for g in groupings])))
    totals = {c: F.sum(F.rint(F.col(c) * 100).cast("long")) for c in MONEY if c in master.columns}
    totals |= {c: F.sum(c) for c in NUMBERS if c in master.columns}
    return keyed.groupBy("grouping", "value").agg(
        _rows().alias("n_rows"), *[total.alias(c) for c, total in totals.items()],
        *[F.count(c).alias(f"n_{c}") for c in totals])


def _totals(source: DataFrame, grouping: str) -> DataFrame:
    """The summary rows of one grouping, its non-null values in a column named after it."""
    rows = source if "grouping" in source.columns else summary(source, [grouping])
    return rows.filter((F.col("grouping") == grouping) & F.col("value").isNotNull()).withColumnRenamed(
        "value", grouping)


def _money(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)) / 100.0


def _mean(c: str) -> Column:
    return F.try_divide(F.col(c).cast("double"), F.col(f"n_{c}").cast("double")) / F.lit(
        100.0 if c in MONEY else 1.0)


# ---------------------------------------------------------------- exploratory reports

def readmit_by_dept(master: DataFrame) -> DataFrame:
    """30-day readmission rate (percent, 2 places) and labelled rows per department,
    highest unrounded rate first."""
    agg = _readmission(master)
    return (agg.orderBy(F.col("_rate").desc_nulls_last(), F.col("department"))
               .select("department", _r(F.col("_rate") * 100, 2).alias("readmit_rate"),
                       "n_claims"))


def _readmission(master: DataFrame) -> DataFrame:
    return _totals(master, "department").select(
        "department", _mean("readmit_30day").alias("_rate"), F.col("n_readmit_30day").alias("n_claims"))


def _payer_or_dept_money(master: DataFrame, key: str, collected_name: str) -> DataFrame:
    return _totals(master, key).select(
        key, _money("charge_amount").alias("total_charged"),
        _money("reimbursed_amt").alias(collected_name), _money("revenue_gap").alias("total_gap"),
        _r(_mean("collection_rate"), 2).alias("avg_collection"), F.col("n_rows").alias("n_claims"),
        _r(_mean("claim_denied"), 2).alias("denial_rate"), _mean("length_of_stay").alias("_avg_los"),
        _mean("payment_delay_days").alias("_avg_delay"))


def payer_revenue_summary(master: DataFrame) -> DataFrame:
    """Totals, average collection and denial rate per payer (payer ascending)."""
    agg = _payer_or_dept_money(master, "payer_type", "total_reimbursed")
    return (agg.select(
        "payer_type", "total_charged", "total_reimbursed", "total_gap", "avg_collection",
        "n_claims", "denial_rate",
        _r(F.col("avg_collection") * 100, 1).alias("avg_collection_pct"),
        _r(F.col("denial_rate") * 100, 1).alias("denial_rate_pct"))
        .orderBy("payer_type"))


def risk_factor_readmit(master: DataFrame) -> DataFrame:
    """Readmission percentage without and with each risk flag, and the relative lift."""
    rates = reduce(DataFrame.unionByName, (_totals(master, flag).select(
        F.lit(flag).alias("factor"), F.col(flag).alias("flag"), (_mean("readmit_30day") * 100).alias("pct"))
        for flag in RISK_FLAGS))
    named = rates.sparkSession.range(1).select(F.explode(F.lit(RISK_FLAGS)).alias("factor"))

    def rate(flag: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("flag") == str(flag), F.col("pct"))), F.lit(0.0))
    both = named.join(rates, "factor", "left").groupBy("factor").agg(rate(0).alias("a"), rate(1).alias("b"))
    return both.select("factor", _r("a", 2).alias("without"), _r("b", 2).alias("with"),
                       _r(lift_pct(F.col("a"), F.col("b")), 1).alias("lift_pct"))


def _filled_months(rows: DataFrame, date_col: str, sums: dict[str, Column],
                   by: tuple[str, ...] = ()) -> DataFrame:
    return resample_monthly(rows, date_col, sums, dict.fromkeys(sums, 0), by)


def _monthly_money(master: DataFrame) -> DataFrame:
    months = _totals(master, MONTH).withColumn(MONTH, F.col(MONTH).cast("date"))
    return _filled_months(months, MONTH, {
        "_charge_c": F.sum("charge_amount"), "_reimb_c": F.sum("reimbursed_amt"),
        "_gap_c": F.sum("revenue_gap")})


def monthly_revenue(master: DataFrame) -> DataFrame:
    """Charged, reimbursed and gap sums per admission month; empty months are 0."""
    m = _monthly_money(master)
    return (m.select(month_label("month_start").alias("month"),
                     (F.col("_charge_c") / 100.0).alias("charge_amount"),
                     (F.col("_reimb_c") / 100.0).alias("reimbursed_amt"),
                     (F.col("_gap_c") / 100.0).alias("revenue_gap"))
             .orderBy("month"))


def kpi_snapshot(master: DataFrame) -> DataFrame:
    """One row of headline figures."""
    # A summary of no rows has no row either, but the report does.
    one = _totals(master, EVERYTHING).agg(*[
        F.sum(c).alias(c) for c in ["n_rows", *MONEY, *NUMBERS, *[f"n_{c}" for c in MONEY + NUMBERS]]])
    patients = _totals(master, "patient_id").agg(_rows().alias("n")).select("n").scalar()
    return one.select(
        F.coalesce("n_rows", F.lit(0)).alias("total_claims"), patients.alias("unique_patients"),
        _money("charge_amount").alias("total_revenue_charged"),
        _money("reimbursed_amt").alias("total_revenue_collected"),
        _money("revenue_gap").alias("total_revenue_gap"),
        _r(_mean("collection_rate") * 100, 2).alias("collection_rate_pct"),
        _r(_mean("readmit_30day") * 100, 2).alias("readmit_rate_pct"),
        _r(_mean("claim_denied") * 100, 2).alias("denial_rate_pct"),
        _r(_mean("length_of_stay"), 2).alias("avg_length_of_stay"),
        _r(_mean("charge_amount"), 2).alias("avg_charge_per_claim"))


def top_departments_by_readmit(master: DataFrame, k: int = 3) -> DataFrame:
    """The k departments with the highest unrounded readmission rate; those without one last."""
    agg = _readmission(master)
    best = top_k(agg, "_rate", k, True, ["department"])
    return best.select(F.col("rank").cast("int"), "department",
                       _r(F.col("_rate") * 100, 2).alias("readmit_rate"), "n_claims")


def top_payers_by_gap(master: DataFrame, k: int = 3) -> DataFrame:
    """The k payers with the largest rounded revenue gap, with their denial percentage."""
    summary = payer_revenue_summary(master)
    best = top_k(summary, "total_gap", k, True, ["payer_type"])
    return best.select(F.col("rank").cast("int"), "payer_type", "total_gap", "denial_rate_pct")


# ---------------------------------------------------------------- revenue reports

def monthly_trend(master: DataFrame) -> DataFrame:
    """Monthly revenue plus the 3-month rolling mean and month-over-month growth of
    collections, both on the unrounded monthly sums."""
    m = _monthly_money(master).withColumn("_x", F.col("_reimb_c") / 100.0)
    return (m.select(
        month_label("month_start").alias("month"),
        (F.col("_charge_c") / 100.0).alias("charge_amount"),
        (F.col("_reimb_c") / 100.0).alias("reimbursed_amt"),
        (F.col("_gap_c") / 100.0).alias("revenue_gap"),
        (F.rint(rolling_mean("_reimb_c", ["month_start"], 3)) / 100.0).alias("rolling_avg_3m"),
        _r(growth_pct("_x", ["month_start"]), 2).alias("mom_growth_pct"))
        .orderBy("month"))


def revenue_by_dept(master: DataFrame) -> DataFrame:
    """Revenue, collection, denial and stay figures per department, largest charged first."""
    agg = _payer_or_dept_money(master, "department", "total_collected")
    return (agg.select(
        "department", "total_charged", "total_collected", "total_gap", "avg_collection",
        "n_claims", "denial_rate", _r(_r("_avg_los", 2), 1).alias("avg_los"),
        _r(F.col("avg_collection") * 100, 1).alias("avg_collection_pct"),
        _r(F.col("denial_rate") * 100, 1).alias("denial_rate_pct"))
        .transform(sort_by, "total_charged", True, ["department"]))


def payer_leakage(master: DataFrame) -> DataFrame:
    """Per payer revenue leakage, largest absolute gap first (not largest share)."""
    agg = _payer_or_dept_money(master, "payer_type", "total_collected")
    return (agg.select(
        "payer_type", "total_charged", "total_collected", "total_gap", "avg_collection",
        "n_claims", "denial_rate", _r("_avg_delay", 2).alias("avg_payment_delay"),
        _r(F.col("avg_collection") * 100, 1).alias("avg_collection_pct"),
        _r(F.col("denial_rate") * 100, 1).alias("denial_rate_pct"),
        _r(safe_ratio("total_gap", "total_charged") * 100, 1).alias("leakage_pct"))
        .transform(sort_by, "total_gap", True, ["payer_type"]))


def _denial_by(master: DataFrame, key: str) -> DataFrame:
    agg = _totals(master, key).select(key, F.col("claim_denied").alias("n_denied"),
                                      F.col("n_claim_denied").alias("n_claims"))
    rate = safe_ratio("n_denied", "n_claims")
    return (agg.select(key, rate.alias("denial_rate"), "n_denied", "n_claims",
                       _r(rate * 100, 2).alias("denial_rate_pct"))
               .orderBy(F.col("denial_rate").desc_nulls_last(), key))


def denial_by_dept(master: DataFrame) -> DataFrame:
    """Denial rate (unrounded), denied and claim counts per department, highest first."""
    return _denial_by(master, "department")


def denial_by_payer(master: DataFrame) -> DataFrame:
    """Denial rate (unrounded), denied and claim counts per payer, highest first."""
    return _denial_by(master, "payer_type")


def top_departments_by_denial(master: DataFrame, k: int = 3) -> DataFrame:
    """The k departments with the highest unrounded denial rate; those without one last."""
    best = top_k(_denial_by(master, "department"), "denial_rate", k, True, ["department"])
    return best.select(F.col("rank").cast("int"), "department", "denial_rate_pct")


def quarterly_trend(master: DataFrame) -> DataFrame:
    """Revenue per observed quarter; growth against the row four quarters earlier (a
    positional lag: a missing quarter shifts it)."""
    months = _totals(master, MONTH).groupBy(quarter_label(F.col(MONTH).cast("date")).alias("quarter")).agg(
        *[F.sum(c).alias(c) for c in (*MONEY, "n_rows")])
    agg = months.select("quarter", _money("charge_amount").alias("total_charged"),
                        _money("reimbursed_amt").alias("total_collected"),
                        _money("revenue_gap").alias("total_gap"), F.col("n_rows").alias("n_claims"))
    return (agg.withColumn("yoy_growth_pct",
                           _r(growth_pct("total_collected", ["quarter"], 4), 2))
               .orderBy("quarter"))


def revenue_by_cpt(master: DataFrame) -> DataFrame:
    """Revenue, collections, volume, mean charge and denial rate per procedure code."""
    agg = _totals(master, "cpt_code").select(
        "cpt_code", _money("charge_amount").alias("total_revenue"),
        _money("reimbursed_amt").alias("total_collected"), F.col("n_rows").alias("n_procedures"),
        _r(_mean("charge_amount"), 2).alias("avg_charge"), _r(_mean("claim_denied"), 2).alias("denial_rate"))
    return (agg.withColumn("denial_rate_pct", _r(F.col("denial_rate") * 100, 1))
               .transform(sort_by, "total_revenue", True, ["cpt_code"]))


def revenue_kpis(master: DataFrame) -> DataFrame:
    """One row of revenue headline figures; collection is a ratio of sums."""
    one = _totals(master, EVERYTHING).agg(*[
        F.sum(c).alias(c) for c in [*MONEY, *NUMBERS, *[f"n_{c}" for c in MONEY + NUMBERS]]])
    return one.select(
        _money("charge_amount").alias("total_charged"), _money("reimbursed_amt").alias("total_collected"),
        _money("revenue_gap").alias("total_gap"),
        _r(safe_ratio("reimbursed_amt", "charge_amount") * 100, 2).alias("overall_collection_pct"),
        _r(_mean("claim_denied") * 100, 2).alias("overall_denial_rate"),
        _r(_mean("payment_delay_days"), 1).alias("avg_payment_delay_days"),
        _money("write_off_amount").alias("total_write_offs"),
        _r(_mean("reimbursed_amt"), 2).alias("avg_revenue_per_claim"))


# ---------------------------------------------------------------- further breakdowns

def monthly_trend_by_payer(master: DataFrame) -> DataFrame:
    """Per payer monthly sums over the shared month span, with rolling mean and growth."""
    src = _non_null(master, "admission_date", "payer_type")
    m = _filled_months(src, "admission_date", {
        "_charge_c": F.sum(F.rint(F.col("charge_amount") * 100).cast("long")),
        "_reimb_c": F.sum(F.rint(F.col("reimbursed_amt") * 100).cast("long"))}, ("payer_type",))
    m = m.withColumn("_x", F.col("_reimb_c") / 100.0)
    return (m.select(
        "payer_type", month_label("month_start").alias("month"),
        (F.col("_charge_c") / 100.0).alias("charge_amount"),
        (F.col("_reimb_c") / 100.0).alias("reimbursed_amt"),
        (F.rint(rolling_mean("_reimb_c", ["month_start"], 3, ["payer_type"])) / 100.0
         ).alias("rolling_avg_3m"),
        _r(growth_pct("_x", ["month_start"], 1, ["payer_type"]), 2).alias("mom_growth_pct"))
        .orderBy("payer_type", "month"))


def quarterly_yoy_by_department(master: DataFrame) -> DataFrame:
    """Per department quarterly collections; growth against the same calendar quarter of
    the previous year (null when that quarter has no rows or collected 0)."""
    src = _non_null(master, "admission_date", "department")
    agg = src.groupBy("department", F.year("admission_date").alias("_y"),
                      F.quarter("admission_date").alias("_q")).agg(
        _r(money_sum("reimbursed_amt"), 2).alias("total_collected"),
        _rows().alias("n_claims"))
    prev = agg.select("department", (F.col("_y") + 1).alias("_y"), "_q",
                      F.col("total_collected").alias("_prev"))
    joined = agg.join(prev, ["department", "_y", "_q"], "left")
    growth = (safe_ratio("total_collected", "_prev") - 1.0) * 100.0
    return (joined.select(
        "department", F.concat(F.col("_y").cast("string"), F.lit("Q"),
                               F.col("_q").cast("string")).alias("quarter"),
        "total_collected", "n_claims", _r(growth, 2).alias("yoy_growth_pct"))
        .orderBy("department", "quarter"))


def payer_department_leakage(master: DataFrame) -> DataFrame:
    """Charged, gap, leakage share and volume for every payer and department pair."""
    agg = _non_null(master, "payer_type", "department").groupBy(
        "payer_type", "department").agg(
        _r(money_sum("charge_amount"), 2).alias("total_charged"),
        _r(money_sum("revenue_gap"), 2).alias("total_gap"),
        _rows().alias("n_claims"))
    return agg.withColumn("leakage_pct",
                          _r(safe_ratio("total_gap", "total_charged") * 100, 1))


def readmit_by_age_bmi(master: DataFrame) -> DataFrame:
    """Readmission rate for every age group and BMI category pair present."""
    agg = _non_null(master, "readmit_30day", "age_group", "bmi_category").groupBy(
        "age_group", "bmi_category").agg(
        _rows().alias("n_claims"), F.sum("readmit_30day").cast("long").alias("n_readmit"))
    return agg.withColumn("readmit_rate_pct",
                          _r(safe_ratio("n_readmit", "n_claims") * 100, 2))


def write_offs_by_status(master: DataFrame) -> DataFrame:
    """Rows, write-offs and charges per billing status; null status = claims not billed."""
    return master.groupBy("billing_status").agg(
        _rows().alias("n_rows"),
        _r(money_sum("write_off_amount"), 2).alias("total_write_off"),
        _r(money_sum("charge_amount"), 2).alias("total_charged"))


def payment_delay_by_payer_status(master: DataFrame) -> DataFrame:
    """Payment delay count, mean, exact median and maximum per payer and billing status.

    The median comes from :func:`exact_quantile`, so no group's delays are gathered in
    one task however many rows it holds.
    """
    src = _non_null(master, "payer_type", "payment_delay_days")
    stats = src.groupBy("payer_type", "billing_status").agg(
        _rows().alias("n"),
        _r(F.avg("payment_delay_days"), 2).alias("avg_delay"),
        F.max("payment_delay_days").cast("int").alias("max_delay"))
    med = exact_quantile(src, "payment_delay_days", 0.5, ["payer_type", "billing_status"],
                         out="median_delay").select(
        F.col("payer_type").alias("_p"), F.col("billing_status").alias("_s"), "median_delay")
    out = stats.join(med, (stats["payer_type"] == med["_p"])
                     & stats["billing_status"].eqNullSafe(med["_s"]))
    return out.select("payer_type", "billing_status", "n", "avg_delay",
                      F.col("median_delay").cast("double"), "max_delay")


def patient_claim_rollup(master: DataFrame) -> DataFrame:
    """Per patient row and distinct claim counts, money totals, readmissions and the
    first and last admissions."""
    return master.groupBy("patient_id").agg(
        _rows().alias("n_rows"),
        F.count_distinct("claim_id").alias("n_claims"),
        _r(money_sum("charge_amount"), 2).alias("total_charged"),
        _r(money_sum("reimbursed_amt"), 2).alias("total_collected"),
        _r(money_sum("revenue_gap"), 2).alias("total_gap"),
        F.coalesce(F.sum("readmit_30day"), F.lit(0)).cast("long").alias("n_readmit"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"))


def cpt_payer_collection(master: DataFrame) -> DataFrame:
    """Collection percentage as a ratio of sums for every procedure code and payer pair."""
    src = _non_null(master, "cpt_code", "payer_type")
    charged_c = F.sum(F.rint(F.col("charge_amount") * 100).cast("long"))
    collected_c = F.sum(F.rint(F.col("reimbursed_amt") * 100).cast("long"))
    return src.groupBy("cpt_code", "payer_type").agg(
        _r(money_sum("charge_amount"), 2).alias("total_charged"),
        _r(money_sum("reimbursed_amt"), 2).alias("total_collected"),
        _rows().alias("n_claims"),
        _r(safe_ratio(collected_c, charged_c) * 100, 2).alias("collection_pct"))


def monthly_denial_readmit_rates(master: DataFrame) -> DataFrame:
    """Claim volume and denial and readmission percentages for every month of the span."""
    m = resample_monthly(master, "admission_date", {
        "n_claims": _rows(),
        "_denial": F.avg("claim_denied"),
        "_readmit": F.avg("readmit_30day"),
    }, {"n_claims": 0})
    return (m.select(month_label("month_start").alias("month"),
                     F.col("n_claims").cast("long"),
                     _r(F.col("_denial") * 100, 2).alias("denial_rate_pct"),
                     _r(F.col("_readmit") * 100, 2).alias("readmit_rate_pct"))
             .orderBy("month"))


def risk_factor_lift_by_payer(master: DataFrame) -> DataFrame:
    """Readmission percentage without and with each risk flag, and lift, per payer."""
    lift = flag_lift(_non_null(master, "payer_type"), RISK_FLAGS, "readmit_30day",
                     by=["payer_type"])
    return lift.select("payer_type", "factor", _r("a", 2).alias("without"),
                       _r("b", 2).alias("with"), _r("lift", 1).alias("lift_pct"))


def late_claims_by_month(claims_clean: DataFrame, late_days: int = 90) -> DataFrame:
    """Per admission month, clean claims that arrived more than ``late_days`` days after
    discharge (or admission, when discharge is missing)."""
    src = _non_null(claims_clean, "admission_date")
    ref = F.coalesce(F.col("discharge_date"), F.col("admission_date"))
    late = F.datediff(F.to_date(F.col("received_at")), ref) > F.lit(late_days)
    agg = src.groupBy(month_label("admission_date").alias("month")).agg(
        _rows().alias("n_claims"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"))
    return agg.withColumn("late_pct", _r(safe_ratio("n_late", "n_claims") * 100, 2)) \
              .orderBy("month")


# ---------------------------------------------------------------- approximate reports

def approx_unique_patients_by_month(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct patients per admission month."""
    src = _non_null(master, "admission_date")
    return src.groupBy(month_label("admission_date").alias("month")).agg(
        _rows().alias("n_rows"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


def approx_charge_quantiles_by_cpt(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles (rank error at most n / accuracy) of charges per procedure code."""
    src = _non_null(master, "charge_amount")
    q = F.percentile_approx("charge_amount", [0.5, 0.9, 0.99], accuracy)
    agg = src.groupBy("cpt_code").agg(_rows().alias("n"), q.alias("_q"))
    return agg.select("cpt_code", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_median_payment_delay_by_payer(master: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Sketch median and 90th percentile of payment delays per payer."""
    src = _non_null(master, "payer_type", "payment_delay_days")
    q = F.percentile_approx(F.col("payment_delay_days").cast("double"), [0.5, 0.9], accuracy)
    agg = src.groupBy("payer_type").agg(_rows().alias("n"), q.alias("_q"))
    return agg.select("payer_type", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


EDA_GROUPINGS = ["department", "payer_type", *RISK_FLAGS, MONTH, "patient_id", EVERYTHING]
REVENUE_GROUPINGS = [MONTH, "department", "payer_type", "cpt_code", EVERYTHING]

EDA_REPORTS = {
    "readmit_by_dept": readmit_by_dept,
    "revenue_by_payer": payer_revenue_summary,
    "risk_factor_readmit": risk_factor_readmit,
    "monthly_revenue": monthly_revenue,
    "kpi_snapshot": kpi_snapshot,
}

REVENUE_REPORTS = {
    "monthly_trend": monthly_trend,
    "revenue_by_dept": revenue_by_dept,
    "revenue_by_payer": payer_leakage,
    "denial_by_dept": denial_by_dept,
    "denial_by_payer": denial_by_payer,
    "quarterly_trend": quarterly_trend,
    "revenue_by_cpt": revenue_by_cpt,
    "revenue_kpis": revenue_kpis,
}



# ---------------------------------------------------------------- added breakdowns

def denial_by_diagnosis(master: DataFrame) -> DataFrame:
    """Denials per primary diagnosis: labelled and denied claims, denial percentage, and the
    charges tied up in denied claims, largest denied charges first."""
    src = _non_null(master, "icd10_primary").withColumn("icd10_primary", strip_upper("icd10_primary"))
    denied = F.col("claim_denied") == 1
    agg = src.groupBy("icd10_primary").agg(
        F.count("claim_denied").alias("n_claims"),
        F.coalesce(F.sum("claim_denied"), F.lit(0)).cast("long").alias("n_denied"),
        _r(money_sum(F.when(denied, F.col("charge_amount"))), 2).alias("denied_charges"),
        _r(money_sum("charge_amount"), 2).alias("total_charged"))
    return (agg.withColumn("denial_rate_pct", _r(safe_ratio("n_denied", "n_claims") * 100, 2))
               .orderBy(F.col("denied_charges").desc(), "icd10_primary"))


def payer_insurance_mismatch(master: DataFrame) -> DataFrame:
    """Claims billed to a payer other than the patient's insurance on file, per
    (insurance, payer) pair: volume, charges, collections and collection percentage."""
    src = _non_null(master, "insurance_type", "payer_type").filter(
        F.col("insurance_type") != F.col("payer_type"))
    charged_c = F.sum(F.rint(F.col("charge_amount") * 100).cast("long"))
    collected_c = F.sum(F.rint(F.col("reimbursed_amt") * 100).cast("long"))
    agg = src.groupBy("insurance_type", "payer_type").agg(
        _rows().alias("n_claims"),
        _r(money_sum("charge_amount"), 2).alias("total_charged"),
        _r(money_sum("reimbursed_amt"), 2).alias("total_collected"),
        _r(safe_ratio(collected_c, charged_c) * 100, 2).alias("collection_pct"))
    return agg.orderBy(F.col("n_claims").desc(), "insurance_type", "payer_type")
