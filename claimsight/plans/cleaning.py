"""The claims cleaning job: audited cleaning of patients, claims and billing, and the master
analysis table that every report and model reads.

Rules, in order:

* patients: keep the first record (smallest ``load_seq``) per medical record number; ages
  that are null or outside 18-95 take the median of the valid ages, truncated; BMI is
  clamped to 15-60, nulls take the median of the clamped values, all rounded to 1 place;
  gender is stripped and upper-cased, M and F stay and the rest is ``Unknown``; a null
  state is ``Unknown``; registration dates are strict ``yyyy-MM-dd``; a risk flag and
  right-closed BMI and age bins are added.
* claims: keep the first record per claim id; drop claims whose patient is not a clean
  patient; parse dates strictly, swap inverted dates and recompute the stay (0-180 days);
  cap charges at their exact 99th percentile; cap reimbursements at the charge (a missing
  reimbursement takes the charge); fill a missing diagnosis with ``Z99.9``; add the revenue
  gap, the collection rate and calendar columns.
* billing: drop rows of claims that did not survive and floor payment delays at 0.

Every repair is counted for the audit log. Scalars such as medians and the percentile cap
are one-row aggregates attached as scalar subqueries, so no statistic passes through the
Python driver and the whole job stays one lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.dates import strict_date
from claimsight.functions.numeric import round_half_even
from claimsight.operators.cleaning import (
    bin_values, calendar_parts, cap_to_column, clip, duration_days, fill_constant,
    filter_cohort, flag_any, gap_and_ratio, keep_first, keep_first_of_many, normalize_category,
    null_outside_range, outside_range, project, swap_inverted, zscore_flag)
from claimsight.operators.joins import (attach_detail, collect_details, enrich, find_orphans,
                                        hot_key_values, keep_enriched, keep_referenced,
                                        sort_partitions)
from claimsight.operators.ranking import exact_quantile
from claimsight.sources.schemas import (BILLING_CLEAN_COLUMNS, CLAIMS_CLEAN_COLUMNS,
                                        MASTER_COLUMNS, PATIENT_ATTRIBUTES,
                                        PATIENTS_CLEAN_COLUMNS)
from claimsight.session import materialize
from claimsight.sources.tables import raw_version, read_parquet, read_raw_tables, write_table

# Cleaning thresholds.
AGE_MIN, AGE_MAX = 18, 95
BMI_MIN, BMI_MAX = 15.0, 60.0
LOS_MAX = 180
CHARGE_ZSCORE = 4.0
CHARGE_CAP_QUANTILE = 0.99
MISSING_DIAGNOSIS = "Z99.9"
UNKNOWN = "Unknown"

# Right-closed bins: (edge[i], edge[i+1]] gets label i.
BMI_EDGES = [0.0, 18.5, 25.0, 30.0, 100.0]
BMI_LABELS = ["Underweight", "Normal", "Overweight", "Obese"]
AGE_EDGES = [17, 30, 45, 60, 75, 96]
AGE_LABELS = ["18-30", "31-45", "46-60", "61-75", "76+"]

GENDER_CODES = {"M": "M", "F": "F"}



def _rows() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- patients

def patients_dedup(raw: DataFrame) -> DataFrame:
    """First record per mrn in landing order; all null mrns form one group."""
    return keep_first(raw, ["mrn"], ["load_seq"])


def imputation_medians(dedup: DataFrame) -> DataFrame:
    """One row: the age and BMI medians the patient cleaning fills with, and fill counts.

    Both medians are exact (the mean of the two middle values when the count is even). The
    BMI median comes from :func:`exact_quantile`, which never gathers a column's values in
    one task.
    """
    bmis = dedup.select(clip("bmi", BMI_MIN, BMI_MAX).alias("v"))
    bmi_median = exact_quantile(bmis, "v", 0.5).select("quantile").scalar()
    # Valid ages are whole years in 18-95, so the exact median's buffer holds at most 78
    # distinct values however many patients there are.
    counts = dedup.agg(
        F.median(null_outside_range("age", AGE_MIN, AGE_MAX)).alias("_age_median"),
        F.count_if(outside_range("age", AGE_MIN, AGE_MAX)).alias("n_age_filled"),
        F.count_if(F.col("bmi").isNull()).alias("n_bmi_filled"))
    age_median = F.col("_age_median")
    return counts.select(age_median.cast("double").alias("age_median"),
                         age_median.cast("int").alias("age_fill"), "n_age_filled",
                         bmi_median.cast("double").alias("bmi_median"), "n_bmi_filled")


def clean_patients_from_dedup(dedup: DataFrame) -> DataFrame:
    medians = imputation_medians(dedup).select(
        F.struct("age_fill", "bmi_median").alias("m")).scalar()
    age = F.coalesce(null_outside_range("age", AGE_MIN, AGE_MAX), medians["age_fill"])
    bmi = round_half_even(F.coalesce(clip("bmi", BMI_MIN, BMI_MAX), medians["bmi_median"]), 1)
    out = dedup.withColumns({
        "age": age.cast("int"),
        "bmi": bmi,
        "gender": normalize_category("gender", GENDER_CODES, UNKNOWN),
        "state": F.coalesce(F.col("state"), F.lit(UNKNOWN)),
        "registration_date": strict_date("registration_date"),
    })
    out = out.withColumn("is_high_risk", flag_any([
        F.col("has_diabetes") == 1, F.col("has_hypertension") == 1,
        F.col("is_smoker") == 1, F.col("age") >= 65]))
    out = out.withColumns({
        "bmi_category": bin_values("bmi", BMI_EDGES, BMI_LABELS),
        "age_group": bin_values("age", AGE_EDGES, AGE_LABELS),
    })
    return out.select(*PATIENTS_CLEAN_COLUMNS)


def clean_patients(raw: DataFrame) -> DataFrame:
    """Cleaned patients, one row per mrn."""
    return clean_patients_from_dedup(patients_dedup(raw))


# ---------------------------------------------------------------- claims

def claims_dedup(raw: DataFrame) -> DataFrame:
    """First record per claim_id in landing order."""
    return keep_first(raw, ["claim_id"], ["load_seq"])


def charge_population(kept: DataFrame) -> DataFrame:
    """Non-null charges of the deduplicated, non-orphan claims, before any capping."""
    return kept.select("claim_id", "charge_amount").filter(F.col("charge_amount").isNotNull())


def charge_moments(kept: DataFrame) -> DataFrame:
    """One row: mean and sample standard deviation of the charges."""
    pop = charge_population(kept)
    return pop.agg(F.avg("charge_amount").alias("mean"),
                   F.stddev_samp("charge_amount").alias("std"))


def charge_cap(kept: DataFrame) -> DataFrame:
    """One row: n charges, their exact 0.99 quantile and how many lie strictly above it."""
    pop = charge_population(kept)
    p99 = exact_quantile(pop, "charge_amount", CHARGE_CAP_QUANTILE, out="p99").select(
        "p99").scalar()
    return pop.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("charge_amount") > p99).alias("n_capped")).select(
        "n", p99.alias("p99"), "n_capped")


def parse_and_repair_dates(df: DataFrame) -> DataFrame:
    """Strict dates, inverted dates swapped, stay recomputed from the repaired dates."""
    parsed = df.withColumns({"admission_date": strict_date("admission_date"),
                             "discharge_date": strict_date("discharge_date")})
    swapped = swap_inverted(parsed, "admission_date", "discharge_date")
    return swapped.withColumn(
        "length_of_stay",
        duration_days("admission_date", "discharge_date", LOS_MAX).cast("int"))


def repair_claims(kept: DataFrame, p99: Column) -> DataFrame:
    """The claim rules after deduplication and orphan removal; other columns stay as they are."""
    repaired = parse_and_repair_dates(kept)
    capped = repaired.withColumn(
        "charge_amount", round_half_even(clip("charge_amount", hi=p99), 2))
    capped = capped.withColumn("reimbursed_amt",
                               cap_to_column("reimbursed_amt", "charge_amount"))
    capped = fill_constant(capped, {"icd10_primary": MISSING_DIAGNOSIS})
    capped = gap_and_ratio(capped, "charge_amount", "reimbursed_amt")
    return calendar_parts(capped, "admission_date", "admission")


def clean_claims_from_kept(kept: DataFrame) -> DataFrame:
    """Claims cleaning after deduplication and orphan removal."""
    p99 = charge_cap(kept).select("p99").scalar()
    return repair_claims(kept, p99).select(*CLAIMS_CLEAN_COLUMNS)


def clean_claims(raw: DataFrame, patients_clean: DataFrame) -> DataFrame:
    """Cleaned claims: deduplicated, non-orphan, repaired and capped."""
    kept = keep_referenced(claims_dedup(raw), patients_clean, "patient_id")
    return clean_claims_from_kept(kept)


# ---------------------------------------------------------------- billing

def clean_billing(raw: DataFrame, claims_clean: DataFrame,
                  split_hot: bool = False, hot: list | None = None) -> DataFrame:
    """Billing rows of surviving claims (never deduplicated), delays floored at 0."""
    kept = keep_referenced(raw, claims_clean, "claim_id", split_hot=split_hot, hot=hot)
    return repair_billing(kept).select(*BILLING_CLEAN_COLUMNS)


def repair_billing(kept: DataFrame) -> DataFrame:
    return kept.withColumn("payment_delay_days", clip("payment_delay_days", lo=0.0).cast("int"))


# ---------------------------------------------------------------- master

def patients_by_id(patients_clean: DataFrame) -> DataFrame:
    """One cleaned patient per patient_id (smallest load_seq), so no claim is multiplied."""
    return keep_first(patients_clean, ["patient_id"], ["load_seq"])


def build_master(claims_clean: DataFrame, patients_clean: DataFrame,
                 billing_clean: DataFrame, split_hot: bool = False,
                 hot_patients: list | None = None, hot_claims: list | None = None,
                 dedupe_billing: bool = False) -> DataFrame:
    """Clean claims, plus patient attributes, plus every billing row of the claim.

    Billing is not deduplicated, so a claim whose record was copied before billing was
    generated appears once per billing row and counts that many times in every total.
    ``dedupe_billing=True`` keeps only each claim's first billing row instead.
    """
    if dedupe_billing:
        billing_clean = keep_first(billing_clean, ["claim_id"], ["load_seq"])
    claims = claims_clean.drop("received_at", "load_seq")
    with_patient = enrich(claims, patients_by_id(patients_clean), "patient_id",
                          PATIENT_ATTRIBUTES, split_hot=split_hot, hot=hot_patients)
    billing = billing_clean.withColumnRenamed("load_seq", "billing_row_id")
    master = attach_detail(with_patient, billing, "claim_id", split_hot=split_hot,
                           hot=hot_claims)
    return master.select(*MASTER_COLUMNS)


# ---------------------------------------------------------------- the whole job

class Cleaning:
    """Every stage of one cleaning run over three raw tables.

    Claims meet their patients and billing rows once, in one table that is written to the
    session's checkpoint folder (see :attr:`matched`). Clean claims, clean billing and master
    are scans of it, each written the first time it is needed. So no later step shuffles
    claims again, plans stay small (a written table is a leaf), and the tables survive the
    loss of executors.
    Use :func:`cleaning_for` to share one run among several reports over the same folder.
    """

    def __init__(self, patients_raw: DataFrame, claims_raw: DataFrame,
                 billing_raw: DataFrame, materialize_stages: bool = True,
                 output_dir: str | None = None):
        self.patients_raw = patients_raw
        self.claims_raw = claims_raw
        self.billing_raw = billing_raw
        self._materialize = materialize_stages or output_dir is not None
        self._output_dir = output_dir

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, materialize_stages: bool = True,
                    output_dir: str | None = None) -> "Cleaning":
        t = read_raw_tables(spark, root)
        return cls(t["patients"], t["claims"], t["billing"], materialize_stages, output_dir)

    def _stage(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Materialize a stage. Output stages of a job with an output folder are written as
        its tables; other stages that later steps reuse go to the checkpoint folder.
        Deduplicated claims stay lazy: only the matched claims and audit counts read them."""
        if self._output_dir is not None and output is not None:
            path = f"{self._output_dir.rstrip('/')}/{output}"
            # master is partitioned by admission year, so year-bounded reports prune files.
            write_table(df, path, ["admission_year"] if output == "master" else None)
            return read_parquet(df.sparkSession, path).select(*df.columns)
        return materialize(df, output or "stage") if self._materialize else df

    @cached_property
    def patients_dedup(self) -> DataFrame:
        if not self._materialize:
            return patients_dedup(self.patients_raw)
        return keep_first_of_many(self.patients_raw, "mrn", "load_seq",
                                  hot_key_values(self.patients_raw, "mrn"),
                                  sort_partitions(self.patients_raw))

    @cached_property
    def patients(self) -> DataFrame:
        return self._stage(clean_patients_from_dedup(self.patients_dedup), "patients_clean")

    @cached_property
    def claims_dedup(self) -> DataFrame:
        if not self._materialize:
            return claims_dedup(self.claims_raw)
        return keep_first_of_many(self.claims_raw, "claim_id", "load_seq",
                                  hot_key_values(self.claims_raw, "claim_id"), self._claim_parts)

    @cached_property
    def _claim_parts(self) -> int:
        """Partitions by claim id, the same for claims and billing rows, so that they meet as dealt."""
        return sort_partitions(self.claims_raw)

    @cached_property
    def hot_patients(self) -> list:
        """Patient ids carrying a large share of claims (at most a few hundred values)."""
        return hot_key_values(self.claims_raw, "patient_id") if self._materialize else []

    @cached_property
    def hot_claims(self) -> list:
        """Claim ids carrying a large share of billing rows."""
        return hot_key_values(self.billing_raw, "claim_id") if self._materialize else []

    @cached_property
    def matched(self) -> DataFrame:
        """Deduplicated claims of clean patients, before any repair, each with its patient's
        attributes and an array ``bills`` of its billing rows. Billing rows of the few claims in
        ``hot_claims`` are left out, as they could be too many for one row."""
        bills = collect_details(self.billing_raw, "claim_id", "bills", self.hot_claims, self._claim_parts)
        return self._stage(keep_enriched(
            self.claims_dedup.join(bills, "claim_id", "left"), patients_by_id(self.patients),
            "patient_id", PATIENT_ATTRIBUTES, hot=self.hot_patients))

    @cached_property
    def claims_kept(self) -> DataFrame:
        """Deduplicated claims of clean patients, before any repair: the input of the claim
        rules and of every claim audit count."""
        return self.matched.select(*self.claims_raw.columns)

    @cached_property
    def _charge_cap(self) -> Column:
        return self._stage(charge_cap(self.claims_kept)).select("p99").scalar()

    @cached_property
    def claims(self) -> DataFrame:
        return self._stage(self.claim_rows(), "claims_clean")

    @cached_property
    def billing(self) -> DataFrame:
        return self._stage(self.billing_rows(), "billing_clean")

    @cached_property
    def master(self) -> DataFrame:
        return self._stage(self.master_rows(), "master")

    # -- the same tables as scans of the matched claims, for jobs that write them elsewhere

    def claims_with_patients(self) -> DataFrame:
        """Clean claims with their patient's attributes and the array ``bills``."""
        return repair_claims(self.matched, self._charge_cap)

    def claim_rows(self) -> DataFrame:
        return self.claims_with_patients().select(*CLAIMS_CLEAN_COLUMNS)

    def billing_rows(self) -> DataFrame:
        kept = self.matched.select("claim_id", F.inline("bills"))
        if self.hot_claims:
            many = self.billing_raw.filter(F.col("claim_id").isin(self.hot_claims))
            kept = kept.unionByName(keep_referenced(many, self.matched, "claim_id", split_hot=True,
                                                    hot=self.hot_claims))
        return repair_billing(kept).select(*BILLING_CLEAN_COLUMNS)

    def master_rows(self) -> DataFrame:
        claims = self.claims_with_patients().drop("received_at", "load_seq")
        is_hot = F.coalesce(F.col("claim_id").isin(self.hot_claims), F.lit(False))
        rows = claims.filter(~is_hot).select(
            *[c for c in claims.columns if c != "bills"], F.inline_outer("bills"))
        if self.hot_claims:
            rows = rows.unionByName(attach_detail(
                claims.filter(is_hot).drop("bills"), self.billing_raw.filter(is_hot), "claim_id",
                split_hot=True, hot=self.hot_claims))
        return repair_billing(rows).withColumnRenamed("load_seq", "billing_row_id").select(*MASTER_COLUMNS)

    def claim_summary(self) -> DataFrame:
        """One row per clean claim, with its patient's age and risk and its number of clean
        billing rows. All of it lies in the matched claims, but for the billing rows of the few
        ``hot_claims``, which are counted."""
        n = F.when(F.col("bills").isNotNull(), F.size("bills").cast("long"))
        claims = self.claims_with_patients()
        if self.hot_claims:
            many = self.billing_raw.filter(F.col("claim_id").isin(self.hot_claims)).groupBy(
                "claim_id").agg(_rows().alias("_many"))
            claims, n = claims.join(F.broadcast(many), "claim_id", "left"), F.coalesce(n, "_many")
        return claims.select(*[c for c in CLAIMS_CLEAN_COLUMNS if c not in ("received_at", "load_seq")],
                             "age", "is_high_risk", F.coalesce(n, F.lit(0)).alias("n_billing_rows"))

    # -- audit views

    def orphan_claims(self) -> DataFrame:
        return find_orphans(self.claims_dedup, self.patients, "patient_id", split_hot=True,
                            hot=self.hot_patients).select(
            "claim_id", "patient_id", "load_seq")

    def orphan_billing(self) -> DataFrame:
        return find_orphans(self.billing_raw, self.claims, "claim_id", split_hot=True,
                            hot=self.hot_claims).select(
            "load_seq", "claim_id", "billing_status")

    def quality_log(self) -> DataFrame:
        return quality_log(self)

    def run_stats(self) -> DataFrame:
        return cleaning_run_stats(self.patients, self.claims, self.master)


_RUNS: dict[tuple[str, str], tuple[tuple, Cleaning]] = {}


def cleaning_for(spark: SparkSession, root: str) -> Cleaning:
    """The materialized cleaning run of the raw tables under ``root``, shared by every report in
    this Spark application until a raw table gets another delivery."""
    key, version = (spark.sparkContext.applicationId, root), raw_version(root)
    known = _RUNS.get(key)
    if known is None or known[0] != version:
        _RUNS[key] = known = (version, Cleaning.from_folder(spark, root))
    return known[1]


def _final_rows(n: Column) -> Column:
    return F.concat(F.lit("Final: "), F.format_number(n, 0), F.lit(" rows"))


def _one_row(df: DataFrame) -> Column:
    """A one-row aggregate as a single scalar subquery holding all of its columns."""
    return df.select(F.struct(*df.columns).alias("s")).scalar()


def quality_log(run: Cleaning) -> DataFrame:
    """The 13-row audit of one cleaning run, in a fixed order; zero counts are kept.

    Counts come from five one-row aggregates (raw patients, deduplicated patients, raw and
    deduplicated claims, kept claims, orphan billing), each a single scalar subquery.
    """
    p_raw = _one_row(run.patients_raw.agg(_rows().alias("n")))
    p = _one_row(run.patients_dedup.agg(
        _rows().alias("dedup"),
        F.count_if(outside_range("age", AGE_MIN, AGE_MAX)).alias("bad_age"),
        F.count_if((F.col("bmi") < BMI_MIN) | (F.col("bmi") > BMI_MAX)).alias("bad_bmi"),
        F.count_if(F.col("bmi").isNull()).alias("null_bmi"),
        F.count_if(F.col("state").isNull()).alias("null_state"),
    ))
    c_raw = _one_row(run.claims_raw.agg(_rows().alias("n")))
    c_dedup = _one_row(run.claims_dedup.agg(_rows().alias("n")))
    moments = _one_row(charge_moments(run.claims_kept))
    p99 = charge_cap(run.claims_kept).select("p99").scalar()
    c = _one_row(run.claims_kept.agg(
        _rows().alias("kept"),
        F.count_if(F.coalesce(strict_date("discharge_date") < strict_date("admission_date"),
                              F.lit(False))).alias("inverted"),
        F.count_if(zscore_flag("charge_amount", moments["mean"], moments["std"],
                               CHARGE_ZSCORE)).alias("z_outliers"),
        F.count_if(F.coalesce(F.col("reimbursed_amt")
                              > round_half_even(clip("charge_amount", hi=p99), 2),
                              F.lit(False))).alias("reimb_over"),
    ))
    b_orphans = _one_row(run.orphan_billing().agg(
        _rows().alias("n")))

    rows = [
        (1, "patients", "Duplicate MRN", p_raw["n"] - p["dedup"], F.lit("Keep first, drop rest")),
        (2, "patients", f"Age outside [{AGE_MIN},{AGE_MAX}]", p["bad_age"],
         F.lit("Set to NaN, impute with median")),
        (3, "patients", f"BMI outside [{BMI_MIN},{BMI_MAX}]", p["bad_bmi"],
         F.lit("Cap to valid range")),
        (4, "patients", "Null BMI", p["null_bmi"], F.lit("Impute with median")),
        (5, "patients", "Null state", p["null_state"], F.lit("Fill with Unknown")),
        (6, "patients", "Total removed (dedup)", p_raw["n"] - p["dedup"],
         _final_rows(p["dedup"])),
        (7, "claims", "Duplicate claim_id", c_raw["n"] - c_dedup["n"], F.lit("Keep first")),
        (8, "claims", "No matching patient", c_dedup["n"] - c["kept"], F.lit("Drop rows")),
        (9, "claims", "Discharge before admission", c["inverted"], F.lit("Swap dates")),
        (10, "claims", f"Charge outliers z>{CHARGE_ZSCORE}", c["z_outliers"],
         F.lit("Cap to 99th percentile")),
        (11, "claims", "Reimbursement > charge", c["reimb_over"],
         F.lit("Cap to charge amount")),
        (12, "claims", "Total removed", c_raw["n"] - c["kept"], _final_rows(c["kept"])),
        (13, "billing", "No matching claim", b_orphans["n"], F.lit("Drop rows")),
    ]
    spark = run.patients_raw.sparkSession
    steps = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(step).cast("int").alias("step"), F.lit(table).alias("table"),
                 F.lit(check).alias("check"), n.cast("long").alias("n_affected"),
                 action.alias("action"))
        for step, table, check, n, action in rows])).alias("r"))
    return steps.select("r.*")


def cleaning_run_stats(patients_clean: DataFrame, claims_clean: DataFrame,
                       master: DataFrame) -> DataFrame:
    """One row: clean counts, admission range, mean charge and headline rates (1 place)."""
    m = master.agg(
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        round_half_even(F.avg("charge_amount"), 2).alias("avg_charge"),
        round_half_even(F.avg("collection_rate") * 100, 1).alias("collection_rate_pct"),
        round_half_even(F.avg("readmit_30day") * 100, 1).alias("readmit_rate_pct"),
        round_half_even(F.avg("claim_denied") * 100, 1).alias("denial_rate_pct"),
    )
    n_p = patients_clean.agg(_rows().alias("n")).select("n").scalar()
    n_c = claims_clean.agg(_rows().alias("n")).select("n").scalar()
    return m.select(n_p.alias("total_patients"), n_c.alias("total_claims"), "*")


# ---------------------------------------------------------------- audit detail views

def charge_zscore_outliers(kept: DataFrame) -> DataFrame:
    """Claims whose raw charge lies more than 4 sample standard deviations from the mean."""
    pop = charge_population(kept)
    m = charge_moments(kept).select(F.struct("mean", "std").alias("m")).scalar()
    z = F.abs(F.col("charge_amount") - m["mean"]) / F.when(m["std"] != 0, m["std"])
    return (pop.withColumn("z", z).filter(F.col("z") > F.lit(CHARGE_ZSCORE))
               .select("claim_id", "charge_amount", "z"))


def date_inversion_repairs(kept: DataFrame) -> DataFrame:
    """Claims whose discharge preceded admission, with swapped dates and recomputed stay."""
    flagged = kept.withColumn(
        "_inverted", F.coalesce(strict_date("discharge_date") < strict_date("admission_date"),
                                F.lit(False))).filter("_inverted")
    repaired = parse_and_repair_dates(flagged.withColumn("submitted_stay",
                                                         F.col("length_of_stay")))
    return repaired.select("claim_id", "admission_date", "discharge_date", "length_of_stay",
                           "submitted_stay")


def unparseable_dates(patients_raw: DataFrame, claims_raw: DataFrame) -> DataFrame:
    """Every non-null raw date text that is not a real ``yyyy-MM-dd`` day, with its row.

    Each table is scanned once; a claim's two date fields are unpivoted in the scan.
    """
    def fields(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                             F.col(c).alias("raw_value")) for c in cols]))
        return (df.select(F.lit(table).alias("source_table"), "load_seq", pairs.alias("f"))
                  .select("source_table", "f.column", "load_seq", "f.raw_value"))
    values = (fields(patients_raw, "patients", ["registration_date"])
              .unionByName(fields(claims_raw, "claims", ["admission_date", "discharge_date"])))
    v = F.col("raw_value")
    return values.filter(v.isNotNull() & strict_date(v).isNull())


def high_risk_cohort(patients_clean: DataFrame) -> DataFrame:
    """Clean patients with diabetes or hypertension."""
    return project(filter_cohort(patients_clean, ["has_diabetes", "has_hypertension"]), [
        "patient_id", "mrn", "age", "has_diabetes", "has_hypertension", "load_seq"])


__all__ = [
    "Cleaning", "cleaning_for", "build_master", "charge_cap", "charge_zscore_outliers",
    "clean_billing", "clean_claims", "clean_patients", "cleaning_run_stats",
    "date_inversion_repairs", "high_risk_cohort", "imputation_medians", "quality_log",
    "unparseable_dates",
]
