"""Entry points over a folder of raw landing tables: ``f(spark, root) -> DataFrame``.

``root`` holds ``patients``, ``claims`` and ``billing`` as Parquet. Reports over the
cleaned data share one materialized cleaning run per folder and application (see
:func:`claimsight.plans.cleaning.cleaning_for`), so asking for several reports cleans the
raw tables once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import defects
from claimsight.plans import cleaning as C
from claimsight.plans import (dashboard, data_checks, episodes, evaluation, features, forecast, jobs,
                              models, receivables, reports, research_export, risk_adjustment, stress)
from claimsight.sources.schemas import RAW_SCHEMAS
from claimsight.sources.tables import raw_files, read_parquet, read_raw, write_records, write_table
from claimsight.streaming import landing

SEED = 42


def _master(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).master


# ---------------------------------------------------------------- cleaning and audit

def patients_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).patients


def claims_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).claims


def billing_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).billing


def master_build(spark: SparkSession, root: str) -> DataFrame:
    return _master(spark, root)


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).orphan_claims()


def orphan_billing(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).orphan_billing()


def charge_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return C.charge_zscore_outliers(C.cleaning_for(spark, root).claims_kept)


def charge_p99_cap(spark: SparkSession, root: str) -> DataFrame:
    return C.charge_cap(C.cleaning_for(spark, root).claims_kept)


def date_inversion_repairs(spark: SparkSession, root: str) -> DataFrame:
    return C.date_inversion_repairs(C.cleaning_for(spark, root).claims_kept)


def unparseable_dates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the raw date texts that are no real days to a quarantine table, and return it."""
    out = out_root or jobs.default_output_dir(spark, root, "quarantine")
    invalid = C.unparseable_dates(read_raw(spark, root, "patients"), read_raw(spark, root, "claims"))
    invalid.write.mode("overwrite").parquet(f"{out}/unparseable_dates")
    return spark.read.schema(invalid.schema).parquet(f"{out}/unparseable_dates")


def median_imputation_values(spark: SparkSession, root: str) -> DataFrame:
    return C.imputation_medians(C.cleaning_for(spark, root).patients_dedup)


def high_risk_cohort(spark: SparkSession, root: str) -> DataFrame:
    return C.high_risk_cohort(C.cleaning_for(spark, root).patients)


def quality_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).quality_log()


def cleaning_run_stats(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_for(spark, root).run_stats()


def raw_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, distinct values and distribution of every column of the raw tables."""
    return reduce(DataFrame.unionByName, (data_checks.profile(read_raw(spark, root, name), name)
                                          for name in RAW_SCHEMAS))


def mrn_dedup_losses(spark: SparkSession, root: str) -> DataFrame:
    run = C.cleaning_for(spark, root)
    return data_checks.dedup_losses(run.patients_raw, run.patients_dedup, run.claims_dedup)


def visit_based_readmissions(spark: SparkSession, root: str) -> DataFrame:
    return data_checks.visit_readmissions(C.cleaning_for(spark, root).claims)


# ---------------------------------------------------------------- jobs with outputs

def claims_cleaning_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = out_root or jobs.default_output_dir(spark, root, "cleaning")
    return jobs.run_cleaning(spark, root, out)


def eda_report_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = out_root or jobs.default_output_dir(spark, root, "eda")
    return jobs.run_eda_reports(spark, _master(spark, root), out)


def revenue_report_run(spark: SparkSession, root: str,
                       out_root: str | None = None) -> DataFrame:
    out = out_root or jobs.default_output_dir(spark, root, "revenue")
    return jobs.run_revenue_reports(spark, _master(spark, root), out)


# ---------------------------------------------------------------- reports over master

def readmit_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmit_by_dept(_master(spark, root))


def payer_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_revenue_summary(_master(spark, root))


def risk_factor_readmit(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_factor_readmit(_master(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_master(spark, root))


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_snapshot(_master(spark, root))


def top_departments_by_readmit(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_departments_by_readmit(_master(spark, root))


def top_payers_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_payers_by_gap(_master(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_master(spark, root))


def revenue_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_dept(_master(spark, root))


def payer_leakage(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_leakage(_master(spark, root))


def denial_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_by_dept(_master(spark, root))


def denial_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_by_payer(_master(spark, root))


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_trend(_master(spark, root))


def revenue_by_cpt(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_cpt(_master(spark, root))


def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_kpis(_master(spark, root))


def top_departments_by_denial(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_departments_by_denial(_master(spark, root))


def monthly_trend_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend_by_payer(_master(spark, root))


def quarterly_yoy_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_yoy_by_department(_master(spark, root))


def payer_department_leakage(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_department_leakage(_master(spark, root))


def readmit_by_age_bmi(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmit_by_age_bmi(_master(spark, root))


def write_offs_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.write_offs_by_status(_master(spark, root))


def payment_delay_by_payer_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_delay_by_payer_status(_master(spark, root))


def patient_claim_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_claim_rollup(_master(spark, root))


def cpt_payer_collection(spark: SparkSession, root: str) -> DataFrame:
    return reports.cpt_payer_collection(_master(spark, root))


def monthly_denial_readmit_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_denial_readmit_rates(_master(spark, root))


def risk_factor_lift_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_factor_lift_by_payer(_master(spark, root))


def late_claims_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_claims_by_month(C.cleaning_for(spark, root).claims)


def approx_unique_patients_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_unique_patients_by_month(_master(spark, root))


def approx_charge_quantiles_by_cpt(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_charge_quantiles_by_cpt(_master(spark, root))


def approx_median_payment_delay_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_median_payment_delay_by_payer(_master(spark, root))


# ---------------------------------------------------------------- defect injection and sampling

def inject_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Blank 4% of raw claim diagnoses at random."""
    raw = read_raw(spark, root, "claims")
    return defects.inject_nulls(raw, "icd10_primary", 0.04, "load_seq", SEED).select(
        "load_seq", "icd10_primary", "nulled")


def inject_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Append exact copies of 80 distinct raw claim records."""
    raw = read_raw(spark, root, "claims")
    return defects.inject_duplicates(raw, 80, "load_seq", SEED).select(
        "load_seq", "claim_id", "charge_amount", "is_copy")


def inject_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Multiply 30 raw charges by 8."""
    raw = read_raw(spark, root, "claims")
    return defects.inject_outliers(raw, "charge_amount", 30, 8.0, "load_seq", SEED).select(
        "load_seq", "charge_amount", "outlier")


def inject_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite 10 raw patient ages with sentinel codes."""
    raw = read_raw(spark, root, "patients")
    return defects.inject_sentinels(raw, "age", 10, [-1, 0, 150, 999], "load_seq",
                                    SEED).select("load_seq", "age", "sentinel")


def inject_date_inversions(spark: SparkSession, root: str) -> DataFrame:
    """Move 15 raw discharge dates 1 to 5 days before admission."""
    raw = read_raw(spark, root, "claims")
    return defects.inject_date_inversions(raw, "admission_date", "discharge_date", 15,
                                          "load_seq", SEED).select(
        "load_seq", "admission_date", "discharge_date", "inverted")


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    """Seeded permutation of the raw patient records."""
    raw = read_raw(spark, root, "patients")
    return defects.shuffle_rows(raw.select("load_seq"), "load_seq", SEED).select(
        F.col("position").cast("long"), "load_seq")


def weighted_patient_sample(spark: SparkSession, root: str) -> DataFrame:
    """One draw of a clean patient per raw claim record, chronic patients weighted 4x."""
    patients = C.cleaning_for(spark, root).patients
    chronic = (F.coalesce(F.col("has_diabetes") == 1, F.lit(False))
               | F.coalesce(F.col("has_hypertension") == 1, F.lit(False)))
    n = read_raw(spark, root, "claims").count()
    return defects.sample_weighted(patients, "patient_id",
                                   F.when(chronic, F.lit(4)).otherwise(F.lit(1)), n, SEED)


def defect_injection_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Plant known defects in clean claims, clean again and compare with the audit."""
    run = C.cleaning_for(spark, root)
    return stress.defect_roundtrip(run.claims, run.patients, seed=SEED)


# ---------------------------------------------------------------- readmission modelling

def _models(spark: SparkSession, root: str) -> models.ModelRun:
    return models.model_run_for(spark, root, _master(spark, root))


def readmission_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors and labels of the labelled master rows."""
    return _models(spark, root).table.rows


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).split.select("claim_id", "billing_row_id", "label", "is_test")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    keys = _models(spark, root).table.rows.select("claim_id", "billing_row_id", "label")
    return features.stratified_folds(keys, 5, SEED)


def class_balance_weights(spark: SparkSession, root: str) -> DataFrame:
    return features.balance_weights(_models(spark, root).table.rows)


def feature_standardization_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _models(spark, root).table
    return features.standardization_stats(t.rows, t.names).select(
        F.col("index").cast("int"), "feature", "mean", "std", "scale")


def _length_of_stay_score(spark: SparkSession, root: str) -> DataFrame:
    return _master(spark, root).filter(F.col("readmit_30day").isNotNull()
                                       & F.col("length_of_stay").isNotNull())


def roc_auc_of_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of length of stay as a readmission score."""
    return evaluation.roc_auc(_length_of_stay_score(spark, root), "length_of_stay",
                              "readmit_30day")


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of length of stay as a readmission score, every tenth kept."""
    return evaluation.roc_curve(_length_of_stay_score(spark, root), "length_of_stay",
                                "readmit_30day", 10)


def _stay_rule(spark: SparkSession, root: str):
    rows = _master(spark, root).filter(F.col("readmit_30day").isNotNull())
    pred = F.coalesce((F.col("length_of_stay") > 5).cast("int"), F.lit(0))
    return rows, pred


def classification_metrics_of_rule(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the rule 'readmitted when the stay exceeds 5 days'."""
    rows, pred = _stay_rule(spark, root)
    return evaluation.classification_metrics(rows, pred, "readmit_30day").select(
        *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
        "precision", "recall", "f1", "accuracy")


def confusion_matrix_of_rule(spark: SparkSession, root: str) -> DataFrame:
    rows, pred = _stay_rule(spark, root)
    return evaluation.confusion_matrix(rows, pred, "readmit_30day")


def logistic_readmission_fit(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).logistic_coefficients()


def random_forest_readmission_fit(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).metrics("Random Forest")


def gradient_boosting_readmission_fit(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).metrics("Gradient Boosting")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).comparison


def readmission_scoring(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).scoring()


def cross_validated_auc(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).cross_validation


def feature_importance_top(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).importance(15)


def readmission_model_run(spark: SparkSession, root: str,
                          out_root: str | None = None) -> DataFrame:
    """The whole modelling job; writes model results and top features."""
    out = out_root or jobs.default_output_dir(spark, root, "models")
    return models.write_results(_models(spark, root), out)


def model_roc_curves(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """ROC curve of each readmission model on the test rows, saved beside the model results."""
    out = out_root or jobs.default_output_dir(spark, root, "models")
    curves = _models(spark, root).roc_curves
    write_records(curves, f"{out}/roc_curves")
    return curves


def readmission_yearly_backtest(spark: SparkSession, root: str,
                                out_root: str | None = None) -> DataFrame:
    """Each year's claims tested on models trained on all earlier years, saved per year and model."""
    out = out_root or jobs.default_output_dir(spark, root, "backtest")
    results = models.backtest(_master(spark, root))
    write_table(results, f"{out}/results", ["test_year", "model"])
    return results


# ---------------------------------------------------------------- streaming landing

FILES_PER_BATCH = 1000


def _stream_dirs(spark: SparkSession, root: str, out_root: str | None) -> tuple[str, str]:
    """Where a stream's tables and its progress are kept, so that a restart continues."""
    out = out_root or jobs.default_output_dir(spark, root, "stream")
    return out, f"{out}/_checkpoints"


def claims_stream_dedup_sink(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Stream raw claims into a table that holds each claim's first-arriving record."""
    out, ckpt = _stream_dirs(spark, root, out_root)
    landed = landing.land_claims_first_arrival(spark, raw_files(root, "claims"),
                                               f"{out}/claims_landed", ckpt, FILES_PER_BATCH)
    return landed.select("claim_id", "patient_id", "admission_date", "discharge_date",
                         "charge_amount", "received_at", "load_seq")


def claims_stream_monthly_revenue(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Monthly counts and raw revenue of landed claims, maintained batch by batch."""
    out, ckpt = _stream_dirs(spark, root, out_root)
    landing.land_claims_first_arrival(spark, raw_files(root, "claims"),
                                      f"{out}/claims_landed", ckpt, FILES_PER_BATCH)
    return landing.monthly_claim_totals(spark, f"{out}/claims_landed",
                                        f"{out}/monthly_revenue", ckpt, FILES_PER_BATCH)


def billing_stream_status_totals(spark: SparkSession, root: str,
                                 out_root: str | None = None) -> DataFrame:
    """Row counts and write-offs per billing status, maintained as billing records land."""
    out, ckpt = _stream_dirs(spark, root, out_root)
    return landing.billing_status_totals(spark, raw_files(root, "billing"),
                                         f"{out}/billing_status", ckpt, FILES_PER_BATCH)


# ---------------------------------------------------------------- dashboard data

def dashboard_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """KPI cards and chart points of the claims dashboard, models included."""
    return dashboard.chart_series(_master(spark, root), _models(spark, root).comparison)


# ---------------------------------------------------------------- money still to be had

def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    run = C.cleaning_for(spark, root)
    return receivables.receivables_aging(run.claims, run.billing)


def underpaid_claims(spark: SparkSession, root: str) -> DataFrame:
    return receivables.underpaid_claims(C.cleaning_for(spark, root).claims)


def final_charges_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.final_charges_forecast(C.cleaning_for(spark, root).claims)


# ---------------------------------------------------------------- care and research

def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes.care_episodes(C.cleaning_for(spark, root).claims)


def risk_adjusted_readmissions(spark: SparkSession, root: str) -> DataFrame:
    run = C.cleaning_for(spark, root)
    return risk_adjustment.risk_adjusted_readmissions(run.claims, run.patients, run.hot_patients)


def deidentified_export(spark: SparkSession, root: str, secret: str = "example-secret",
                        out_root: str | None = None) -> DataFrame:
    """Write the research export of the clean claims and return it. Real exports need a secret of
    their own: whoever knows it can find the token of any id."""
    path = f"{out_root or jobs.default_output_dir(spark, root, 'research')}/claims"
    export = research_export.deidentified_claims(C.cleaning_for(spark, root).claims_with_patients(), secret)
    write_table(export, path)
    return read_parquet(spark, path)


# ---------------------------------------------------------------- added breakdowns

def denial_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_by_diagnosis(_master(spark, root))


def payer_insurance_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_insurance_mismatch(_master(spark, root))


def readmission_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed readmission rate per tenth of the best model's probability, on test rows."""
    scored = _models(spark, root).scoring().filter("is_test")
    labels = _models(spark, root).split.select("claim_id", "billing_row_id", "label")
    return evaluation.calibration_table(scored.join(labels, ["claim_id", "billing_row_id"]),
                                        "probability", "label", 10)
