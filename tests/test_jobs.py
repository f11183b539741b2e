"""Jobs overwrite their outputs as a whole: a rerun, or a rerun after a stop, gives one
complete result."""

from __future__ import annotations

import os

from claimsight.plans import jobs
from claimsight.plans.cleaning import Cleaning
from claimsight.sources.tables import read_parquet, read_records


def test_cleaning_job_rerun_after_a_partial_run(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    # A stopped run that only got as far as the first outputs.
    partial = Cleaning.from_folder(spark, sf0001)
    partial.patients.write.mode("overwrite").parquet(os.path.join(out, "patients_clean"))
    first = {r["output"]: r["n_rows"] for r in jobs.run_cleaning(spark, sf0001, out).collect()}
    second = {r["output"]: r["n_rows"] for r in jobs.run_cleaning(spark, sf0001, out).collect()}
    assert first == second
    assert set(first) == {"patients_clean", "claims_clean", "billing_clean", "master",
                          "quality_log", "cleaning_run_stats"}
    assert first["quality_log"] == 13 and first["cleaning_run_stats"] == 1
    master = read_parquet(spark, os.path.join(out, "master"))
    assert master.count() == first["master"]
    assert "admission_year" in master.columns


def test_report_jobs_write_complete_record_sets(spark, sf0001, scratch_dir):
    master = Cleaning.from_folder(spark, sf0001).master
    out = os.path.join(scratch_dir, "reports")
    counts = {r["report"]: r["n_rows"] for r in jobs.run_eda_reports(spark, master, out)
              .collect()}
    counts2 = {r["report"]: r["n_rows"] for r in jobs.run_eda_reports(spark, master, out)
               .collect()}
    assert counts == counts2 and counts["kpi_snapshot"] == 1 and counts["risk_factor_readmit"] == 4
    kpi = read_records(spark, os.path.join(out, "kpi_snapshot")).first()
    assert kpi["total_claims"] == master.count()
