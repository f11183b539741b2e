"""End-to-end jobs that write their outputs: cleaning, exploratory reports, revenue reports.

Every output is written in overwrite mode as a whole, so running a job again, or again
after it stopped part-way, leaves exactly one complete result and never appends to a stale
one. Raw inputs are only read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimsight.plans import reports
from claimsight.plans.cleaning import Cleaning
from claimsight.session import lasting_dir, materialize
from claimsight.sources.tables import read_parquet, read_records, write_records, write_table

COUNTS_SCHEMA = StructType([StructField("output", StringType(), False),
                            StructField("n_rows", LongType(), False)])
REPORT_COUNTS_SCHEMA = StructType([StructField("report", StringType(), False),
                                   StructField("n_rows", LongType(), False)])


def default_output_dir(spark: SparkSession, raw_root: str, job: str) -> str:
    """A folder for a job's outputs under the shared checkpoint folder, the same in every
    application that works on the same raw tables."""
    tag = hashlib.sha1(raw_root.encode()).hexdigest()[:12]
    return f"{lasting_dir(spark).rstrip('/')}/claimsight-{job}-{tag}"


def _counts(spark: SparkSession, pairs: list[tuple[str, DataFrame]], schema) -> DataFrame:
    """Row counts of written outputs, gathered into one small table."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
               .select(F.lit(name).alias(schema.fieldNames()[0]), "n_rows")
             for name, df in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_cleaning(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Read the three raw tables with declared schemas (dates as text), clean them with an
    audit, build master, and write patients_clean, claims_clean, billing_clean, master,
    quality_log and cleaning_run_stats under ``out_root``. Returns rows per output."""
    return _write_cleaning(spark, Cleaning.from_folder(spark, raw_root, output_dir=out_root), out_root)


def clean_extracts(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """:func:`run_cleaning` for raw tables delivered as CSV extracts or Parquet; returns the clean
    claims with their patient's age and risk and their number of billing rows."""
    run = Cleaning.from_folder(spark, raw_root, output_dir=out_root)
    _write_cleaning(spark, run, out_root)
    return run.claim_summary()


def _write_cleaning(spark: SparkSession, run: Cleaning, out_root: str) -> DataFrame:
    outputs = {
        "patients_clean": run.patients,
        "claims_clean": run.claims,
        "billing_clean": run.billing,
        "master": run.master,
    }
    base = out_root.rstrip("/")
    write_table(run.quality_log(), f"{base}/quality_log")
    write_table(run.run_stats(), f"{base}/cleaning_run_stats")
    outputs["quality_log"] = read_parquet(spark, f"{base}/quality_log")
    outputs["cleaning_run_stats"] = read_parquet(spark, f"{base}/cleaning_run_stats")
    return _counts(spark, list(outputs.items()), COUNTS_SCHEMA)


def _run_reports(spark: SparkSession, master: DataFrame, chosen: dict, groupings: list[str],
                 out_root: str) -> DataFrame:
    base = out_root.rstrip("/")
    # Written once, so that master is read once however many reports there are.
    totals = materialize(reports.summary(master, groupings), "summary")
    written = []
    for name, report in chosen.items():
        path = f"{base}/{name}"
        result = report(totals)
        write_records(result, path)
        written.append((name, read_records(spark, path, result.schema)))
    return _counts(spark, written, REPORT_COUNTS_SCHEMA)


def run_eda_reports(spark: SparkSession, master: DataFrame, out_root: str) -> DataFrame:
    """Write the five exploratory record sets (readmit_by_dept, revenue_by_payer,
    risk_factor_readmit, monthly_revenue, kpi_snapshot) as JSON; rows per record set."""
    return _run_reports(spark, master, reports.EDA_REPORTS, reports.EDA_GROUPINGS, out_root)


def run_revenue_reports(spark: SparkSession, master: DataFrame, out_root: str) -> DataFrame:
    """Write the eight revenue record sets as JSON; rows per record set."""
    return _run_reports(spark, master, reports.REVENUE_REPORTS, reports.REVENUE_GROUPINGS, out_root)
