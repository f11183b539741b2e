"""Checks of the data that reports and models rest on.

* :func:`profile`: gaps, distinct values and distribution of every column of a table.
* :func:`dedup_losses`: patients that disappear because of a shared or missing record number.
* :func:`visit_readmissions`: readmission derived from actual visits, beside the submitted label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from claimsight.functions.numeric import money_sum, round_half_even
from claimsight.functions.text import strip_all
from claimsight.operators.cleaning import keep_first
from claimsight.operators.joins import next_event
from claimsight.operators.ranking import column_quantiles

# Stands for many unidentified people, so their claims say nothing about one patient.
UNIDENTIFIED_PATIENT = "P0000000000"
READMISSION_DAYS = 30

_FIGURES = ("mean", "stddev", "min", "median", "p99", "max")


def profile(df: DataFrame, name: str, skip: tuple[str, ...] = ("load_seq",)) -> DataFrame:
    """One row per column: ``source_table, column, n_rows, n_null, n_blank, n_distinct`` and, for
    numbers, the six figures of the distribution; quantiles are exact.

    NaN counts as null. Blank is text without anything but white space. Plain aggregates of all
    columns take one scan. Distinct values are counted from (column, value) pairs, which merge
    before the shuffle and spread over all tasks, however few columns there are.
    """
    fields = [f for f in df.schema if f.name not in skip]
    numbers = [f.name for f in fields if isinstance(f.dataType, NumericType)]

    def present(field) -> Column:
        value = F.col(field.name)
        return F.nanvl(value, F.lit(None)) if field.dataType.typeName() in ("double", "float") else value
    clean = df.select(*[present(f).alias(f.name) for f in fields])

    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value"))
                      for f in fields])
    distinct = (clean.select(F.explode(pairs).alias("p")).select("p.*").filter("value is not null")
                .distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))
    quantiles = column_quantiles(clean, numbers, [0.5, 0.99])

    def row(field) -> Column:
        c = F.col(field.name)
        blank = F.count_if(strip_all(c) == "") if isinstance(field.dataType, StringType) else F.lit(0)
        figures = dict.fromkeys(_FIGURES, F.lit(None))
        if field.name in numbers:
            figures = {"mean": F.avg(c), "stddev": F.stddev_samp(c), "min": F.min(c), "max": F.max(c),
                       "median": F.lit(quantiles[field.name, 0.5]), "p99": F.lit(quantiles[field.name, 0.99])}
        return F.struct(
            F.lit(name).alias("source_table"), F.lit(field.name).alias("column"),
            F.count(F.lit(1)).alias("n_rows"), F.count_if(c.isNull()).alias("n_null"),
            blank.cast("long").alias("n_blank"),
            *[figures[k].cast("double").alias(k) for k in _FIGURES])
    rows = clean.agg(F.array(*[row(f) for f in fields]).alias("rows")).select(F.inline("rows"))
    return rows.join(distinct, "column", "left").select(
        "source_table", "column", "n_rows", "n_null", "n_blank",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), *_FIGURES)


def dedup_losses(patients_raw: DataFrame, patients_dedup: DataFrame,
                 claims_dedup: DataFrame) -> DataFrame:
    """Patients without any record left after deduplication on ``mrn``, who was kept instead, and
    the claims and charges that are lost with them."""
    lost = keep_first(patients_raw, ["patient_id"], ["load_seq"]).select("patient_id", "mrn").join(
        patients_dedup.select("patient_id"), "patient_id", "left_anti")
    kept = patients_dedup.select(F.col("mrn").alias("kept_mrn"),
                                 F.col("patient_id").alias("kept_patient_id"))
    claims = claims_dedup.join(lost.select("patient_id"), "patient_id", "left_semi").groupBy(
        "patient_id").agg(F.count(F.lit(1)).alias("n_claims"),
                          money_sum("charge_amount").alias("lost_charges"))
    return lost.join(kept, F.col("mrn").eqNullSafe(F.col("kept_mrn")), "left").join(
        claims, "patient_id", "left").select(
        "patient_id", "mrn", "kept_patient_id", F.coalesce("n_claims", F.lit(0)).alias("n_claims"),
        round_half_even(F.coalesce("lost_charges", F.lit(0.0)), 2).alias("lost_charges"))


def visit_readmissions(claims_clean: DataFrame, days: int = READMISSION_DAYS,
                       unidentified: str = UNIDENTIFIED_PATIENT) -> DataFrame:
    """One row per discharge: whether the same patient was admitted again 1 to ``days`` days
    later, after how many days at the earliest, and the submitted label."""
    claims = claims_clean.filter(F.col("patient_id") != unidentified)
    found = next_event(claims.filter("discharge_date is not null"), "discharge_date",
                       claims, "admission_date", "patient_id", days, "days_to_readmission")
    return found.select("claim_id", "patient_id", "department", "discharge_date",
                        "days_to_readmission",
                        F.col("days_to_readmission").isNotNull().cast("int").alias("readmitted"),
                        "readmit_30day")
