"""Stress tests for the cleaning job: plant known defects, clean again, compare the audit.

The roundtrip starts from cleaned claims written back in the raw layout (dates as text),
plants date inversions, eightfold charges and exact copies on distinct rows, reruns the
claims cleaning rules against the clean patients, and reports what the audit detected next
to what was planted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.dates import date_text, strict_date
from claimsight.operators import defects
from claimsight.operators.joins import keep_referenced
from claimsight.plans.cleaning import claims_dedup, clean_claims_from_kept
from claimsight.session import materialize
from claimsight.sources.schemas import CLAIMS_RAW



def as_raw_claims(claims_clean: DataFrame) -> DataFrame:
    """Clean claims in the raw landing layout: dates back to ``yyyy-MM-dd`` text."""
    cols = []
    for f in CLAIMS_RAW.fields:
        c = F.col(f.name)
        if f.name in ("admission_date", "discharge_date"):
            c = date_text(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return claims_clean.select(*cols)


def plant_defects(raw: DataFrame, n_inversions: int = 15, n_outliers: int = 30,
                  n_copies: int = 80, multiplier: float = 8.0, seed: int = 42) -> DataFrame:
    """Plant inversions, then outliers, then copies, each on rows not used before.

    Copies get new ``load_seq`` values above every existing one, so the originals stay
    first in landing order.
    """
    key = "load_seq"
    inverted = defects.inject_date_inversions(raw, "admission_date", "discharge_date", n_inversions,
                                              key, seed)
    raised = defects.inject_outliers(inverted.filter(~F.col("inverted")), "charge_amount", n_outliers,
                                     multiplier, key, seed)
    copied = defects.inject_duplicates(raised.filter(~F.col("outlier")), n_copies, key, seed)
    top = raw.agg(F.max(key).alias("m")).select("m").scalar()
    # Only the few copies are numbered.
    copies = copied.filter("is_copy").withColumn(key, top + F.row_number().over(Window.orderBy(key)))
    parts = (inverted.filter("inverted"), raised.filter("outlier"), copied.filter(~F.col("is_copy")), copies)
    return reduce(DataFrame.unionByName, (part.select(*raw.columns) for part in parts))


def defect_roundtrip(claims_clean: DataFrame, patients_clean: DataFrame,
                     n_inversions: int = 15, n_outliers: int = 30, n_copies: int = 80,
                     seed: int = 42) -> DataFrame:
    """Three rows: planted and detected duplicates, orphans and inversions, plus the row
    count after the second cleaning."""
    raw = materialize(plant_defects(as_raw_claims(claims_clean), n_inversions, n_outliers,
                                    n_copies, seed=seed), "planted-claims")
    dedup = claims_dedup(raw)
    kept = keep_referenced(dedup, patients_clean, "patient_id")
    cleaned = clean_claims_from_kept(kept)
    n_raw = raw.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_dedup = dedup.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    inv = kept.agg(F.count_if(F.coalesce(
        strict_date("discharge_date") < strict_date("admission_date"), F.lit(False))
    ).alias("n"))
    n_kept = kept.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_clean = cleaned.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    found = inv.select(
        F.explode(F.array(
            F.struct(F.lit("duplicate_claim_id").alias("check"),
                     F.lit(n_copies).cast("long").alias("injected"),
                     (n_raw - n_dedup).cast("long").alias("detected")),
            F.struct(F.lit("no_matching_patient").alias("check"),
                     F.lit(0).cast("long").alias("injected"),
                     (n_dedup - n_kept).cast("long").alias("detected")),
            F.struct(F.lit("discharge_before_admission").alias("check"),
                     F.lit(n_inversions).cast("long").alias("injected"),
                     F.col("n").cast("long").alias("detected")),
        )).alias("r")).select("r.*")
    return found.withColumn("clean_rows", n_clean.cast("long"))


__all__ = ["as_raw_claims", "defect_roundtrip", "plant_defects"]
