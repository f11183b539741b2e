"""Readmissions per department, set against what its patients' health leads one to expect."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.numeric import safe_ratio
from claimsight.operators.joins import enrich
from claimsight.plans.cleaning import patients_by_id
from claimsight.session import materialize

HEALTH = ["age", "bmi", "has_diabetes", "has_hypertension", "is_smoker", "is_high_risk"]
GENDERS = ["M", "Unknown"]              # against F
LABEL = "readmit_30day"


def health_features(rows: DataFrame) -> DataFrame:
    """``department``, ``label`` and ``x``, the patient's health, centred and scaled over all rows.

    A missing value counts as the mean.
    """
    values = {c: F.col(c).cast("double") for c in HEALTH} | {
        f"gender_{g}": F.coalesce((F.col("gender") == g).cast("double"), F.lit(0.0)) for g in GENDERS}
    plain = rows.select("department", F.col(LABEL).cast("double").alias("label"),
                        *(v.alias(c) for c, v in values.items()))
    stats = plain.agg(*(F.avg(c).alias(f"{c}_mean") for c in values),
                      *(F.stddev_pop(c).alias(f"{c}_std") for c in values)).first()
    scaled = [F.coalesce((F.col(c) - F.lit(stats[f"{c}_mean"])) / F.lit(stats[f"{c}_std"] or 1.0), F.lit(0.0))
              for c in values]
    return plain.select("department", "label", F.array(*scaled).alias("x"))


def risk_adjusted_readmissions(claims_clean: DataFrame, patients_clean: DataFrame,
                               hot_patients: list | None = None) -> DataFrame:
    """Observed and expected readmissions per department, and their ratio.

    Expected is the sum of its claims' risks by a logistic regression on the patients' health
    alone, fitted on all departments (ridge penalty 1 on the scaled coefficients). A ratio over 1
    means more readmissions than the patients' health explains. Claims without a department or
    label are left out. If all labels are equal, each is its own risk.
    """
    labelled = claims_clean.filter(F.col("department").isNotNull() & F.col(LABEL).isNotNull()).select(
        "patient_id", "department", LABEL)
    rows = materialize(health_features(enrich(
        labelled, patients_by_id(patients_clean), "patient_id", [*HEALTH, "gender"], split_hot=True,
        hot=hot_patients)), "health-features")
    n, readmitted = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if readmitted in (None, 0, n):
        scored = rows.withColumn("risk", F.col("label"))
    else:
        fit = LogisticRegression(featuresCol="v", labelCol="label", probabilityCol="p", regParam=1.0 / n,
                                 standardization=False, maxIter=1000, tol=1e-12)
        with_vector = rows.withColumn("v", array_to_vector("x"))
        scored = fit.fit(with_vector).transform(with_vector).withColumn("risk", vector_to_array("p")[1])
    return scored.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("label").cast("long").alias("n_readmitted"),
        F.sum("risk").alias("expected")).withColumn("ratio", safe_ratio("n_readmitted", "expected"))
