"""Claims with patient attributes for research, without anything that names a patient."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OLDEST_AGE = 90
PATIENT_COLUMNS = ["age", "gender", "state", "bmi", "has_diabetes", "has_hypertension", "is_smoker"]
CLAIM_COLUMNS = ["department", "icd10_primary", "cpt_code", "payer_type", "admission_year",
                 "length_of_stay", "charge_amount", "reimbursed_amt", "claim_denied", "readmit_30day"]
GROUP = ["state", "gender", "age", "admission_year"]


def token_maker(secret: str):
    """A function of a column of ids: their HMAC-SHA-256 in hexadecimal; null ids stay null.

    The secret travels inside the function. As a literal of an SQL expression it could be read in
    query plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else hmac.digest(key, i.encode(), "sha256").hex())
    return token


def deidentified_claims(claims: DataFrame, secret: str) -> DataFrame:
    """One row per clean claim, with tokens for its ids, years for dates and ages up to 90.
    ``claims`` are clean claims with their patient's attributes.

    Exports made with the same secret can be linked by their tokens. ``n_alike`` counts the
    patients who share a row's state, gender, age and admission year (nulls are equal): groups with
    few patients may be too small to share. Rows are ordered by token within each partition, so
    that their order doesn't give away when claims arrived.
    """
    rows = claims.select("claim_id", "patient_id", *CLAIM_COLUMNS, *PATIENT_COLUMNS)
    rows = rows.withColumn("age", F.when(F.col("age") > OLDEST_AGE, OLDEST_AGE).otherwise(F.col("age")))
    # Distinct patients first: a patient with very many claims is one row per group from here on.
    alike = rows.select("patient_id", *GROUP).distinct().groupBy(
        *(F.col(c).alias(f"_{c}") for c in GROUP)).agg(F.count("patient_id").alias("n_alike"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    token = token_maker(secret)
    # States, genders, ages and years make few groups, so they are broadcast. Rows are dealt out by
    # a part of their token but keep their ids until then: tokens hardly compress.
    dealt = rows.join(F.broadcast(alike), same, "left").withColumn(
        "_deal", F.substring(token("claim_id"), 1, 8)).repartition("_deal")
    return dealt.select(
        token("claim_id").alias("claim_token"), token("patient_id").alias("patient_token"),
        *CLAIM_COLUMNS, *PATIENT_COLUMNS, "n_alike").select(
        "claim_token", "patient_token", *CLAIM_COLUMNS, "age", "gender", "state", "bmi", "has_diabetes",
        "has_hypertension", "is_smoker", "n_alike").sortWithinPartitions("claim_token")
