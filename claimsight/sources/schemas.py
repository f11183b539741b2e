"""Declared schemas of the raw landing tables and the cleaned outputs.

Raw dates stay text so that the cleaning job decides what counts as a date, and nullable
whole numbers arrive as doubles. ``cpt_code`` stays text: codes such as ``0457T`` or
``00815`` must survive.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENTS_RAW = _schema(
    ("patient_id", StringType()), ("mrn", StringType()), ("name", StringType()),
    ("age", IntegerType()), ("gender", StringType()), ("state", StringType()),
    ("insurance_type", StringType()), ("bmi", DoubleType()),
    ("has_diabetes", IntegerType()), ("has_hypertension", IntegerType()),
    ("is_smoker", IntegerType()), ("registration_date", StringType()),
    ("load_seq", LongType()),
)

CLAIMS_RAW = _schema(
    ("claim_id", StringType()), ("patient_id", StringType()), ("department", StringType()),
    ("icd10_primary", StringType()), ("cpt_code", StringType()),
    ("admission_date", StringType()), ("discharge_date", StringType()),
    ("length_of_stay", DoubleType()), ("payer_type", StringType()),
    ("charge_amount", DoubleType()), ("reimbursed_amt", DoubleType()),
    ("claim_denied", IntegerType()), ("readmit_30day", IntegerType()),
    ("attending_dept", StringType()), ("received_at", TimestampNTZType()),
    ("load_seq", LongType()),
)

BILLING_RAW = _schema(
    ("claim_id", StringType()), ("billing_status", StringType()),
    ("payment_delay_days", DoubleType()), ("write_off_amount", DoubleType()),
    ("load_seq", LongType()),
)

RAW_SCHEMAS = {"patients": PATIENTS_RAW, "claims": CLAIMS_RAW, "billing": BILLING_RAW}

PATIENTS_CLEAN_COLUMNS = [
    "patient_id", "mrn", "name", "age", "gender", "state", "insurance_type", "bmi",
    "has_diabetes", "has_hypertension", "is_smoker", "registration_date", "is_high_risk",
    "bmi_category", "age_group", "load_seq",
]

CLAIMS_CLEAN_COLUMNS = [
    "claim_id", "patient_id", "department", "icd10_primary", "cpt_code", "admission_date",
    "discharge_date", "length_of_stay", "payer_type", "charge_amount", "reimbursed_amt",
    "claim_denied", "readmit_30day", "attending_dept", "revenue_gap", "collection_rate",
    "admission_year", "admission_month", "admission_quarter", "received_at", "load_seq",
]

BILLING_CLEAN_COLUMNS = [
    "claim_id", "billing_status", "payment_delay_days", "write_off_amount", "load_seq",
]

# Patient attributes that the master table carries next to each claim.
PATIENT_ATTRIBUTES = [
    "age", "gender", "state", "insurance_type", "bmi", "has_diabetes", "has_hypertension",
    "is_smoker", "is_high_risk", "bmi_category", "age_group",
]

MASTER_COLUMNS = (
    [c for c in CLAIMS_CLEAN_COLUMNS if c not in ("received_at", "load_seq")]
    + PATIENT_ATTRIBUTES
    + ["billing_status", "payment_delay_days", "write_off_amount", "billing_row_id"]
)

MASTER_TYPES = {
    "claim_id": StringType(), "patient_id": StringType(), "department": StringType(),
    "icd10_primary": StringType(), "cpt_code": StringType(), "admission_date": DateType(),
    "discharge_date": DateType(), "length_of_stay": IntegerType(),
    "payer_type": StringType(), "charge_amount": DoubleType(),
    "reimbursed_amt": DoubleType(), "claim_denied": IntegerType(),
    "readmit_30day": IntegerType(), "attending_dept": StringType(),
    "revenue_gap": DoubleType(), "collection_rate": DoubleType(),
    "admission_year": IntegerType(), "admission_month": IntegerType(),
    "admission_quarter": StringType(), "age": IntegerType(), "gender": StringType(),
    "state": StringType(), "insurance_type": StringType(), "bmi": DoubleType(),
    "has_diabetes": IntegerType(), "has_hypertension": IntegerType(),
    "is_smoker": IntegerType(), "is_high_risk": IntegerType(),
    "bmi_category": StringType(), "age_group": StringType(),
    "billing_status": StringType(), "payment_delay_days": IntegerType(),
    "write_off_amount": DoubleType(), "billing_row_id": LongType(),
}

MASTER_SCHEMA = StructType([StructField(c, MASTER_TYPES[c], True) for c in MASTER_COLUMNS])

__all__ = [
    "PATIENTS_RAW", "CLAIMS_RAW", "BILLING_RAW", "RAW_SCHEMAS", "PATIENTS_CLEAN_COLUMNS",
    "CLAIMS_CLEAN_COLUMNS", "BILLING_CLEAN_COLUMNS", "PATIENT_ATTRIBUTES", "MASTER_COLUMNS",
    "MASTER_SCHEMA",
]
