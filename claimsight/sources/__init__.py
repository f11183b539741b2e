"""Schemas, readers and writers."""

from claimsight.sources.schemas import (
    BILLING_RAW, CLAIMS_RAW, MASTER_COLUMNS, MASTER_SCHEMA, PATIENTS_RAW, RAW_SCHEMAS)
from claimsight.sources.tables import (
    raw_files, raw_version, read_csv, read_extract, read_master, read_parquet, read_raw,
    read_raw_tables, read_records, read_report, write_csv,
    write_records, write_reports, write_table)

__all__ = [
    "BILLING_RAW", "CLAIMS_RAW", "MASTER_COLUMNS", "MASTER_SCHEMA", "PATIENTS_RAW",
    "RAW_SCHEMAS", "raw_files", "raw_version", "read_csv", "read_extract", "read_master", "read_parquet",
    "read_raw", "read_raw_tables", "read_records", "read_report", "write_csv",
    "write_records", "write_reports", "write_table",
]
