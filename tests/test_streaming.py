"""Streaming landing jobs: multi-batch runs, restarts, and equality with the batch result."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from claimsight.operators.cleaning import keep_first

CLAIM_FIELDS = [
    ("claim_id", pa.string()), ("patient_id", pa.string()), ("department", pa.string()),
    ("icd10_primary", pa.string()), ("cpt_code", pa.string()),
    ("admission_date", pa.string()), ("discharge_date", pa.string()),
    ("length_of_stay", pa.float64()), ("payer_type", pa.string()),
    ("charge_amount", pa.float64()), ("reimbursed_amt", pa.float64()),
    ("claim_denied", pa.int32()), ("readmit_30day", pa.int32()),
    ("attending_dept", pa.string()), ("received_at", pa.timestamp("us")),
    ("load_seq", pa.int64()),
]


def _claim(seq, cid, adm, charge, reimb):
    # Made-up claim records for the test.
    return {"claim_id": cid, "patient_id": "P1", "department": "Imaging",
            "icd10_primary": "I10", "cpt_code": "0457T", "admission_date": adm,
            "discharge_date": adm, "length_of_stay": 1.0, "payer_type": "Medicare",
            "charge_amount": charge, "reimbursed_amt": reimb, "claim_denied": 0,
            "readmit_30day": 0, "attending_dept": "Imaging",
            "received_at": dt.datetime(2023, 1, 1, 12, 0), "load_seq": seq}


def _write(folder, name, rows):
    cols = {f: [r[f] for r in rows] for f, _ in CLAIM_FIELDS}
    table = pa.table(cols, schema=pa.schema(CLAIM_FIELDS))
    pq.write_table(table, os.path.join(folder, name))


BATCHES = [
    # Two copies of C1 in one file; the smaller load_seq wins.
    [_claim(2, "C1", "2023-01-05", 100.10, 80.0), _claim(1, "C1", "2023-01-04", 100.10, 80.0),
     _claim(3, "C2", "2023-02-30", 50.0, None)],
    [_claim(4, "C3", "2023-01-20", None, 10.0), _claim(5, "C1", "2023-03-01", 999.0, 1.0)],
    [_claim(6, "C4", "2023-03-15", 20.05, 20.05), _claim(7, "C3", "2023-05-01", 1.0, 1.0)],
    [_claim(8, "C5", "2021-12-31", 0.01, 0.0), _claim(9, "C2", "2023-02-01", 7.0, 7.0)],
]


def test_registered_landing_picks_up_later_deliveries(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "claims.parquet"))
    seq = table.column("load_seq").to_numpy()
    cut = np.median(seq)
    first = table.filter(pa.array(seq <= cut))
    later = table.filter(pa.array(seq > cut))
    root = os.path.join(scratch_dir, "root")
    os.makedirs(root)
    pq.write_table(first, os.path.join(root, "claims.parquet"))
    os.utime(os.path.join(root, "claims.parquet"), (1_000_000, 1_000_000))
    from claimsight import runs
    runs.claims_stream_dedup_sink(spark, root)
    pq.write_table(later, os.path.join(root, "claims-late.parquet"))
    os.utime(os.path.join(root, "claims-late.parquet"), (1_000_100, 1_000_100))
    landed = runs.claims_stream_dedup_sink(spark, root)
    everything = spark.read.parquet(os.path.join(sf0001, "claims.parquet"))
    expected = keep_first(everything, ["claim_id"], ["load_seq"]).select(*landed.columns)
    assert sorted(landed.collect()) == sorted(expected.collect())
