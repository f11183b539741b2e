"""The cleaning job's rules on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt

from claimsight.plans.cleaning import Cleaning, quality_log
from claimsight.sources.schemas import BILLING_RAW, CLAIMS_RAW, PATIENTS_RAW


def _patients(spark):
    # Made-up registration records: a copy with a corrupted age, a null mrn pair, sentinel
    # and missing ages, out-of-range and missing BMI, messy gender and state.
    rows = [
        ("P1", "M1", "Ann", 52, " m", "OH", "Medicare", 10.0, 0, 0, 0, "2023-01-05", 0),
        ("P1", "M1", "Ann", 999, "M", "OH", "Medicare", 10.0, 0, 0, 0, "2023-01-05", 1),
        ("P2", "M2", "Bo", 55, "\tf", None, "Medicaid", 70.0, 1, 0, 0, "2023-02-30", 2),
        ("P3", None, "Cy", 999, "x", "ca", "Self-Pay", None, 0, 0, 1, "", 3),
        ("P4", None, "Di", 30, "F", "WA", "Self-Pay", 22.0, 0, 0, 0, "2022-01-01", 4),
        ("P5", "M5", "Ed", None, None, "TX", "Aetna", 25.0, 0, 1, 0, "12/31/2023", 5),
    ]
    return spark.createDataFrame(rows, PATIENTS_RAW)


def _claims(spark):
    base = dict(department="Imaging", icd10_primary=None, cpt_code="00815", length_of_stay=9.0,
                payer_type="Medicare", claim_denied=0, readmit_30day=0, attending_dept="Imaging",
                received_at=dt.datetime(2023, 3, 1))
    rows = [
        dict(base, claim_id="C1", patient_id="P1", admission_date="2023-01-05",
             discharge_date="2023-01-02", charge_amount=100.0, reimbursed_amt=None, load_seq=10),
        dict(base, claim_id="C1", patient_id="P1", admission_date="2023-01-01",
             discharge_date="2023-01-09", charge_amount=100.0, reimbursed_amt=None, load_seq=11),
        dict(base, claim_id="C2", patient_id="P9", admission_date="2023-01-05",
             discharge_date="2023-01-06", charge_amount=50.0, reimbursed_amt=10.0, load_seq=12),
        dict(base, claim_id="C3", patient_id="P2", admission_date="2023-01-05",
             discharge_date=None, charge_amount=0.0, reimbursed_amt=5.0, load_seq=13),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in CLAIMS_RAW.fields) for r in rows],
                                 CLAIMS_RAW)


def _billing(spark):
    rows = [("C1", "Paid", -3.0, 0.0, 20), ("C1", "Paid", 4.0, 0.0, 21),
            ("C2", "Denied", None, 0.0, 22)]
    return spark.createDataFrame(rows, BILLING_RAW)


def test_patient_rules(spark):
    run = Cleaning(_patients(spark), _claims(spark), _billing(spark), materialize_stages=False)
    got = {r["load_seq"]: r for r in run.patients.collect()}
    assert sorted(got) == [0, 2, 3, 5]          # first per mrn; the null mrns are one group
    # Valid deduplicated ages 52 and 55: median 53.5, filled as 53.
    assert [got[k]["age"] for k in (0, 2, 3, 5)] == [52, 55, 53, 53]
    # BMI clamped to 15 and 60; the nulls take the median of 15, 60, 25 = 25.
    assert [got[k]["bmi"] for k in (0, 2, 3, 5)] == [15.0, 60.0, 25.0, 25.0]
    assert [got[k]["gender"] for k in (0, 2, 3, 5)] == ["M", "F", "Unknown", "Unknown"]
    assert [got[k]["state"] for k in (0, 2, 3, 5)] == ["OH", "Unknown", "ca", "TX"]
    assert got[0]["registration_date"] == dt.date(2023, 1, 5)
    assert [got[k]["registration_date"] for k in (2, 3, 5)] == [None, None, None]
    assert [got[k]["is_high_risk"] for k in (0, 2, 3, 5)] == [0, 1, 1, 1]
    assert [got[k]["bmi_category"] for k in (0, 2, 3, 5)] == ["Underweight", "Obese", "Normal",
                                                             "Normal"]
    assert [got[k]["age_group"] for k in (0, 2, 3, 5)] == ["46-60", "46-60", "46-60", "46-60"]


def test_claim_billing_master_rules_and_audit(spark):
    run = Cleaning(_patients(spark), _claims(spark), _billing(spark), materialize_stages=False)
    claims = {r["claim_id"]: r for r in run.claims.collect()}
    assert sorted(claims) == ["C1", "C3"]        # C2's patient does not exist
    c1 = claims["C1"]
    assert (c1["admission_date"], c1["discharge_date"], c1["length_of_stay"]) == (
        dt.date(2023, 1, 2), dt.date(2023, 1, 5), 3)
    assert c1["reimbursed_amt"] == c1["charge_amount"]     # missing reimbursement takes charge
    assert c1["icd10_primary"] == "Z99.9"
    assert c1["admission_quarter"] == "2023Q1"
    c3 = claims["C3"]
    assert (c3["length_of_stay"], c3["collection_rate"], c3["reimbursed_amt"]) == (None, None, 0.0)
    billing = sorted((r["load_seq"], r["payment_delay_days"]) for r in run.billing.collect())
    assert billing == [(20, 0), (21, 4)]
    master = run.master.collect()
    assert len(master) == 3                       # C1 twice (two billing rows), C3 once
    assert sorted(r["billing_row_id"] or 0 for r in master) == [0, 20, 21]
    log = {r["step"]: r["n_affected"] for r in quality_log(run).collect()}
    assert log == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 6: 2, 7: 1, 8: 1, 9: 1, 10: 0, 11: 1, 12: 2,
                   13: 1}


def test_master_can_keep_one_billing_row_per_claim(spark):
    from claimsight.plans.cleaning import build_master
    run = Cleaning(_patients(spark), _claims(spark), _billing(spark), materialize_stages=False)
    once = build_master(run.claims, run.patients, run.billing, dedupe_billing=True).collect()
    assert sorted((r["claim_id"], r["billing_row_id"]) for r in once) == [("C1", 20),
                                                                          ("C3", None)]
