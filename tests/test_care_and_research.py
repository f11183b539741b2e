"""Episodes of care, late charges, risk adjustment and the research export on small built tables."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime

import numpy as np
import pytest

from claimsight import runs
from claimsight.plans.cleaning import cleaning_for
from claimsight.plans.episodes import care_episodes
from claimsight.plans.forecast import final_charges_forecast
from claimsight.plans.research_export import CLAIM_COLUMNS, PATIENT_COLUMNS, deidentified_claims, token_maker
from claimsight.plans.risk_adjustment import HEALTH, risk_adjusted_readmissions

STAY = ("patient_id string, admission_date date, discharge_date date, department string, "
        "charge_amount double, reimbursed_amt double")
LANDED = "admission_date date, received_at timestamp_ntz, charge_amount double"


def test_episodes_join_stays_that_share_a_day_also_through_others(spark):
    day = lambda d: date(2024, 1, d)
    stays = spark.createDataFrame([
        ("P1", day(1), day(9), "A", 10.0, 1.0), ("P1", day(2), day(3), "B", 0.1, None),
        ("P1", day(9), day(12), None, 0.2, 2.0),         # shares the 9th with the long stay only
        ("P1", day(13), None, "A", None, None),          # the day after, so a new episode
        ("P2", None, day(5), "A", 5.0, 5.0), ("P0000000000", day(1), day(2), "A", 1.0, 1.0)], STAY)
    assert [tuple(r) for r in care_episodes(stays).orderBy("first_day").collect()] == [
        ("P1", day(1), day(12), 3, 2, 10.3, 3.0, None),
        ("P1", day(13), day(13), 1, 1, 0.0, 0.0, 1)]


def test_forecast_multiplies_known_charges_by_the_growth_still_to_come(spark):
    rows = [
        (date(2024, 1, 5), datetime(2024, 1, 9), 100.0), (date(2024, 1, 5), datetime(2024, 2, 9), 100.0),
        (date(2024, 1, 5), datetime(2024, 3, 31, 23, 59), 20.0),
        (date(2024, 2, 5), datetime(2024, 2, 9), 50.0), (date(2024, 2, 5), datetime(2024, 3, 1), 40.0),
        (date(2024, 2, 5), datetime(2024, 4, 1), 7.0),   # after the cut-off: part of the outcome only
        (date(2024, 3, 5), datetime(2024, 2, 1), 10.0),  # received before admission: no delay
        (date(2024, 4, 5), datetime(2024, 4, 5), 99.0), (None, datetime(2024, 1, 1), 99.0)]
    got = final_charges_forecast(spark.createDataFrame(rows, LANDED), date(2024, 3, 1))
    first, second = 290 / 150, 220 / 200
    assert [tuple(r) for r in got.orderBy("month").collect()] == [
        ("2024-01", 220.0, 220.0, 220.0), ("2024-02", 90.0, pytest.approx(90 * second), 97.0),
        ("2024-03", 10.0, round(10 * first * second, 2), 10.0)]


def _expected(spark, folder) -> dict[str, float]:
    """Sums of risks by department, from Newton's method in NumPy."""
    run = cleaning_for(spark, folder)
    patients = run.patients.orderBy("load_seq").toPandas().drop_duplicates("patient_id")
    claims = run.claims.select("patient_id", "department", "readmit_30day").toPandas().dropna()
    rows = claims.merge(patients, on="patient_id")
    x = rows[HEALTH].astype(float)
    x["m"], x["u"] = rows.gender == "M", rows.gender == "Unknown"
    x = x.to_numpy(float)
    x = np.c_[np.ones(len(x)), (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))]
    y, b, ridge = rows.readmit_30day.to_numpy(float), np.zeros(9), np.diag([0.0] + [1.0] * 8)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ b)
    return rows.assign(p=1 / (1 + np.exp(-x @ b))).groupby("department").p.sum().to_dict()


def test_expected_readmissions_equal_a_newton_solve(spark, sf0001):
    got = runs.risk_adjusted_readmissions(spark, sf0001).toPandas()
    assert dict(zip(got.department, got.expected)) == pytest.approx(_expected(spark, sf0001), rel=1e-5)
    assert got.expected.sum() == pytest.approx(got.n_readmitted.sum(), rel=1e-6)


@pytest.mark.parametrize(("label", "ratio"), [(0, None), (1, 1.0)])
def test_equal_labels_are_their_own_risk(spark, sf0001, label, ratio):
    run = cleaning_for(spark, sf0001)
    claims = run.claims.selectExpr("patient_id", "department", f"{label} AS readmit_30day")
    got = risk_adjusted_readmissions(claims, run.patients)
    assert {r.ratio for r in got.collect()} == {ratio}
    assert risk_adjusted_readmissions(claims.limit(0), run.patients).count() == 0


def test_export_names_nobody_and_links_by_secret(spark, sf0001, scratch_dir):
    secret = "made up for this test"
    export = runs.deidentified_export(spark, sf0001, secret, scratch_dir)
    assert set(export.columns) == {"claim_token", "patient_token", "n_alike", *CLAIM_COLUMNS, *PATIENT_COLUMNS}
    got = export.toPandas()
    run = cleaning_for(spark, sf0001)
    claims = run.claims.toPandas()
    token = lambda i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest()
    assert dict(zip(got.claim_token, got.patient_token)) == {
        token(c): token(p) for c, p in zip(claims.claim_id, claims.patient_id)}
    assert len(got) == len(claims) and got.age.max() == 90
    alike = got.groupby(["state", "gender", "age", "admission_year"], dropna=False).patient_token.transform("nunique")
    assert (got.n_alike == alike).all()

    other = runs.deidentified_export(spark, sf0001, "another", f"{scratch_dir}/other").toPandas()
    assert not {*got.claim_token, *got.patient_token} & {*other.claim_token, *other.patient_token}
    order = [*CLAIM_COLUMNS, *PATIENT_COLUMNS, "n_alike"]
    rows = lambda df: sorted(map(repr, df[order].itertuples(index=False, name=None)))
    assert rows(got) == rows(other)


def test_secret_stays_out_of_the_plan(spark):
    ids = spark.createDataFrame([("a",), (None,)], "id string")
    tokens = ids.select(token_maker("made-up-secret")("id").alias("t"))
    assert "made-up-secret" not in tokens._jdf.queryExecution().toString()
    assert [r.t is None for r in tokens.collect()] == [False, True]


def test_export_moves_ids_instead_of_tokens(spark, sf0001):
    claims = cleaning_for(spark, sf0001).claims_with_patients()
    plan = deidentified_claims(claims, "made up for this test")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1                       # with the sizes of the groups only
    assert plan.index("claim_token") < plan.index("RepartitionByExpression")
    assert "claim_token" not in plan[plan.index("RepartitionByExpression"):]
