"""Reports from the shared summary equal those from master, which a job reads once."""

from __future__ import annotations

import pytest

from claimsight import runs
from claimsight.plans import reports
from claimsight.session import materialize

JOBS = [(reports.EDA_REPORTS, reports.EDA_GROUPINGS), (reports.REVENUE_REPORTS, reports.REVENUE_GROUPINGS)]


@pytest.mark.parametrize("chosen,groupings", JOBS)
def test_reports_from_a_summary(spark, sf0001, chosen, groupings):
    master = runs.master_build(spark, sf0001)
    totals = materialize(reports.summary(master, groupings), "summary")
    for name, report in chosen.items():
        rounded = [[tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                    for r in report(source).collect()] for source in (master, totals)]
        assert rounded[0] == rounded[1] and rounded[0], name
    plan = reports.summary(master, groupings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_summaries_add_up(spark, sf0001):
    master = runs.master_build(spark, sf0001)
    halves = [master.filter(f"claim_id {op} 'CLM000000000900'") for op in ("<=", ">")]
    parts = reports.summary(halves[0], ["payer_type"]).unionByName(reports.summary(halves[1], ["payer_type"]))
    merged = parts.groupBy("grouping", "value").agg(*[
        reports.F.sum(c).alias(c) for c in parts.columns[2:]])
    assert sorted(reports.denial_by_payer(merged).collect()) == sorted(reports.denial_by_payer(master).collect())
