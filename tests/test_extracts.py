"""Raw tables delivered as CSV extracts, and statistics of a whole column."""

from __future__ import annotations

import csv
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsight import runs
from claimsight.operators.aggregates import global_stats
from claimsight.plans.cleaning import Cleaning, cleaning_for
from claimsight.plans.jobs import clean_extracts
from claimsight.sources.tables import RAW_SCHEMAS, read_raw, write_csv


@pytest.mark.parametrize("name", ["patients", "claims", "billing"])
def test_an_extract_reads_like_the_parquet_table(spark, sf0001, scratch_dir, name):
    table = read_raw(spark, sf0001, name)
    write_csv(table, os.path.join(scratch_dir, f"{name}.csv"))
    back = read_raw(spark, scratch_dir, name)
    assert back.schema.simpleString() == table.schema.simpleString()
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_later_deliveries_belong_to_the_table(spark, sf0001, scratch_dir):
    table = read_raw(spark, sf0001, "claims")
    table.filter("load_seq % 3 > 0").write.parquet(os.path.join(scratch_dir, "claims.parquet"))
    table.filter("load_seq % 3 = 0").write.parquet(os.path.join(scratch_dir, "claims-late.parquet"))
    back = read_raw(spark, scratch_dir, "claims")
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_an_extract_without_landing_order_keeps_the_order_of_its_rows(spark, scratch_dir):
    # Rows made up for the test: columns in another order, whole numbers as decimals.
    with open(os.path.join(scratch_dir, "patients.csv"), "w") as file:
        file.write("age,patient_id,bmi\n41.0,P2,\n,P1,x\n7,P2,21.5\n")
    rows = read_raw(spark, scratch_dir, "patients").orderBy("load_seq").collect()
    assert [(r.patient_id, r.age, r.bmi, r.mrn) for r in rows] == [
        ("P2", 41, None, None), ("P1", None, None, None), ("P2", 7, 21.5, None)]


# Names made up for the test, with everything that quoting must protect.
ODD_TEXTS = ['Ann "Bo", Lee', "two\nlines", "old\r\nbreak", "back\\slash\\", " padded\t", '"', "a,b",
             "\\\"", "'", "naïve", None]


@pytest.mark.parametrize("files", [1, 12])
def test_extracts_of_other_tools(spark, scratch_dir, files):
    """Files as Python's csv module writes them, one or several, in the order of their numbers."""
    rows = [(f"P{i:04}", f"0{i}", ODD_TEXTS[i % len(ODD_TEXTS)], i / 7) for i in range(60)]
    size = 60 // files
    for part in range(files):
        name = "patients.csv" if files == 1 else f"patients-{part + 1}.csv"
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            out = csv.writer(file)
            out.writerow(["patient_id", "mrn", "name", "bmi"])
            out.writerows(rows[part * size:(part + 1) * size])
    got = read_raw(spark, scratch_dir, "patients").orderBy("load_seq").collect()
    assert [r.load_seq for r in got] == list(range(1, 61))
    assert [(r.patient_id, r.mrn, r.name, r.bmi) for r in got] == rows


def test_written_extracts_keep_odd_texts(spark, scratch_dir):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "load_seq long, name string")
    write_csv(df.repartition(1), os.path.join(scratch_dir, "patients.csv"))
    back = read_raw(spark, scratch_dir, "patients").orderBy("load_seq").collect()
    assert [r.name for r in back] == ODD_TEXTS
    part, = glob.glob(os.path.join(scratch_dir, "patients.csv", "part-*"))
    with open(part, newline="") as file:
        assert sorted(r[1] for r in list(csv.reader(file))[1:]) == sorted(t or "" for t in ODD_TEXTS)


def test_files_with_different_headers_are_refused(spark, scratch_dir):
    for name, header in (("patients-1.csv", "mrn,name"), ("patients-2.csv", "name,mrn")):
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(f"{header}\nx,y\n")
    with pytest.raises(Exception, match="header"):
        read_raw(spark, scratch_dir, "patients").collect()


def test_backups_are_no_deliveries_and_new_deliveries_are_noticed(spark, sf0001, scratch_dir):
    for name in ("patients", "billing"):
        read_raw(spark, sf0001, name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    claims = read_raw(spark, sf0001, "claims")
    claims.filter("load_seq % 3 > 0").write.parquet(os.path.join(scratch_dir, "claims.parquet"))
    before = runs.claims_cleaning(spark, scratch_dir).count()
    claims.write.parquet(os.path.join(scratch_dir, "claims_backup.parquet"))
    assert runs.claims_cleaning(spark, scratch_dir).count() == before
    claims.filter("load_seq % 3 = 0").write.parquet(os.path.join(scratch_dir, "claims-2.parquet"))
    assert runs.claims_cleaning(spark, scratch_dir).count() == runs.claims_cleaning(
        spark, sf0001).count() > before


def test_extracts_clean_like_the_raw_tables(spark, sf0001, scratch_dir):
    for name in RAW_SCHEMAS:
        table = read_raw(spark, sf0001, name)
        write_csv(table.orderBy("load_seq").drop("load_seq"), f"{scratch_dir}/csv/{name}.csv")
        blank = [F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes]
        table.select(*blank).write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    got, want = (clean_extracts(spark, f"{scratch_dir}/{kind}", f"{scratch_dir}/{kind}-out")
                 for kind in ("csv", "raw"))
    assert got.count() == want.count() > 1000
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_global_stats_hold_exact_quantiles(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    got = global_stats(df, "x", 0.9).first()
    assert (got["count"], got["median"]) == (8, np.median(values))
    assert got["quantile"] == pytest.approx(np.quantile(values, 0.9))
    empty = global_stats(df.filter("x is null"), "x").first()
    assert (empty["count"], empty["median"], empty["quantile"]) == (0, None, None)


def test_compressed_extracts_are_read_too(spark, sf0001, scratch_dir):
    table = read_raw(spark, sf0001, "billing")
    write_csv(table, os.path.join(scratch_dir, "billing.csv"), "gzip")
    assert glob.glob(f"{scratch_dir}/billing.csv/*.csv.gz")
    back = read_raw(spark, scratch_dir, "billing")
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_claim_summary_needs_no_join_and_counts_all_bills(spark, sf0001):
    run = cleaning_for(spark, sf0001)
    assert "Join" not in run.claim_summary()._jdf.queryExecution().optimizedPlan().toString()
    # Copies of a billing row, made up for the test: too many for one array.
    row = run.billing_raw.filter(F.col("claim_id") == run.billing.first()["claim_id"]).limit(1)
    many = Cleaning(run.patients_raw, run.claims_raw, run.billing_raw.unionByName(
        row.crossJoin(spark.range(500)).drop("id")))
    assert many.hot_claims == [row.first()["claim_id"]]
    want = dict(many.billing.groupBy("claim_id").count().collect())
    got = dict(many.claim_summary().select("claim_id", "n_billing_rows").collect())
    assert got == {claim: want.get(claim, 0) for claim in got} and max(got.values()) > 500
    assert len(got) == many.claims.count()
