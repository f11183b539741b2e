"""Features, split, folds, weights and model fits on small planted data."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from claimsight.plans.features import (balance_weights, stratified_folds, stratified_split,
                                       holdout_allocation)
from claimsight.plans import models
from claimsight.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, Encoder
from claimsight.plans.models import backtest, feature_importance, fit_logistic, fit_random_forest
from claimsight.sources.tables import read_report


def _rows(spark, n=600, seed=1):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        x = [rnd.gauss(0, 1), rnd.gauss(2, 3), float(rnd.random() < 0.3), 5.0]
        z = -1.5 + 1.2 * x[0] + 0.3 * x[1] + 0.8 * x[2]
        y = 1 if rnd.random() < 1 / (1 + math.exp(-z)) else 0
        data.append((f"C{i:05d}", i, x, y))
    return spark.createDataFrame(data, "claim_id string, billing_row_id long, "
                                       "features array<double>, label int")


def test_allocation_is_exact():
    assert holdout_allocation({0: 16395, 1: 1582}) == {0: 3280, 1: 316}
    alloc = holdout_allocation({0: 7, 1: 3, 2: 1})
    assert sum(alloc.values()) == math.ceil(0.2 * 11)


def test_split_sizes_and_layout_independence(spark):
    rows = _rows(spark)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    a = stratified_split(rows).select("claim_id", "is_test")
    b = stratified_split(rows.repartition(11)).select("claim_id", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    n = sum(counts.values())
    assert a.filter("is_test").count() == math.ceil(0.2 * n)
    per = {r["label"]: r["count"] for r in stratified_split(rows).filter("is_test")
           .groupBy("label").count().collect()}
    for c, k in counts.items():
        share = math.ceil(0.2 * n) * k / n
        assert per.get(c, 0) in (math.floor(share), math.ceil(share))


def test_split_leaves_the_vectors_where_they_are_and_counts_copies(spark):
    rows = _rows(spark, 40)
    copies = rows.unionByName(rows).unionByName(rows)
    split = stratified_split(copies)
    assert split.filter("is_test").count() == 24 and split.count() == 120
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan and "Join" not in plan and "_part" not in plan


def test_large_tables_are_fitted_one_model_after_another():
    assert [models.fits_at_once(n, 5) for n in (0, 180_000, 1_800_000, 18_000_000)] == [5, 5, 2, 1]


def test_tree_fits_deal_large_tables_out_the_same_way_each_time(spark, monkeypatch):
    rows = _rows(spark, 400)
    assert models._dealt_out(rows) is rows
    monkeypatch.setattr(models, "ROWS_PER_TASK", 5)
    dealt = [models._dealt_out(r) for r in (rows, rows.repartition(7))]
    assert dealt[0].rdd.getNumPartitions() == 80
    first, second = (d.rdd.glom().collect() for d in dealt)
    assert first == second and sum(map(len, first)) == 400


def test_fits_have_the_memory_for_themselves(spark):
    run = models.ModelRun(_planted_master(spark, 300))
    assert not run.table.rows.is_cached and not run.split.is_cached


def test_folds_are_balanced_within_class(spark):
    folds = stratified_folds(_rows(spark), 5)
    for r in folds.groupBy("label").agg(F.collect_list("fold").alias("f")).collect():
        sizes = [r["f"].count(k) for k in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_balance_weights_equalise_classes(spark):
    w = {r["label"]: (r["n_rows"], r["weight"]) for r in balance_weights(_rows(spark)).collect()}
    totals = [n * weight for n, weight in w.values()]
    assert abs(totals[0] - totals[1]) < 1e-9


def _newton(x, y, w, iters=50):
    n, p = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(p + 1)
    pen = np.eye(p + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (prob - y)) + pen @ beta
        hess = (xb * (w * prob * (1 - prob))[:, None]).T @ xb + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_reaches_the_penalised_optimum(spark):
    rows = _rows(spark, 500, 4)
    names = ["a", "b", "flag", "const"]
    fitted = fit_logistic(rows, names)
    local = rows.collect()
    x = np.array([r["features"] for r in local])
    y = np.array([r["label"] for r in local], dtype=float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    scale = np.where(std == 0, 1.0, std)
    xs = (x - mean) / scale
    k = {c: (y == c).sum() for c in (0.0, 1.0)}
    w = np.array([len(y) / (2 * k[v]) for v in y])
    beta = _newton(xs, y, w)
    got = np.array(list(fitted.model.coefficients.toArray()))
    assert abs(fitted.model.intercept - beta[0]) < 1e-4 + 1e-4 * abs(beta[0])
    assert np.all(np.abs(got - beta[1:]) < 1e-4 + 1e-4 * np.abs(beta[1:]))
    assert abs(got[3]) < 1e-8


def test_random_forest_learns_a_planted_signal(spark):
    rows = _rows(spark, 1500, 9)
    fitted = fit_random_forest(rows, num_trees=20, max_depth=4, min_leaf=5)
    scored = fitted.score(rows)
    from claimsight.plans.evaluation import roc_auc
    assert roc_auc(scored, "probability", "label").first()["auc"] > 0.7
    imp = feature_importance(fitted, ["a", "b", "flag", "const"])
    assert imp[0][1] == "a"
    assert abs(sum(v for _, _, v in imp) - 1.0) < 1e-9
    assert all(imp[i][2] >= imp[i + 1][2] for i in range(len(imp) - 1))


def test_standardization_stats_match_numpy(spark):
    from claimsight.plans.features import standardization_stats
    rows = _rows(spark, 300, 2)
    stats = {r["index"]: r for r in standardization_stats(rows, ["a", "b", "flag", "const"])
             .collect()}
    x = np.array([r["features"] for r in rows.collect()])
    for i in range(4):
        assert abs(stats[i]["mean"] - x[:, i].mean()) < 1e-9
        assert abs(stats[i]["std"] - x[:, i].std()) < 1e-9
    assert stats[3]["std"] == 0.0 and stats[3]["scale"] == 1.0
    assert stats[0]["feature"] == "a"


def _planted_master(spark, n=3000):
    """Claims of three years in which long stays lead to readmission; made up for the test."""
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        year, stay = 2020 + i % 3, rnd.randint(0, 30)
        payer = rnd.choice(["A", "B"] + ["C"] * (year == 2022))
        rows.append((f"C{i}", i, stay, int(rnd.random() < stay / 40), year, payer))
    made = spark.createDataFrame(rows, "claim_id string, billing_row_id long, length_of_stay int, "
                                       "readmit_30day int, admission_year int, payer_type string")
    made = made.withColumn("admission_date", F.make_date("admission_year", F.lit(5), F.lit(1)))
    for c in [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]:
        if c not in made.columns:
            made = made.withColumn(c, F.lit(1.0) if c in NUMERIC_FEATURES else F.lit("x"))
    return made


def test_encoder_values_come_from_the_training_rows(spark):
    master = _planted_master(spark, 300).withColumn(
        "bmi", F.when(F.col("billing_row_id") % 4 > 0, F.col("billing_row_id").cast("double")))
    train, test = master.filter("admission_year < 2022"), master.filter("admission_year = 2022")
    encoder = Encoder.learn(train)
    table = encoder.apply(test.withColumn("bmi", F.lit(None).cast("double")))
    known = [r.bmi for r in train.collect() if r.bmi is not None]
    at = {name: i for i, name in enumerate(table.names)}
    assert "payer_type_B" in at and "payer_type_C" not in at
    payers = {r.claim_id: r.payer_type for r in test.collect()}
    for r in table.rows.collect():
        assert r.features[at["bmi"]] == np.median(known)
        assert r.features[at["payer_type_B"]] == (payers[r.claim_id] == "B")


def test_backtest_trains_on_earlier_years_only(spark):
    master = _planted_master(spark)
    twice = master.unionByName(master.withColumn("billing_row_id", F.col("billing_row_id") + 10_000))
    seen = []

    def fit(train, names):
        seen.append(train.count())
        return fit_random_forest(train, num_trees=10, max_depth=4)
    got = {r.test_year: r for r in backtest(twice, fitters={"forest": fit}).collect()}
    assert {y: (r.n_train, r.n_test) for y, r in got.items()} == {2021: (1000, 1000), 2022: (2000, 1000)}
    assert sorted(seen) == [1000, 2000]
    labels = [r.readmit_30day for r in master.filter("admission_year = 2022").collect()]
    assert got[2022].n_positive == sum(labels)
    assert all(r.auc_roc > 0.65 for r in got.values())
    one_class = backtest(master.withColumn("readmit_30day", F.lit(0)), fitters={"forest": fit})
    assert {r.auc_roc for r in one_class.collect()} == {None}


def test_the_modelling_job_on_a_planted_signal(spark, scratch_dir, monkeypatch):
    """All three models, with fewer trees to save time."""
    monkeypatch.setattr(models, "FITTERS", {
        "Logistic Regression": fit_logistic,
        "Random Forest": lambda train, names: fit_random_forest(train, num_trees=10, max_depth=4),
        "Gradient Boosting": lambda train, names: models.fit_gradient_boosting(train, stages=5)})
    run = models.ModelRun(_planted_master(spark))
    results = {r.model: r for r in models.write_results(run, scratch_dir).collect()}
    assert list(results) == models.MODEL_NAMES
    tests = run.test.collect()
    for name, r in results.items():
        assert r.tp + r.fp + r.fn + r.tn == len(tests) == 600 and r.auc_roc > 0.65
        scored = [(s.probability, s.label) for s in run.fit(name).score(run.test).collect()]
        pairs = [(p > q) + (p == q) / 2 for p, y in scored if y for q, z in scored if not z]
        assert abs(r.auc_roc - np.mean(pairs)) < 1e-4
    best = max(results.values(), key=lambda r: r.auc_roc)
    assert [r.model for r in results.values() if r.is_best] == [best.model]
    folds = run.cross_validation.collect()
    assert len(folds) == 5 and abs(np.mean([f.auc for f in folds]) - best.cv_auc_mean) < 1e-4
    curves = read_report(spark, scratch_dir, "roc_curves").collect()
    assert {c.model for c in curves} == set(models.MODEL_NAMES)
    assert all(0 <= c.fpr <= 1 and 0 <= c.tpr <= 1 for c in curves)
