"""Exact metrics against hand-computed values and a brute-force ROC curve."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from claimsight.plans.evaluation import (classification_metrics, confusion_matrix, roc_auc,
                                         roc_curve)


def test_auc_with_a_tie_counts_half(spark):
    rows = [(0.1, 0), (0.2, 0), (0.4, 0), (0.35, 1), (0.4, 1), (0.8, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    r = roc_auc(df, "s", "y").first()
    assert (r["n_pos"], r["n_neg"]) == (3, 3)
    assert abs(r["auc"] - 7.5 / 9) < 1e-12


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.3, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first()["auc"] is None


def test_metrics_from_published_counts(spark):
    rows = [(1, 1)] * 165 + [(0, 1)] * 1361 + [(1, 0)] * 190 + [(0, 0)] * 1900
    df = spark.createDataFrame(rows, "y int, p int")
    r = classification_metrics(df, F.col("p"), "y").first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.1081, 0.4648, 0.1754,
                                                                     0.5711)
    none = spark.createDataFrame([(1, 0)] * 355 + [(0, 0)] * 3261, "y int, p int")
    r = classification_metrics(none, F.col("p"), "y").first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 0.9018)
    cells = {(c["actual"], c["predicted"]): c["n"] for c in
             confusion_matrix(none, F.col("p"), "y").collect()}
    assert cells == {(0, 0): 3261, (0, 1): 0, (1, 0): 355, (1, 1): 0}


def _brute_roc(scores, labels):
    pts = sorted(set(scores), reverse=True)
    tps = [sum(1 for s, y in zip(scores, labels) if s >= t and y == 1) for t in pts]
    fps = [sum(1 for s, y in zip(scores, labels) if s >= t and y == 0) for t in pts]
    keep = [0] + [i for i in range(1, len(pts) - 1)
                  if (fps[i + 1] - 2 * fps[i] + fps[i - 1]) or (tps[i + 1] - 2 * tps[i] + tps[i - 1])]
    keep += [len(pts) - 1] if len(pts) > 1 else []
    tp = [0] + [tps[i] for i in keep]
    fp = [0] + [fps[i] for i in keep]
    return [(i, fp[i] / fp[-1], tp[i] / tp[-1]) for i in range(len(tp))]


def test_roc_curve_matches_brute_force(spark):
    rnd = random.Random(5)
    scores = [rnd.randint(0, 60) / 4 for _ in range(700)]
    labels = [1 if rnd.random() < 0.1 + s / 40 else 0 for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y int")
    for stride in (1, 10):
        got = sorted((r["position"], round(r["fpr"], 12), round(r["tpr"], 12))
                     for r in roc_curve(df, "s", "y", stride).collect())
        want = [(i, round(f, 12), round(t, 12)) for i, f, t in _brute_roc(scores, labels)
                if i % stride == 0]
        assert got == want


def test_roc_curves_of_several_models(spark):
    rnd = random.Random(6)
    rows = [(m, rnd.randint(0, 30 * k) / 8, int(rnd.random() < 0.4)) for k, m in enumerate("abc", 1)
            for _ in range(300 * k)] + [("one class", 0.5, 1), ("one class", 0.7, 1)]
    df = spark.createDataFrame(rows, "model string, s double, y int")
    got = {}
    for r in roc_curve(df, "s", "y", 1, groups=["model"]).collect():
        got.setdefault(r["model"], []).append((r["position"], round(r["fpr"], 12), round(r["tpr"], 12)))
    assert set(got) == set("abc")
    for m in "abc":
        want = _brute_roc(*zip(*[(s, y) for model, s, y in rows if model == m]))
        assert sorted(got[m]) == [(i, round(f, 12), round(t, 12)) for i, f, t in want]


def test_calibration_bins(spark):
    from claimsight.plans.evaluation import calibration_table
    rows = [(0.05, 0), (0.07, 1), (0.95, 1), (1.0, 1), (0.5, 0), (None, 1)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r["bin"]: (r["n"], r["mean_predicted_pct"], r["observed_pct"])
           for r in calibration_table(df, "p", "y").collect()}
    assert got == {0: (2, 6.0, 50.0), 5: (1, 50.0, 0.0), 9: (2, 97.5, 100.0)}
