"""Exact binary-classification metrics as distributed aggregates.

Scores are first grouped by distinct value (a hot score collapses to one row per task
before the shuffle); the ROC curve and the area under it are then prefix sums over the
distinct scores, computed partition by partition (see :mod:`claimsight.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.numeric import round_half_even
from claimsight.operators.ranking import every_nth, prefix_by_value
from claimsight.session import materialize


def _pos_neg_by_score(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    return (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(*groups, F.col(score).cast("double").alias("_s"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) == 0).alias("neg")))


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: n_pos, n_neg and the exact AUC (tied scores count half); null AUC when a
    class is missing."""
    by_score = _pos_neg_by_score(df, score, label)
    cum = prefix_by_value(by_score, "_s", ["neg"])
    neg_below = F.col("cum_neg") - F.col("neg")
    pairs = F.col("pos").cast("double") * (neg_below.cast("double") + F.col("neg") * 0.5)
    agg = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
                  F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
                  F.sum(pairs).alias("_pairs"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select("n_pos", "n_neg", auc.alias("auc"))


def confusion_counts(df: DataFrame, prediction: Column, label: str) -> DataFrame:
    """One row with tp, fp, fn and tn for a 0/1 prediction against a 0/1 label."""
    y, p = F.col(label), prediction
    return df.filter(y.isNotNull()).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def _zero_if_undefined(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))),
                      F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of class 1 and accuracy (4 places; 0 when undefined)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _zero_if_undefined(tp, tp + fp)
    recall = _zero_if_undefined(tp, tp + fn)
    f1 = _zero_if_undefined(F.lit(2.0) * precision * recall, precision + recall)
    accuracy = _zero_if_undefined(tp + tn, tp + fp + fn + tn)
    return counts.select(
        "*", round_half_even(precision, 4).alias("precision"),
        round_half_even(recall, 4).alias("recall"), round_half_even(f1, 4).alias("f1"),
        round_half_even(accuracy, 4).alias("accuracy"))


def classification_metrics(df: DataFrame, prediction: Column, label: str) -> DataFrame:
    """Counts plus precision, recall, F1 and accuracy in one row."""
    return metrics_from_counts(confusion_counts(df, prediction, label))


def confusion_matrix(df: DataFrame, prediction: Column, label: str) -> DataFrame:
    """Four rows (actual, predicted, n), empty cells kept as 0."""
    c = confusion_counts(df, prediction, label)
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )).alias("r")).select(F.col("r.actual").cast("int").alias("actual"),
                          F.col("r.predicted").cast("int").alias("predicted"),
                          F.col("r.n").cast("long").alias("n"))


def roc_curve(df: DataFrame, score: str, label: str, stride: int = 10,
              groups: Sequence[str] = ()) -> DataFrame:
    """ROC points (``groups``, position, fpr, tpr) by descending score threshold.

    One point per distinct score holds the negatives (fp) and positives (tp) scoring at
    least that value. Interior points where neither count's second difference is non-zero
    lie on a straight run and are dropped; the first and last points stay; (0, 0) is
    prepended. Points are numbered from 0 and every ``stride``-th is returned. A group (such as
    a model) without rows of both classes has no curve; without groups, its rates are null.

    Neighbouring points are found by equi-joins on their index, not by an ordered window,
    so no step needs the whole curve in one task.
    """
    groups = list(groups)
    by_score = _pos_neg_by_score(df, score, label, groups).withColumn("_one", F.lit(1))
    cum = prefix_by_value(by_score, "_s", ["pos", "neg", "_one"], descending=True, groups=groups)
    pts = materialize(cum.select(*groups, F.col("cum__one").alias("i"), F.col("cum_pos").alias("tp"),
                                 F.col("cum_neg").alias("fp")), "roc-points")
    # One row per group, so the broadcast is small.
    totals = F.broadcast(pts.groupBy(*groups).agg(
        F.max("i").alias("m"), F.max("tp").alias("P"), F.max("fp").alias("N")))

    def with_totals(points: DataFrame) -> DataFrame:
        return points.join(totals, groups) if groups else points.crossJoin(totals)
    prev = pts.select(*groups, (F.col("i") + 1).alias("i"), F.col("tp").alias("tp_prev"),
                      F.col("fp").alias("fp_prev"))
    nxt = pts.select(*groups, (F.col("i") - 1).alias("i"), F.col("tp").alias("tp_next"),
                     F.col("fp").alias("fp_next"))
    joined = with_totals(pts.join(prev, [*groups, "i"], "left").join(nxt, [*groups, "i"], "left"))
    bend = (((F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev")) != 0)
            | ((F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev")) != 0))
    keep = (F.col("i") == 1) | (F.col("i") == F.col("m")) | F.coalesce(bend, F.lit(False))
    kept = joined.filter(keep).select(*groups, "i", "tp", "fp", "P", "N").withColumn("_one", F.lit(1))
    numbered = prefix_by_value(kept, "i", ["_one"], groups=groups).withColumnRenamed(
        "cum__one", "position").select(*groups, "position", "tp", "fp", "P", "N")
    zero = F.lit(0).cast("long")
    if groups:
        origin = with_totals(pts.select(*groups).distinct())
    else:
        origin = with_totals(pts.sparkSession.range(1))
    curve = numbered.unionByName(origin.select(
        *groups, zero.alias("position"), zero.alias("tp"), zero.alias("fp"), "P", "N"))
    if groups:
        curve = curve.filter("P > 0 and N > 0")
    fpr = F.when(F.col("N") > 0, F.col("fp") / F.col("N").cast("double"))
    tpr = F.when(F.col("P") > 0, F.col("tp") / F.col("P").cast("double"))
    return (every_nth(curve, "position", stride)
                 .select(*groups, F.col("position").cast("int"), fpr.alias("fpr"), tpr.alias("tpr")))


def calibration_table(scored: DataFrame, probability: str, label: str,
                      bins: int = 10) -> DataFrame:
    """Reliability of predicted probabilities: rows per fixed-width probability bin, the
    mean predicted probability and the observed positive rate (both in percent, 2 places).
    Bin b covers [b / bins, (b + 1) / bins), the last bin including 1."""
    p = F.col(probability)
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    agg = (scored.filter(p.isNotNull() & F.col(label).isNotNull())
                 .groupBy(b.alias("bin"))
                 .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("_pred"),
                      F.avg(F.col(label).cast("double")).alias("_obs")))
    return agg.select(
        "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "n",
        round_half_even(F.col("_pred") * 100, 2).alias("mean_predicted_pct"),
        round_half_even(F.col("_obs") * 100, 2).alias("observed_pct")).orderBy("bin")
