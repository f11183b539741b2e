"""Readmission model input: feature vectors, stratified split, folds, weights, scaling.

Features, in vector order: 13 numeric columns, then 0/1 indicators for each categorical
column's distinct non-null values in ascending code-point order, the first value dropped
(a null category sets all of its indicators to 0). Numeric nulls take the exact median of
their column over the labelled rows.

Only bounded metadata reaches the driver: the category levels (a few dozen values), the
13 medians and the per-class row counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.hashing import seeded_hash
from claimsight.operators.aggregates import value_counts
from claimsight.operators.cleaning import drop_missing
from claimsight.operators.encoding import category_levels, one_hot
from claimsight.operators.ranking import around_rank, column_quantiles, rank_by_hash

NUMERIC_FEATURES = [
    "age", "bmi", "length_of_stay", "charge_amount", "reimbursed_amt", "revenue_gap",
    "collection_rate", "has_diabetes", "has_hypertension", "is_smoker", "is_high_risk",
    "claim_denied", "admission_month",
]
CATEGORICAL_FEATURES = ["gender", "payer_type", "department", "bmi_category", "age_group"]
LABEL = "readmit_30day"
KEY = ["claim_id", "billing_row_id"]


@dataclass
class FeatureTable:
    """Rows (claim_id, billing_row_id, features array<double>, label) and feature names."""

    rows: DataFrame
    names: list[str]


@dataclass
class Encoder:
    """What features need to know about a population: medians and category levels.

    Learned from one table, it can be applied to another, such as later years: nulls take the
    medians of the first table, and a category value that it did not have sets all indicators of
    its column to 0.
    """

    medians: dict[str, float | None]
    levels: dict[str, list[str]]

    @classmethod
    def learn(cls, labelled: DataFrame) -> Encoder:
        medians = column_quantiles(labelled, NUMERIC_FEATURES, [0.5])
        return cls({c: medians[c, 0.5] for c in NUMERIC_FEATURES},
                   category_levels(labelled, CATEGORICAL_FEATURES))

    def apply(self, labelled: DataFrame) -> FeatureTable:
        columns = {}
        for c in NUMERIC_FEATURES:
            columns[c] = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
        columns |= one_hot(self.levels, drop_first=True)
        # The feature names travel with the column as metadata, in vector order.
        features = F.array(*columns.values()).alias("features", metadata={"feature_names": list(columns)})
        return FeatureTable(labelled.select(*KEY, features, F.col(LABEL).cast("int").alias("label")),
                            list(columns))


def build_features(master: DataFrame) -> FeatureTable:
    """Feature vectors and labels for every master row with a label."""
    labelled = drop_missing(master, [LABEL])
    return Encoder.learn(labelled).apply(labelled)


def class_counts(rows: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (bounded: one entry per label value)."""
    return {r[label]: r["count"] for r in value_counts(rows, label).collect()}


def holdout_allocation(counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in total, split by largest remainder, ties to
    the smaller label. Exact integer arithmetic."""
    n = sum(counts.values())
    if n == 0:
        return {}
    total = math.ceil(Fraction(str(test_share)) * n)
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: exactly ceil(share * n) test rows, each class getting the floor or
    ceiling of its share. Rows are picked by seeded hash of the row key within class.

    The last hash picked of each class decides about all other hashes, so the feature vectors
    are neither sorted nor shuffled. Only rows that share this hash are put in order.
    """
    h = seeded_hash(seed, "split", *KEY)
    picked, tied, places = F.lit(False), F.lit(False), F.lit(0)
    for label, quota in holdout_allocation(class_counts(rows), test_share).items():
        if quota == 0:
            continue
        mine = F.col("label") == label
        near, left = around_rank(rows.filter(mine).select(h.alias("_h")), "_h", quota)
        last = near.groupBy("_h").count().withColumn(
            "upto", F.sum("count").over(Window.orderBy("_h"))).filter(F.col("upto") >= left).orderBy("_h").first()
        picked = picked | (mine & (h < last["_h"]))
        tied = tied | (mine & (h == last["_h"]))
        places = F.when(mine, left - last["upto"] + last["count"]).otherwise(places)
    order = Window.partitionBy("label").orderBy(*[F.col(c).asc_nulls_last() for c in KEY])
    ties = rows.filter(tied).withColumn("is_test", F.row_number().over(order) <= places)
    return rows.filter(~tied).withColumn("is_test", picked).unionByName(ties)


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` 1..k: the seeded within-class order dealt round-robin, so fold sizes
    within a class differ by at most one."""
    hashed = rows.withColumn("_h", seeded_hash(seed, "folds", *KEY))
    ranked = rank_by_hash(hashed, "_h", KEY, groups=["label"], out="_r")
    return ranked.withColumn("fold", (((F.col("_r") - 1) % k) + 1).cast("int")).drop("_h", "_r")


def balance_weights(rows: DataFrame) -> DataFrame:
    """One row per label: n_rows and weight n / (k * n_rows)."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    tot = counts.agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("k")).select(
        F.struct("n", "k").alias("t")).scalar()
    return counts.select("label", "n_rows",
                         (tot["n"] / (tot["k"] * F.col("n_rows"))).cast("double").alias("weight"))


def standardization_stats(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean, population std and scale (std, or 1 where std is 0) of every feature.

    One vector aggregate (MLlib's ``Summarizer``) over the feature column, however many
    features there are; its sample variance is turned into the population variance.
    """
    summary = rows.select(Summarizer.metrics("mean", "variance", "count").summary(
        array_to_vector("features")).alias("s")).select(
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("var"),
        F.col("s.count").alias("n"))
    n = F.col("n").cast("double")
    pop_std = F.sqrt(F.greatest(F.col("r.var") * (n - 1) / n, F.lit(0.0)))
    long = summary.select("n", F.posexplode(F.arrays_zip("mean", "var")).alias("index", "r"))
    labels = F.array(*[F.lit(x) for x in names])
    return long.select(F.col("index").cast("int"), F.element_at(labels, F.col("index") + 1)
                       .alias("feature"), F.col("r.mean").alias("mean"),
                       pop_std.alias("std")).withColumn(
        "scale", F.when(F.col("std") != 0, F.col("std")).otherwise(F.lit(1.0)))


def standardize(rows: DataFrame, stats: DataFrame, p: int,
                out: str = "scaled") -> DataFrame:
    """(x - mean) / scale per feature, with the statistics of another table (training)."""
    packed = stats.agg(F.sort_array(F.collect_list(F.struct("index", "mean", "scale")))
                       .alias("s")).select("s").scalar()
    # One element-wise expression over the whole vector keeps the generated code small
    # however many features there are.
    staged = rows.withColumns({"_means": packed["mean"], "_scales": packed["scale"]})
    centred = F.zip_with(F.col("features"), F.col("_means"), lambda x, m: x - m)
    scaled = F.zip_with(centred, F.col("_scales"), lambda x, s: x / s)
    return staged.withColumn(out, scaled).drop("_means", "_scales")
