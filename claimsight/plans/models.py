"""Readmission classifiers on Spark MLlib: fits, test metrics, selection, cross-validation.

Three models are compared on the same stratified split:

* Logistic Regression: features centred and scaled with training statistics (population
  standard deviation, scale 1 for a constant feature), class-balancing row weights, L2
  penalty 1/2 ||beta||^2 on the summed weighted log-loss (unpenalised intercept). MLlib
  minimises the weighted mean loss plus regParam/2 ||beta||^2, so regParam is 1 / (sum of
  weights), which makes the two objectives proportional and their optimum identical.
* Random Forest: 100 trees, depth at most 8, at least 20 rows per leaf, square root of the
  feature count per split, bootstrap samples, class-balancing weights, seed 42.
* Gradient-boosted trees: 100 log-loss stages, depth 4, step 0.05, 80% row subsampling per
  stage, no weights, seed 42.

Predicted class is 1 when the positive-class probability exceeds 0.5. The feature table is
written once to the checkpoint folder. It isn't cached: each fit keeps its rows in memory in a form
of its own, and needs that memory. Large tables are therefore also fitted one model after another.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.numeric import round_half_even
from claimsight.operators.cleaning import drop_missing, keep_first
from claimsight.plans import evaluation as ev
from claimsight.plans.features import (LABEL, Encoder, FeatureTable, balance_weights, build_features,
                                       class_counts, standardization_stats, standardize,
                                       stratified_folds, stratified_split)
from claimsight.session import materialize
from claimsight.sources.tables import write_records

MODEL_NAMES = ["Logistic Regression", "Random Forest", "Gradient Boosting"]
SEED = 42
ROWS_AT_ONCE = 5_000_000        # rows that fits running at the same time may hold together
ROWS_PER_TASK = 250_000         # rows that a task of a tree fit reads from memory again and again


@dataclass
class Fitted:
    """A fitted model and how to score rows with it."""

    name: str
    model: object
    stats: DataFrame | None = None       # training standardization (logistic only)
    p: int = 0

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds ``probability`` (positive class) and ``prediction`` (probability > 0.5)."""
        src = rows
        if self.stats is not None:
            src = standardize(rows, self.stats, self.p, "_x")
        else:
            src = rows.withColumn("_x", F.col("features"))
        vec = src.withColumn("_vec", array_to_vector("_x"))
        out = self.model.transform(vec)
        prob = vector_to_array("probability")[1]
        return (out.withColumn("probability", prob)
                   .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                   .drop("_x", "_vec", "rawPrediction", "probability_vec")
                   .select(*rows.columns, "probability", "prediction"))


def _weighted(train: DataFrame) -> tuple[DataFrame, float]:
    w = balance_weights(train).select("label", F.col("weight").alias("_w"))
    counts = class_counts(train)
    k = len(counts)
    n = sum(counts.values())
    weights = {c: n / (k * m) for c, m in counts.items()}
    total = sum(counts[c] * weights[c] for c in counts)
    return train.join(F.broadcast(w), "label"), float(total)


def _dealt_out(train: DataFrame) -> DataFrame:
    """Large tables in more partitions than their files give: a tree fit holds each row in a form many
    times larger than on disk. Rows are put in order, so that seeded samples stay the same."""
    parts = -(-train.count() // ROWS_PER_TASK)
    if parts <= train.sparkSession.sparkContext.defaultParallelism:
        return train
    return train.repartition(parts, "features").sortWithinPartitions("features", "label")


def fit_logistic(train: DataFrame, names: list[str], max_iter: int = 1000,
                 tol: float = 1e-10) -> Fitted:
    p = len(names)
    stats = standardization_stats(train, names).cache()
    weighted, total_w = _weighted(train)
    data = standardize(weighted, stats, p, "_x").withColumn("_vec", array_to_vector("_x"))
    lr = LogisticRegression(featuresCol="_vec", labelCol="label", weightCol="_w",
                            regParam=1.0 / total_w, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter,
                            tol=tol, family="binomial", probabilityCol="probability_vec")
    model = lr.fit(data)
    model.setProbabilityCol("probability")
    return Fitted("Logistic Regression", model, stats, p)


def fit_random_forest(train: DataFrame, num_trees: int = 100, max_depth: int = 8,
                      min_leaf: int = 20, seed: int = SEED) -> Fitted:
    weighted, _ = _weighted(train)
    data = _dealt_out(weighted).withColumn("_vec", array_to_vector("features"))
    rf = RandomForestClassifier(featuresCol="_vec", labelCol="label", weightCol="_w",
                                numTrees=num_trees, maxDepth=max_depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
                                subsamplingRate=1.0, bootstrap=True, seed=seed)
    return Fitted("Random Forest", rf.fit(data))


def fit_gradient_boosting(train: DataFrame, stages: int = 100, max_depth: int = 4,
                          step: float = 0.05, subsample: float = 0.8,
                          seed: int = SEED) -> Fitted:
    data = _dealt_out(train).withColumn("_vec", array_to_vector("features"))
    gbt = GBTClassifier(featuresCol="_vec", labelCol="label", maxIter=stages,
                        maxDepth=max_depth, stepSize=step, subsamplingRate=subsample,
                        lossType="logistic", featureSubsetStrategy="all", seed=seed)
    return Fitted("Gradient Boosting", gbt.fit(data))


FITTERS = {
    "Logistic Regression": lambda train, names: fit_logistic(train, names),
    "Random Forest": lambda train, names: fit_random_forest(train),
    "Gradient Boosting": lambda train, names: fit_gradient_boosting(train),
}


def holdout_metrics(fitted: Fitted, test: DataFrame) -> DataFrame:
    """One row: model, auc_roc and the four counts with precision, recall, F1, accuracy."""
    scored = fitted.score(test)
    auc = ev.roc_auc(scored, "probability", "label").select("auc").scalar()
    counts = ev.metrics_from_counts(ev.confusion_counts(scored, F.col("prediction"), "label"))
    return counts.select(F.lit(fitted.name).alias("model"),
                         round_half_even(auc, 4).alias("auc_roc"),
                         "precision", "recall", "f1", "accuracy",
                         *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")])


def feature_importance(fitted: Fitted, names: list[str], k: int = 15) -> list[tuple]:
    """Top k (rank, feature, importance): normalised impurity importance for trees,
    absolute coefficient on scaled features for logistic regression."""
    model = fitted.model
    if hasattr(model, "featureImportances"):
        imp = list(model.featureImportances.toArray())
    elif hasattr(model, "coefficients"):
        imp = [abs(v) for v in model.coefficients.toArray()]
    else:
        return []
    order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))[:k]
    return [(r + 1, names[i], float(imp[i])) for r, i in enumerate(order)]


def fits_at_once(n_rows: int, most: int) -> int:
    """How many models to fit at the same time on tables of ``n_rows`` rows: small fits share the
    cluster, while a large one fills it alone."""
    return max(1, min(most, ROWS_AT_ONCE // max(n_rows, 1)))


class ModelRun:
    """The modelling job over one master table: features, split, fits, selection."""

    def __init__(self, master: DataFrame, seed: int = SEED, parallelism: int = 5):
        self.master = master
        self.seed = seed
        self.parallelism = parallelism

    @cached_property
    def table(self) -> FeatureTable:
        ft = build_features(self.master)
        return FeatureTable(materialize(ft.rows, "features"), ft.names)

    @cached_property
    def split(self) -> DataFrame:
        return materialize(stratified_split(self.table.rows, seed=self.seed), "split")

    @cached_property
    def at_once(self) -> int:
        return fits_at_once(self.table.rows.count(), self.parallelism)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col("is_test")).drop("is_test")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("is_test")).drop("is_test")

    @cached_property
    def fitted(self) -> dict[str, Fitted]:
        return {name: FITTERS[name](self.train, self.table.names) for name in MODEL_NAMES}

    def fit(self, name: str) -> Fitted:
        if "fitted" in self.__dict__:
            return self.fitted[name]
        cache = self.__dict__.setdefault("_single", {})
        if name not in cache:
            cache[name] = FITTERS[name](self.train, self.table.names)
        return cache[name]

    def metrics(self, name: str) -> DataFrame:
        cache = self.__dict__.setdefault("_metrics", {})
        if name not in cache:
            cache[name] = materialize(holdout_metrics(self.fit(name), self.test), "metrics")
        return cache[name]

    @cached_property
    def comparison(self) -> DataFrame:
        """position, model, auc_roc, f1, recall, is_best (highest rounded AUC, ties to the
        earlier model)."""
        # Small models train concurrently; each fit is its own set of Spark jobs. The
        # shared inputs are built first, once.
        _ = (self.train, self.test, self.table)
        with ThreadPoolExecutor(max_workers=min(self.at_once, len(MODEL_NAMES))) as pool:
            per_model = list(pool.map(lambda name: self.metrics(name).collect(), MODEL_NAMES))
        rows = [r for model_rows in per_model for r in model_rows]
        best = None
        for pos, r in enumerate(rows, start=1):
            if r["auc_roc"] is not None and (best is None or r["auc_roc"] > best[1]):
                best = (pos, r["auc_roc"])
        data = [(pos, r["model"], r["auc_roc"], r["f1"], r["recall"],
                 best is not None and pos == best[0]) for pos, r in enumerate(rows, start=1)]
        return self.master.sparkSession.createDataFrame(
            data, "position int, model string, auc_roc double, f1 double, recall double, "
                  "is_best boolean")

    @cached_property
    def best_name(self) -> str:
        return self.comparison.filter("is_best").select("model").first()["model"]

    @cached_property
    def roc_curves(self) -> DataFrame:
        """Every tenth ROC point of each model on the test rows."""
        scored = [self.fit(name).score(self.test).select(
            F.lit(name).alias("model"), "probability", "label") for name in MODEL_NAMES]
        return materialize(ev.roc_curve(reduce(DataFrame.unionByName, scored), "probability", "label",
                                        10, groups=["model"]), "roc-curves")

    def scoring(self) -> DataFrame:
        """Every labelled row scored by the best model trained on the training rows."""
        scored = self.fit(self.best_name).score(self.split)
        return scored.select("claim_id", "billing_row_id", "is_test", "probability",
                             F.col("prediction").cast("int"))

    def logistic_coefficients(self) -> DataFrame:
        model = self.fit("Logistic Regression").model
        names = self.table.names
        data = [(i, names[i], float(v)) for i, v in enumerate(model.coefficients.toArray())]
        data.append((-1, "intercept", float(model.intercept)))
        return self.master.sparkSession.createDataFrame(
            data, "index int, feature string, coefficient double")

    def importance(self, k: int = 15) -> DataFrame:
        rows = feature_importance(self.fit(self.best_name), self.table.names, k)
        return self.master.sparkSession.createDataFrame(
            rows, "rank int, feature string, importance double")

    @cached_property
    def cross_validation(self) -> DataFrame:
        """Five-fold AUC of the best model type refitted per fold on all labelled rows.

        The folds of a small table are fitted concurrently from driver threads, as MLlib's cross-validator
        does with ``parallelism``: each fit is its own set of Spark jobs sharing the cluster.
        """
        folds = materialize(stratified_folds(self.table.rows, 5, self.seed), "folds")
        best = self.best_name
        names = self.table.names

        def fold_auc(f: int) -> tuple[int, float | None]:
            train = folds.filter(F.col("fold") != f).drop("fold")
            hold = folds.filter(F.col("fold") == f).drop("fold")
            fitted = FITTERS[best](train, names)
            scored = fitted.score(hold)
            return f, ev.roc_auc(scored, "probability", "label").first()["auc"]

        with ThreadPoolExecutor(max_workers=self.at_once) as pool:
            aucs = sorted(pool.map(fold_auc, range(1, 6)))
        vals = [a for _, a in aucs if a is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((a - mean) ** 2 for a in vals) / len(vals)) if vals else None
        r4 = (lambda x: None if x is None else float(round(x, 4)))
        data = [(best, f, r4(a), r4(mean), r4(std)) for f, a in aucs]
        return self.master.sparkSession.createDataFrame(
            data, "model string, fold int, auc double, cv_auc_mean double, cv_auc_std double")

    def results(self) -> DataFrame:
        """One row per model with its test metrics; CV mean and std on the best model."""
        cv = self.cross_validation.first()
        rows = []
        for name in MODEL_NAMES:
            r = self.metrics(name).first()
            best = name == self.best_name
            rows.append((name, r["auc_roc"], r["precision"], r["recall"], r["f1"],
                         r["accuracy"], r["tp"], r["fp"], r["fn"], r["tn"], best,
                         cv["cv_auc_mean"] if best else None, cv["cv_auc_std"] if best else None))
        return self.master.sparkSession.createDataFrame(
            rows, "model string, auc_roc double, precision double, recall double, "
                  "f1 double, accuracy double, tp long, fp long, fn long, tn long, "
                  "is_best boolean, cv_auc_mean double, cv_auc_std double")


def backtest(master: DataFrame, parallelism: int = 5,
             fitters: dict | None = None) -> DataFrame:
    """Test the models on each admission year after training them on all earlier years.

    One row per ``test_year`` and ``model``: training claims, test claims, readmitted test claims
    and the AUC (4 places; null where either side lacks a class). Each claim counts once, however
    many billing rows it has. Medians, category levels, scaling and class weights come from the
    training claims alone.
    """
    fitters = fitters or FITTERS
    dated = drop_missing(master, [LABEL, "admission_date"])
    claims = materialize(keep_first(dated, ["claim_id"], ["billing_row_id"]), "backtest-claims")
    counts = {(r["admission_year"], r[LABEL]): r["n"] for r in claims.groupBy(
        "admission_year", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    years = sorted({year for year, _ in counts})

    def size(chosen: list[int], label: int | None = None) -> int:
        return sum(n for (year, y), n in counts.items() if year in chosen and label in (None, y))

    def prepare(year: int) -> tuple[DataFrame, DataFrame, list[str]]:
        before = claims.filter(F.col("admission_year") < year)
        encoder = Encoder.learn(before)
        train = encoder.apply(before)
        test = encoder.apply(claims.filter(F.col("admission_year") == year))
        return (materialize(train.rows, "backtest-train"),
                materialize(test.rows, "backtest-test"), train.names)

    def measure(task: tuple[int, str]) -> tuple:
        year, name = task
        past = [y for y in years if y < year]
        auc = None
        if all(size(side, label) for side in (past, [year]) for label in (0, 1)):
            train, test, names = tables[year]
            scored = fitters[name](train, names).score(test)
            auc = ev.roc_auc(scored, "probability", "label").select(
                round_half_even("auc", 4)).first()[0]
        return year, name, size(past), size([year]), size([year], 1), auc

    tasks = [(year, name) for year in years[1:] for name in fitters]
    with ThreadPoolExecutor(max_workers=fits_at_once(size(years), parallelism)) as pool:
        tables = dict(zip(years[1:], pool.map(prepare, years[1:]), strict=True))
        rows = list(pool.map(measure, tasks))
    return master.sparkSession.createDataFrame(
        rows, "test_year int, model string, n_train long, n_test long, n_positive long, "
              "auc_roc double")


_RUNS: dict[tuple[str, str], ModelRun] = {}


def model_run_for(spark: SparkSession, root: str, master: DataFrame) -> ModelRun:
    """The modelling run over one folder's master table, shared within the application until
    another master is given."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _RUNS or _RUNS[key].master is not master:
        _RUNS[key] = ModelRun(master)
    return _RUNS[key]


def write_results(run: ModelRun, out_root: str) -> DataFrame:
    """Write model results, their ROC curves and the best model's top features as JSON record sets."""
    base = out_root.rstrip("/")
    results = run.results()
    write_records(results, f"{base}/model_results")
    write_records(run.importance(), f"{base}/feature_importance")
    write_records(run.roc_curves, f"{base}/roc_curves")
    (run.master.sparkSession.createDataFrame(
        [(json.dumps({"best_model": run.best_name, "features": run.table.names}),)],
        "summary string").coalesce(1).write.mode("overwrite").text(f"{base}/model_summary"))
    return results
