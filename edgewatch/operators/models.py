"""Detector models per experiment: standardisation, class weights, logistic regressions and
random forests, plus scoring, threshold selection and model bundles.

Logistic regression: every experiment gets its own small model of five features. All models take
their Newton steps together, and each step sums loss, gradient and curvature over the training rows
in one aggregation, so one experiment may hold any share of them. Coefficients are joined to rows
by experiment and applied as an expression.

Random forest: Spark ML's ``RandomForestClassifier`` with balanced class weights.
"""

from __future__ import annotations

import concurrent.futures as cf
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import Any

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources import sinks

MODEL_FEATURES = ["rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows"]
LR_STRENGTHS = (0.1, 1.0, 10.0)
RAW_LR_STRENGTH = 0.1


def feature_input(name: str) -> Column:
    """A feature as models read it: a double, with 0 for null; a null ``cf_rows`` is taken as that row's ``rps``."""
    value = F.coalesce(F.col("cf_rows"), F.col("rps")) if name == "cf_rows" else F.col(name)
    return F.coalesce(value.cast("double"), F.lit(0.0))


def model_inputs(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The feature columns as models read them, after the others. Raises an error if one is missing."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*[c for c in df.columns if c not in features], *(feature_input(c).alias(c) for c in features))


def zscore_fit(train: DataFrame, keys: Sequence[str] = ("experiment_id",),
               features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per group and feature: mean and population deviation (a zero deviation becomes 1)."""
    x = model_inputs(train, features)
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = x.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.col(f"s_{c}") == 0, 1.0).otherwise(F.col(f"s_{c}")).alias("sd"))
        for c in features
    ])
    return wide.select(*keys, F.inline(rows))


def zscore_apply(df: DataFrame, params: DataFrame, keys: Sequence[str] = ("experiment_id",),
                 features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Replace each feature by (x - mean) / sd of its group."""
    wide = params.groupBy(*keys).pivot("feature", list(features)).agg(
        F.first(F.struct("mean", "sd")).alias("p")
    )
    x = model_inputs(df, features).join(wide.withColumnsRenamed({c: f"_p_{c}" for c in features}), list(keys))
    return x.select(
        *[c for c in x.columns if c not in features and not c.startswith("_p_")],
        *[((F.col(c) - F.col(f"_p_{c}.mean")) / F.col(f"_p_{c}.sd")).alias(c) for c in features],
    )


def class_weights(train: DataFrame, keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Balanced weights per group and label present: n / (2 * n_class)."""
    per = train.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_class"))
    tot = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per.join(tot, list(keys)).select(
        *keys, F.col("label").cast("int"), "n", "n_class",
        (F.col("n") / (2.0 * F.col("n_class"))).alias("weight"),
    )


def with_weights(train: DataFrame, keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    w = class_weights(train, keys).select(*keys, "label", "weight")
    return train.join(w, [*keys, "label"])


LR_COEF_SCHEMA = "experiment_id long, c double, term string, coef double"


class Descent:
    """Damped Newton steps of one model: the best point so far and the next one to evaluate."""

    def __init__(self, strength: float, penalty: np.ndarray):
        self.strength, self.penalty = strength, penalty
        self.point, self.step = np.zeros(len(penalty)), np.zeros(len(penalty))
        self.value, self.slope, self.scale, self.done = np.inf, 0.0, 1.0, False

    @property
    def trial(self) -> np.ndarray:
        return self.point - self.scale * self.step

    def evaluated(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Takes the sums over all rows at ``trial``: goes there if that helps, else tries half the step."""
        at = self.trial
        value = self.penalty @ at**2 / 2 + self.strength * loss
        rounding = 0.0 if np.isinf(self.value) else 1e-12 * (1 + self.value)
        if value > self.value - 1e-4 * self.scale * self.slope + rounding:
            self.scale /= 2
            return
        gradient = self.penalty * at + self.strength * gradient
        self.step = np.linalg.solve(np.diag(self.penalty + 1e-12) + self.strength * curvature, gradient)
        self.point, self.value, self.slope, self.scale = at, value, gradient @ self.step, 1.0
        if self.slope <= 1e-16 * (1 + value):  # a last full step squares the error that is left
            self.point, self.done = self.trial, True


def fit_logistic(train: DataFrame, strengths: Sequence[float], penalize_intercept: bool,
                 features: Sequence[str] = MODEL_FEATURES, most_steps: int = 200) -> DataFrame:
    """Balanced L2 logistic regression per experiment and strength C, the minimiser of
    1/2 (|w|^2 [+ b^2]) + C * sum of weight * log(1 + exp(-y (w.x + b))).

    ``train`` has ``experiment_id``, ``label``, a ``weight`` column and the (already scaled, if
    wanted) feature columns. Returns one row per experiment, C and term (features, 'intercept').
    Raises an error if a model has not converged after ``most_steps``."""
    spark, terms = train.sparkSession, [*features, "intercept"]
    size, penalty = len(terms), np.array([1.0] * len(features) + [float(penalize_intercept)])
    upper = list(zip(*np.triu_indices(size)))
    x = F.array(*(F.col(f).cast("double") for f in features), F.lit(1.0))
    y = F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    rows = train.where("experiment_id IS NOT NULL").select("experiment_id", "weight", y.alias("y"), x.alias("x")).persist()
    try:
        experiments = [r.experiment_id for r in rows.select("experiment_id").distinct().collect()]
        fits = {(e, float(c)): Descent(float(c), penalty) for e in experiments for c in strengths}
        for _ in range(most_steps):
            trials = [(e, c, fit.trial.tolist()) for (e, c), fit in fits.items() if not fit.done]
            if not trials:
                break
            points = spark.createDataFrame(trials, "experiment_id long, c double, at array<double>")
            margin = F.col("y") * sum(F.col("at")[i] * F.col("x")[i] for i in range(size))
            small = F.exp(-F.abs("margin"))
            terms_of = rows.join(F.broadcast(points), "experiment_id").withColumn("margin", margin).select(
                "experiment_id", "c", "x",
                (F.col("weight") * (F.greatest(-F.col("margin"), F.lit(0.0)) + F.log1p(small))).alias("loss"),
                (-F.col("weight") * F.col("y") / (1 + F.exp("margin"))).alias("first"),
                (F.col("weight") * small / (1 + small) ** 2).alias("second"))
            sums = terms_of.groupBy("experiment_id", "c").agg(
                F.sum("loss").alias("loss"),
                F.array(*(F.sum(F.col("first") * F.col("x")[i]) for i in range(size))).alias("gradient"),
                F.array(*(F.sum(F.col("second") * F.col("x")[int(i)] * F.col("x")[int(j)]) for i, j in upper)).alias("curvature"))
            for r in sums.collect():
                curvature = np.zeros((size, size))
                for (i, j), value in zip(upper, r.curvature):
                    curvature[i, j] = curvature[j, i] = value
                fits[r.experiment_id, r.c].evaluated(r.loss, np.array(r.gradient), curvature)
        if slow := sorted(key for key, fit in fits.items() if not fit.done):
            raise RuntimeError(f"no convergence after {most_steps} steps for experiment and C: {slow}")
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(e, c, term, float(v)) for (e, c), fit in fits.items() for term, v in zip(terms, fit.point)], LR_COEF_SCHEMA)


def logistic_score(rows: DataFrame, coefs: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Attach P(attack) = 1 / (1 + exp(-(w.x + b))) for each (experiment, C) model of ``coefs``."""
    wide = coefs.groupBy("experiment_id", "c").pivot("term", [*features, "intercept"]).agg(F.first("coef"))
    wide = wide.withColumnsRenamed({t: f"_w_{t}" for t in [*features, "intercept"]})
    j = rows.join(wide, "experiment_id")
    margin = F.col("_w_intercept")
    for f in features:
        margin = margin + F.col(f"_w_{f}") * F.col(f)
    return j.select(*rows.columns, "c", (1.0 / (1.0 + F.exp(-margin))).alias("score"))


def forest_estimator(num_trees: int = 300, max_depth: int = 30, seed: int = 42,
                     features_col: str = "features") -> RandomForestClassifier:
    """Balanced random forest: sqrt feature sampling per split, class weights from ``weight``,
    depth as deep as Spark allows."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt",
        maxBins=64, maxMemoryInMB=64, minInstancesPerNode=1, weightCol="weight", labelCol="label",
        featuresCol=features_col, probabilityCol="probability", rawPredictionCol="raw",
        predictionCol="prediction",
    )


def binary_label() -> Column:
    """The 0/1 label as a double tagged as a two-class nominal column, so Spark ML need not scan
    the data to count classes before each fit."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return F.col("label").cast("double").alias("label", metadata=meta)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(model_inputs(df, features))


#: Partitions of a forest's training rows. A fit passes over them once per tree level and draws its samples
#: partition by partition, so the number is fixed: it must not change a fitted forest.
FIT_PARTITIONS = 8


def dealt(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Training rows spread evenly over a fixed number of partitions, the same way on every run."""
    return df.repartition(partitions, F.xxhash64("features", "label")).sortWithinPartitions(F.xxhash64("features", "label"))


def fit_forests(train: DataFrame, features: Sequence[str], use: Callable[[int, RandomForestClassificationModel], Any],
                num_trees: int = 300, seed: int = 42, parallel: int = 4, partitions: int = FIT_PARTITIONS,
                store: str | None = None, copy_to: Callable[[int], str] | None = None) -> dict[int, Any]:
    """Fits one Spark ML forest per experiment and returns what ``use`` makes of each.

    ``use`` gets the experiment and its forest as soon as it is fitted, to score with it or sum it
    up. Forests aren't kept after that, so Spark's driver holds ``parallel`` of them at most. Each fit is a
    distributed Spark job over that experiment's rows, with a small node-statistics buffer.

    ``store`` is a folder that keeps forests under a hash of their training rows and settings. A forest that is
    found there is loaded, so only new or changed experiments are fitted. ``copy_to`` names a folder for each
    experiment in which its forest is saved as well."""
    spark = train.sparkSession
    data = assemble(with_weights(train), features).select("experiment_id", "label", "weight", "features")
    data = data.withColumn("label", binary_label()).persist()
    row = [F.xxhash64(F.lit(salt), "features", "label", "weight").cast("decimal(38,0)") for salt in (1, 2)]
    contents = data.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rows"), *(F.sum(h).alias(f"sum{i}") for i, h in enumerate(row)))

    def one(content: Row) -> tuple[int, Any]:
        eid, *rows = content
        kept = store and f"{store}/{sha256(repr((*map(str, rows), list(features), num_trees, seed, partitions)).encode()).hexdigest()}"
        # A forest's nodes are written last, so one that has them is whole.
        nodes = kept and sinks.finished_folder(spark, f"{kept}/*/data")
        path = nodes and nodes.removesuffix("/data")
        if path:
            forest = RandomForestClassificationModel.load(path)
        else:
            forest = forest_estimator(num_trees, seed=seed).fit(dealt(data.where(F.col("experiment_id") == eid), partitions))
            if kept:
                path = f"{kept}/{uuid.uuid4().hex}"
                forest.write().save(path)
        if copy_to and path:
            sinks.copy_folder(spark, path, copy_to(eid))
        elif copy_to:
            forest.write().save(copy_to(eid))
        return eid, use(eid, forest)

    try:
        with cf.ThreadPoolExecutor(max_workers=parallel) as pool:
            return dict(pool.map(one, sorted(contents.collect())))
    finally:
        data.unpersist()


class ForestScores:
    """P(attack) of rows by their own experiment's forest, one forest at a time.

    A Spark ML model scores a whole DataFrame, and its scoring function carries the model in
    every task, so the experiments are scored as separate jobs rather than one union (whose
    tasks would each carry every model). The rows are written once, partitioned by experiment,
    to the shared folder; each model reads only its experiment's partition and writes that
    partition's scores. N experiments cost one pass over the rows plus one read and write of
    each partition, and the lineage is cut there."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self.spark, self.columns, self.folder = rows.sparkSession, rows.columns, new_run_dir(rows.sparkSession, "forest_score")
        rows.where("experiment_id IS NOT NULL").write.partitionBy("experiment_id").parquet(f"{self.folder}/rows")
        self.staged = assemble(self.spark.read.schema(rows.schema).parquet(f"{self.folder}/rows"), features)
        self.kept = [c for c in rows.columns if c != "experiment_id"]

    def add(self, experiment_id: int, forest: RandomForestClassificationModel) -> None:
        """Scores the rows of one experiment."""
        part = forest.transform(self.staged.where(F.col("experiment_id") == experiment_id))
        part.select(*self.kept, vector_to_array("probability")[1].alias("score")).write.parquet(
            f"{self.folder}/scores/experiment_id={experiment_id}")

    def table(self) -> DataFrame:
        """The rows of all experiments added so far, with ``score``."""
        schema = self.staged.select(*self.kept, F.lit(0.0).alias("score"), "experiment_id").schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/scores").select(*self.columns, "score")


def best_by_val_f1(tuned: DataFrame) -> DataFrame:
    """Per experiment, the (C, threshold) with the highest validation F1, ties to the smallest C."""
    best = tuned.groupBy("experiment_id").agg(
        F.max(F.struct(F.col("f1"), (-F.col("c")).alias("neg_c"), F.col("threshold"))).alias("b")
    )
    return best.select("experiment_id", (-F.col("b.neg_c")).alias("c"), F.col("b.threshold").alias("threshold"),
                       F.col("b.f1").alias("val_f1"))
