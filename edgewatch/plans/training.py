"""Jobs that fit, tune, evaluate, store and apply the detectors, per experiment."""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import datasets as D
from ..operators import evaluation as E
from ..operators import forests as FO
from ..operators import models as M
from ..operators import store as S
from ..operators import timeline as TL
from ..operators.shared_forest import SharedForest, fit_shared
from ..session import materialize, new_run_dir, read_table, shared_root
from ..sources import sinks

EXP = ["experiment_id"]
SERVING_MODEL_FEATURES = ["rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows", "uri_entropy"]


def splits_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TRAIN/VAL/TEST rows, materialised once since every fit and report reuses them."""
    return materialize(D.training_dataset(read_table(spark, data_dir, "feature_store")))


def _train(dataset: DataFrame) -> DataFrame:
    return dataset.where(F.col("split") == "TRAIN")


def zscore_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and model feature: TRAIN mean and population deviation (0 -> 1)."""
    return M.zscore_fit(_train(splits_of(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of each experiment's TRAIN rows."""
    return M.class_weights(_train(splits_of(spark, data_dir)))


def standardized_fit_of(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = _train(dataset)
    params = M.zscore_fit(train)
    z = M.zscore_apply(M.with_weights(train), params)
    return M.fit_logistic(z, M.LR_STRENGTHS, penalize_intercept=True), params


def lr_standardized_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on z-scores, C in 0.1, 1, 10, with the
    intercept penalised too."""
    coefs, _ = standardized_fit_of(splits_of(spark, data_dir))
    return coefs


def raw_fit_of(dataset: DataFrame) -> DataFrame:
    train = M.model_inputs(M.with_weights(_train(dataset)))
    return M.fit_logistic(train, [M.RAW_LR_STRENGTH], penalize_intercept=False)


def lr_raw_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on unscaled features, C = 0.1."""
    return raw_fit_of(splits_of(spark, data_dir)).select("experiment_id", "term", "coef")


def grid_select_of(dataset: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    coefs, params = standardized_fit_of(dataset)
    val = M.zscore_apply(dataset.where(F.col("split") == "VAL"), params)
    scored = M.logistic_score(val, coefs)
    tuned = E.threshold_linspace(scored, ["experiment_id", "c"])
    return M.best_by_val_f1(tuned), coefs, params


def lr_grid_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the C and threshold of the standardised model with the best VAL F1."""
    best, _, _ = grid_select_of(splits_of(spark, data_dir))
    return best


def lr_baseline_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardise, fit for C in 0.1/1/10, select on VAL, and report: a VAL row (C, threshold,
    precision, recall, F1, detection delay) and a TEST row (FP rate, specificity, counts).
    Both reports are also written as CSV with a header under ``out_dir``."""
    dataset = splits_of(spark, data_dir)
    report = baseline_report(dataset, *grid_select_of(dataset))
    out = out_dir or new_run_dir(spark, "lr_baseline_train")
    sinks.write_table(report, f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    sinks.write_report_csv(written.where(F.col("split") == "VAL"), f"{out}/lr_val_metrics")
    sinks.write_report_csv(written.where(F.col("split") == "TEST"), f"{out}/lr_test_metrics")
    return written


def baseline_report(dataset: DataFrame, best: DataFrame, coefs: DataFrame, params: DataFrame) -> DataFrame:
    """The VAL and TEST rows of each experiment's chosen standardised model."""
    chosen = coefs.join(best.select("experiment_id", "c", "threshold"), ["experiment_id", "c"], "left_semi")
    rows = M.zscore_apply(dataset.where(F.col("split").isin("VAL", "TEST")), params)
    scored = M.logistic_score(rows, chosen).join(best.select("experiment_id", "threshold"), "experiment_id")
    counts = E.with_rates(E.confusion_counts(scored, ["experiment_id", "split", "threshold"], F.col("threshold")))
    val_scored = scored.where(F.col("split") == "VAL")
    delay = _open_delay_at(val_scored)
    val = counts.where(F.col("split") == "VAL").join(best.select("experiment_id", "c"), "experiment_id").join(
        delay, "experiment_id", "left")
    test = counts.where(F.col("split") == "TEST")
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    val_rows = val.select(
        "experiment_id", "split", "c", "threshold", "precision", "recall", "f1", "delay_min",
        *[null_d.alias(c) for c in ("fp_rate", "specificity")], *[null_l.alias(c) for c in ("tp", "fp", "fn", "tn")],
    )
    test_rows = test.select(
        "experiment_id", "split", *[null_d.alias(c) for c in ("c", "threshold", "precision", "recall", "f1")],
        null_l.alias("delay_min"), "fp_rate", "specificity", "tp", "fp", "fn", "tn",
    )
    return val_rows.unionByName(test_rows)


def _open_delay_at(scored: DataFrame) -> DataFrame:
    """Open detection delay where each row carries its own ``threshold``."""
    start = scored.where(F.col("label") == 1).groupBy("experiment_id").agg(F.min("ts_min_utc").alias("_s"))
    j = scored.join(start, "experiment_id")
    first = j.groupBy("experiment_id", "_s").agg(
        F.min(F.when((F.col("score") >= F.col("threshold")) & (F.col("ts_min_utc") >= F.col("_s")),
                     F.col("ts_min_utc"))).alias("_f")
    )
    return first.select(
        "experiment_id",
        F.floor((F.unix_seconds("_f") - F.unix_seconds("_s")) / 60).cast("bigint").alias("delay_min"),
    )


def _forest_summary(experiment_id: int, forest: RandomForestClassificationModel) -> tuple:
    importances = {f: float(v) for f, v in zip(SERVING_MODEL_FEATURES, forest.featureImportances.toArray())}
    return experiment_id, forest.getNumTrees, int(forest.totalNumNodes), max(t.depth for t in forest.trees), importances


def forest_store(spark: SparkSession) -> str:
    """The shared folder of fitted forests. Jobs over the same training rows fit each forest once between them."""
    return f"{shared_root(spark)}/edgewatch/forests"


def rf_fit(spark: SparkSession, data_dir: str, num_trees: int = 300) -> DataFrame:
    """One class-balanced forest of ``num_trees`` trees (seed 42) per experiment's TRAIN rows.
    Returns a summary per experiment: trees, nodes, depth and feature importances."""
    train = _train(splits_of(spark, data_dir))
    large = FO.large_experiments(train)
    of_large = F.col("experiment_id").isin(large)
    forests = FO.fit_table(train.where(~of_large), SERVING_MODEL_FEATURES, forest_store(spark), num_trees)
    summary = forests.select("experiment_id", "num_trees", F.size("feature").alias("total_nodes"), "max_depth", F.map_from_arrays(
        F.array(*map(F.lit, SERVING_MODEL_FEATURES)), "importances").alias("importances"))
    if not large:
        return summary
    rows = M.fit_forests(train.where(of_large), SERVING_MODEL_FEATURES, _forest_summary, num_trees, store=forest_store(spark))
    return summary.unionByName(spark.createDataFrame(
        list(rows.values()), "experiment_id long, num_trees int, total_nodes int, max_depth int, importances map<string,double>"))


def scored_and_saved(dataset: DataFrame, rows: DataFrame, bundle: str | None = None, num_trees: int = 300) -> DataFrame:
    """``rows`` with the ``score`` of their experiment's forest, fitted on the TRAIN rows of ``dataset``.
    The forests are also saved in ``bundle``, if one is named: as one table, and each large experiment's on its own."""
    train, store = _train(dataset), forest_store(rows.sparkSession)
    large = FO.large_experiments(train)
    of_large = F.col("experiment_id").isin(large)
    forests = FO.fit_table(train.where(~of_large), SERVING_MODEL_FEATURES, store, num_trees)
    if bundle:
        forests = rows.sparkSession.read.parquet(sinks.write_table(forests, f"{bundle}/forests"))
    scored = FO.score_table(rows.where(~of_large), forests, SERVING_MODEL_FEATURES)
    if not large:
        return scored
    scores = M.ForestScores(rows.where(of_large), SERVING_MODEL_FEATURES)
    M.fit_forests(train.where(of_large), SERVING_MODEL_FEATURES, scores.add, num_trees, store=store,
                  copy_to=partial(forest_path, bundle) if bundle else None)
    return scored.unionByName(scores.table())


def rf_detector_train(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_trees: int = 300) -> DataFrame:
    """Fit per-experiment forests, tune each threshold on VAL (best F1 on the PR curve), report
    VAL and TEST quality and the bounded detection delay on VAL, and save the model bundles."""
    dataset = splits_of(spark, data_dir)
    out = out_dir or new_run_dir(spark, "rf_detector_train")
    bundle = new_bundle(f"{out}/models", "rf")
    scored = scored_and_saved(dataset, dataset.where(F.col("split").isin("VAL", "TEST")), bundle, num_trees).persist()
    thr = E.threshold_pr(scored.where(F.col("split") == "VAL"), EXP)
    from .store import split_report
    report = split_report(scored.select("experiment_id", "split", "ts_min_utc", "label", "score"), thr)
    val = scored.where(F.col("split") == "VAL").join(thr.select("experiment_id", "threshold"), "experiment_id")
    delay = _bounded_delay_at(val)
    result = report.join(delay.withColumn("split", F.lit("VAL")), ["experiment_id", "split"], "left").select(
        "experiment_id", "split", "threshold", "precision", "recall", "f1", "accuracy", "pr_auc", "roc_auc",
        "delay_min",
    )
    sinks.write_table(result, f"{out}/metrics")
    written = spark.read.parquet(f"{out}/metrics")
    describe_bundle(bundle, written)
    scored.unpersist()
    return written


def _bounded_delay_at(scored: DataFrame) -> DataFrame:
    span = scored.where(F.col("label") == 1).groupBy("experiment_id").agg(
        F.min("ts_min_utc").alias("_s"), F.max("ts_min_utc").alias("_e"))
    j = scored.join(span, "experiment_id")
    first = j.groupBy("experiment_id", "_s").agg(F.min(F.when(
        (F.col("score") >= F.col("threshold")) & F.col("ts_min_utc").between(F.col("_s"), F.col("_e")),
        F.col("ts_min_utc"))).alias("_f"))
    return first.select("experiment_id", ((F.unix_seconds("_f") - F.unix_seconds("_s")) / 60.0).alias("delay_min"))


def new_bundle(prefix: str, tag: str) -> str:
    """Path of a new bundle of models: ``<prefix>/<tag>_<UTC stamp>``."""
    return f"{prefix}/{tag}_{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%SZ')}"


def forest_path(bundle: str, experiment_id: int) -> str:
    return f"{bundle}/experiment={experiment_id}/model"


def describe_bundle(bundle: str, metrics: DataFrame) -> None:
    """Adds the feature list, thresholds and metrics of each experiment's forest to a bundle."""
    meta = metrics.groupBy("experiment_id").agg(
        F.to_json(F.collect_list(F.struct(*[c for c in metrics.columns if c != "experiment_id"]))).alias("metrics")
    ).withColumn("features", F.lit(",".join(SERVING_MODEL_FEATURES)))
    meta.write.mode("overwrite").json(f"{bundle}/meta")


def score_with_bundle(rows: DataFrame, bundle: str, experiment_ids: Iterable[int]) -> DataFrame:
    """``rows`` with the ``score`` of their experiment's saved forest. Of those saved on their own, up to four are
    loaded at a time."""
    forests, wanted = rows.sparkSession.read.parquet(f"{bundle}/forests"), set(experiment_ids)
    large = wanted - {r.experiment_id for r in forests.select("experiment_id").collect()}
    of_large = F.col("experiment_id").isin(large)
    scored = FO.score_table(rows.where(~of_large), forests, SERVING_MODEL_FEATURES)
    if not large:
        return scored
    scores = M.ForestScores(rows.where(of_large), SERVING_MODEL_FEATURES)
    with cf.ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda e: scores.add(e, RandomForestClassificationModel.load(forest_path(bundle, e))), large))
    return scored.unionByName(scores.table())


def _alarm_thresholds(dataset: DataFrame, rf_scores: DataFrame, lr_scores: DataFrame) -> DataFrame:
    """Thresholds of both retrained detectors on each experiment's VAL rows, on the 0.01 grid."""
    rf_t = E.threshold_grid(rf_scores.where(F.col("split") == "VAL"), EXP).withColumn("detector", F.lit("rf"))
    lr_t = E.threshold_grid(lr_scores.where(F.col("split") == "VAL"), EXP).withColumn("detector", F.lit("lr"))
    return rf_t.unionByName(lr_t).select("experiment_id", "detector", "threshold")


def model_alarms_of(spark: SparkSession, data_dir: str, num_trees: int = 300) -> DataFrame:
    """Every stored minute scored by the experiment's retrained forest ('rf') and raw logistic
    model ('lr'), each with its VAL-tuned threshold, plus the rate rule ('rate')."""
    store = read_table(spark, data_dir, "feature_store")
    dataset = materialize(D.training_dataset(store))
    lr = raw_fit_of(dataset)
    every = store.withColumn("split", F.lit("ALL"))
    minutes = every.unionByName(dataset.where(F.col("split") == "VAL"))
    rf_s = scored_and_saved(dataset, minutes, num_trees=num_trees)
    lr_s = M.logistic_score(M.model_inputs(minutes), lr).drop("c")
    thr = _alarm_thresholds(dataset, rf_s, lr_s)
    keep = ["batch_key", "experiment_id", "scenario", "ts_min_utc", "rps", "label", "score"]
    both = (rf_s.where(F.col("split") == "ALL").select(*keep).withColumn("detector", F.lit("rf"))
            .unionByName(lr_s.where(F.col("split") == "ALL").select(*keep).withColumn("detector", F.lit("lr"))))
    # without validation rows there is nothing to tune on, so the threshold stays in the middle
    scored = both.join(thr, ["experiment_id", "detector"], "left").withColumn("threshold", F.coalesce("threshold", F.lit(0.5)))
    rate = store.select(*keep[:-1], F.col("rps").cast("double").alias("score")).withColumns(
        {"detector": F.lit("rate"), "threshold": F.lit(float(S.RATE_LIMIT))})
    models_alarm = scored.withColumn("alarm", (F.col("score") >= F.col("threshold")).cast("int"))
    rate_alarm = rate.withColumn("alarm", (F.col("score") > F.col("threshold")).cast("int"))
    return models_alarm.unionByName(rate_alarm).select(
        "batch_key", "experiment_id", "scenario", "ts_min_utc", "rps", "label", "detector", "score", "threshold", "alarm"
    )


def model_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_alarms_of(spark, data_dir)


def final_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrained forest and raw logistic detectors (0.01-grid thresholds) against the rate rule:
    per experiment and detector, false alarms over A and C and detected attack minutes of B and D."""
    alarms = model_alarms_of(spark, data_dir)
    metrics = E.scenario_metrics(alarms, ["experiment_id", "scenario"])
    return E.detector_comparison(metrics)


def final_alarm_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios A-D on one timeline per experiment, with where each detector alarms."""
    alarms = model_alarms_of(spark, data_dir).where(F.col("alarm") == 1)
    timeline = TL.global_timeline(read_table(spark, data_dir, "feature_store"))
    return timeline.join(alarms.select("batch_key", "ts_min_utc", "detector").distinct(),
                         ["batch_key", "ts_min_utc"]).select(
        "experiment_id", "detector", "minute_global", "scenario", "ts_min_utc", "rps", "label")


def model_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_trees: int = 300) -> DataFrame:
    """Save each experiment's forest and logistic model with features, threshold and metrics under a
    timestamped prefix, reload them and rescore VAL and TEST. Returns per experiment and detector the
    bundle path and the largest difference to the scores of the fitted model (0 when faithful)."""
    dataset = splits_of(spark, data_dir)
    coefs = raw_fit_of(dataset)
    root = new_bundle(f"{out_dir or new_run_dir(spark, 'model_bundle')}/models", "rf")
    rows = dataset.where(F.col("split").isin("VAL", "TEST"))
    forest = scored_and_saved(dataset, rows, root, num_trees)
    logistic = M.logistic_score(M.model_inputs(rows), coefs).drop("c")
    forest_thr = E.threshold_pr(forest.where(F.col("split") == "VAL"), EXP)
    logistic_thr = E.threshold_pr(logistic.where(F.col("split") == "VAL"), EXP)
    describe_bundle(root, forest_thr)
    save_logistic(coefs, logistic_thr, root)
    fitted = [r.experiment_id for r in coefs.select("experiment_id").distinct().collect()]
    forest_again = score_with_bundle(rows, root, fitted)
    logistic_again = M.logistic_score(M.model_inputs(rows), load_logistic(spark, root)).drop("c")
    checked = (_score_differences(forest, forest_again).join(forest_thr, "experiment_id").withColumn("detector", F.lit("rf"))
               .unionByName(_score_differences(logistic, logistic_again).join(logistic_thr, "experiment_id").withColumn("detector", F.lit("lr"))))
    return checked.select("experiment_id", "detector", F.lit(root).alias("bundle"), "threshold", "n_minutes", "max_score_diff")


def _score_differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """Per experiment: minutes, and the largest difference between two scorings of the same rows."""
    keys = ["experiment_id", "split", "batch_key", "ts_min_utc"]
    a = one.groupBy(*keys).agg(F.sort_array(F.collect_list("score")).alias("a"))
    b = other.groupBy(*keys).agg(F.sort_array(F.collect_list("score")).alias("b"))
    diff = a.join(b, keys).select("experiment_id", F.aggregate(
        F.arrays_zip("a", "b"), F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x["a"] - x["b"]))).alias("d"))
    return diff.groupBy("experiment_id").agg(F.max("d").alias("max_score_diff"), F.count(F.lit(1)).alias("n_minutes"))


def save_logistic(coefs: DataFrame, metrics: DataFrame, root: str) -> None:
    """Save the logistic models in a bundle: coefficients by feature, with thresholds and metrics."""
    sinks.write_table(coefs.join(metrics, "experiment_id", "left"), f"{root}/logistic")


def load_logistic(spark: SparkSession, root: str) -> DataFrame:
    """The coefficients of a bundle's logistic models, as ``logistic_score`` takes them."""
    return spark.read.parquet(f"{root}/logistic").select("experiment_id", "c", "term", "coef")


def serving_model(spark: SparkSession, data_dir: str, num_trees: int = 300) -> SharedForest:
    """A forest fitted on the TRAIN rows of every experiment together, for scoring new minutes."""
    return fit_shared(_train(splits_of(spark, data_dir)), SERVING_MODEL_FEATURES, num_trees)


def publish_detector(spark: SparkSession, data_dir: str, folder: str, num_trees: int = 300) -> None:
    """Fit the serving forest and publish it in ``folder`` as the newest version, with the features it reads.
    The version counts once all of it is written."""
    model = f"forest-{uuid.uuid4().hex[:12]}"
    serving_model(spark, data_dir, num_trees).write().save(f"{folder}/{model}")
    about = spark.createDataFrame([(model, SERVING_MODEL_FEATURES)], "model string, features array<string>")
    sinks.write_table(about, sinks.version_path(folder, (sinks.latest_version(spark, folder) or 0) + 1))


def newest_detector(spark: SparkSession, folder: str) -> tuple[str, list[str]]:
    """Path of the forest that was published last in ``folder``, and the features it reads."""
    last = sinks.latest_version(spark, folder)
    if last is None:
        raise FileNotFoundError(f"no detector was published in {folder}")
    about = spark.read.parquet(sinks.version_path(folder, last)).first()
    return f"{folder}/{about.model}", about.features


def detector_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the detector for the tables in ``data_dir`` is published. The first use fits it; later ones
    find it there, until ``publish_detector`` puts a newer one beside it."""
    folder = f"{shared_root(spark)}/edgewatch/detectors/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    if sinks.latest_version(spark, folder) is None:
        publish_detector(spark, data_dir, folder)
    return folder


def latest_decision(spark: SparkSession, data_dir: str, detectors: str | None = None) -> DataFrame:
    """Each site's newest stored minute scored by the published detector, with its action tier.
    ``detectors``: folder it was published in, by default the one for these tables."""
    path, features = newest_detector(spark, detectors or detector_folder(spark, data_dir))
    latest = S.latest_minute(read_table(spark, data_dir, "feature_store"))
    scored = DefaultParamsReader.loadParamsInstance(path, spark).transform(M.assemble(latest, features))
    p = vector_to_array("probability")[1]
    return scored.select("site_id", "batch_key", "ts_min_utc", p.alias("p_attack"), S.decision_of(p).alias("decision"))
