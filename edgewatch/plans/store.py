"""Jobs over the stored feature batches (``feature_store``): views, splits, timelines and the
evaluation of the error-score and rate detectors."""

from __future__ import annotations

import concurrent.futures as cf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import datasets as D
from ..operators import evaluation as E
from ..operators import store as S
from ..operators import timeline as TL
from ..session import new_run_dir, read_table
from ..sources import sinks

BATCH = ["batch_key"]
EXPERIMENT = ["experiment_id"]


def store_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_store")


def scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored minute with its error score."""
    return store_of(spark, data_dir).select(
        "batch_key", "experiment_id", "scenario", "ts_min_utc", "rps", "label",
        S.error_score().alias("score"),
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_preview(store_of(spark, data_dir))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.batch_profile(store_of(spark, data_dir))


def attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.attack_profile(store_of(spark, data_dir))


def latest_features_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_features_scan(store_of(spark, data_dir))


def latest_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_minute(store_of(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.serving_features(store_of(spark, data_dir))


def rate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rate_alarm(store_of(spark, data_dir))


def decision_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decision_tiers(store_of(spark, data_dir))


def alarm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alarm_table(store_of(spark, data_dir))


def feature_store_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every stored batch into the current (site, minute) table at ``table_dir`` (default: a
    fresh folder under the shared root) and return the table as written.

    Each merge writes a new complete version beside the last one. Readers take the newest finished
    version (``current_features``), so a merge that fails leaves the table as it was."""
    out = table_dir or new_run_dir(spark, "feature_store_upsert")
    return merge_features(out, store_of(spark, data_dir)).drop("change")


def merge_features(table_dir: str, batches: DataFrame) -> DataFrame:
    """Merge newly landed batches into the table at ``table_dir``, publish it as a new version and return
    it with ``change``: whether a site-minute was 'inserted', 'updated' by a new row, or 'kept'.

    Only the table and the given batches are read. Merging the same batches again keeps every row."""
    spark, keys = batches.sparkSession, ["site_id", "ts_min_utc"]
    last = sinks.latest_version(spark, table_dir)
    current = None if last is None else spark.read.parquet(sinks.version_path(table_dir, last))
    sinks.write_table(S.upsert_features(current, batches), sinks.version_path(table_dir, (last or 0) + 1))
    merged = current_features(spark, table_dir)
    if current is None:
        return merged.withColumn("change", F.lit("inserted"))
    before = current.select(*keys, F.col("batch_key").alias("_before"))
    change = F.when(F.col("_before").isNull(), "inserted").when(F.col("_before") == F.col("batch_key"), "kept").otherwise("updated")
    return merged.join(before, keys, "left").withColumn("change", change).drop("_before")


def current_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest finished version of a table that ``feature_store_upsert`` keeps."""
    last = sinks.latest_version(spark, table_dir)
    if last is None:
        raise FileNotFoundError(f"no finished version of a table in {table_dir}")
    return spark.read.parquet(sinks.version_path(table_dir, last))


def class_tail(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return D.class_tail(store_of(spark, data_dir), k)


def benign_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return D.benign_head(store_of(spark, data_dir), n)


def train_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_of(spark, data_dir)
    return D.train_pool(store, D.class_tail(store).drop("part"))


def dataset_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.training_dataset(store_of(spark, data_dir))


def training_dataset_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build TRAIN/VAL/TEST per experiment and write ``dataset_all``, ``split_train``,
    ``split_val`` and ``split_test`` (partitioned by experiment) plus ``split_stats`` under
    ``out_dir`` (default: a fresh folder under the shared root). Returns the written splits."""
    out = out_dir or new_run_dir(spark, "training_dataset_build")
    store = store_of(spark, data_dir)
    dataset = D.training_dataset(store)
    sinks.write_table(dataset, f"{out}/_splits")
    written = spark.read.parquet(f"{out}/_splits")
    tables = {"dataset_all": D.dataset_all(store)} | {
        f"split_{split.lower()}": written.where(F.col("split") == split).drop("split") for split in ("TRAIN", "VAL", "TEST")}
    with cf.ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: sinks.write_by_experiment(tables[name], f"{out}/{name}"), tables))
    sinks.write_table(D.split_stats(store, written), f"{out}/split_stats")
    return written


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_of(spark, data_dir)
    return D.split_stats(store, D.training_dataset(store))


def global_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.global_timeline(store_of(spark, data_dir))


def timeline_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_segments(store_of(spark, data_dir))


def alarm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.alarm_points(store_of(spark, data_dir), S.FROZEN_THRESHOLD, S.RATE_LIMIT)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_metrics(scored_batches(spark, data_dir), BATCH, S.FROZEN_THRESHOLD)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(scored_batches(spark, data_dir), BATCH)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_precision(scored_batches(spark, data_dir), BATCH)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(scored_batches(spark, data_dir), BATCH)


def threshold_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_pr(scored_batches(spark, data_dir), BATCH)


def threshold_linspace(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_linspace(scored_batches(spark, data_dir), BATCH)


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_grid(scored_batches(spark, data_dir), BATCH)


def detection_delay_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detection_delay_open(scored_batches(spark, data_dir), BATCH, S.FROZEN_THRESHOLD)


def detection_delay_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detection_delay_bounded(scored_batches(spark, data_dir), BATCH, S.FROZEN_THRESHOLD)


def scenario_metrics_of(store: DataFrame) -> DataFrame:
    alarms = E.detector_alarms(
        store,
        {"score": S.error_score() >= S.FROZEN_THRESHOLD, "rate": F.col("rps") > S.RATE_LIMIT},
        ["batch_key", "experiment_id", "scenario"],
    )
    return E.scenario_metrics(alarms, ["batch_key", "experiment_id", "scenario"]).select(
        "batch_key", "experiment_id", "scenario", "detector", "false_alarms", "true_alarms", "attack_minutes"
    )


def scenario_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics_of(store_of(spark, data_dir))


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detector_comparison(scenario_metrics_of(store_of(spark, data_dir)))


def split_report(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Quality per (experiment, split) of ``score`` at each experiment's threshold."""
    s = scored.join(thresholds.select("experiment_id", "threshold"), "experiment_id")
    keys = ["experiment_id", "split"]
    counts = E.confusion_counts(s, [*keys, "threshold"], F.col("threshold"))
    rates = E.with_rates(counts).withColumn(
        "accuracy",
        (F.col("tp") + F.col("tn")).cast("double") / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")),
    )
    return (
        rates.join(E.average_precision(scored, keys), keys, "left")
        .join(E.roc_auc(scored, keys), keys, "left")
    )


def scored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_of(spark, data_dir).where(F.col("split").isin("VAL", "TEST")).select(
        "experiment_id", "split", "ts_min_utc", "label", S.error_score().alias("score")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error score tuned on each experiment's VAL (best F1 on the PR curve), reported on VAL and TEST."""
    scored = scored_splits(spark, data_dir)
    thr = E.threshold_pr(scored.where(F.col("split") == "VAL"), EXPERIMENT)
    rep = split_report(scored, thr)
    return rep.select("experiment_id", "split", "threshold", "precision", "recall", "f1", "accuracy",
                      "pr_auc", "roc_auc")


def fixed_threshold_report(spark: SparkSession, data_dir: str, threshold: float = S.FROZEN_THRESHOLD) -> DataFrame:
    """Error score at a frozen threshold on VAL and TEST; TEST also gets counts, FP rate and
    specificity over max(tn + fp, 1)."""
    scored = scored_splits(spark, data_dir)
    thr = scored.select("experiment_id").distinct().withColumn("threshold", F.lit(float(threshold)))
    rep = split_report(scored, thr)
    test = F.col("split") == "TEST"
    neg = F.greatest(F.col("tn") + F.col("fp"), F.lit(1)).cast("double")
    return rep.select(
        "experiment_id", "split", "threshold", "precision", "recall", "f1", "accuracy", "pr_auc", "roc_auc",
        *[F.when(test, F.col(c)).alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.when(test, F.col("fp") / neg).alias("fp_rate"),
        F.when(test, F.col("tn") / neg).alias("specificity"),
    )
