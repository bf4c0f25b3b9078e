"""Stored detectors applied to fresh logs, and studies of what their training rows do to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import datasets as D
from ..operators import detectors as DT
from ..operators import evaluation as E
from ..operators import models as M
from ..operators import store as S
from ..session import materialize, new_run_dir, read_table
from ..sources import sinks
from .logs import log_batch_build
from .training import EXP, baseline_report, grid_select_of, raw_fit_of, scored_and_saved

#: First minutes of the flash crowd that are added to the training rows, by variant.
CROWD_ROWS = (0, 15)


def publish_site_detectors(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Fit a standardised logistic model for each site on its newest usable experiment and publish them all in
    ``folder`` as the newest version, with feature list, scaling, threshold and metrics."""
    store = read_table(spark, data_dir, "feature_store")
    dataset = D.training_dataset(store)
    sites = materialize(DT.newest_experiments(store, dataset))
    chosen = materialize(dataset.join(sites.select("experiment_id"), "experiment_id", "left_semi"))
    best, coefs, scaling = grid_select_of(chosen)
    best = materialize(best)
    table = DT.detector_table(sites, coefs, scaling, best, baseline_report(chosen, best, coefs, scaling))
    sinks.write_table(table, sinks.version_path(folder, (sinks.latest_version(spark, folder) or 0) + 1))


def site_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """The detectors that were published last in ``folder``."""
    last = sinks.latest_version(spark, folder)
    if last is None:
        raise FileNotFoundError(f"no detectors were published in {folder}")
    return spark.read.parquet(sinks.version_path(folder, last))


def log_day_detection(spark: SparkSession, data_dir: str, detectors: str | None = None) -> DataFrame:
    """batch_windows, log_objects, log_lines -> every minute of the batches built from the logs, with the attack
    probability its site's stored detector gives it and the action tier.

    ``detectors``: folder they were published in; nothing is trained then. Without it they are first published, from
    feature_store, in a fresh folder."""
    if detectors is None:
        detectors = new_run_dir(spark, "site_detectors")
        publish_site_detectors(spark, data_dir, detectors)
    scored = DT.score_by_site(log_batch_build(spark, data_dir), site_detectors(spark, detectors))
    return scored.select("batch_id", "site_id", "ts_min_utc", "rps", "label", "experiment_id", "p_attack",
                         F.when(F.col("p_attack").isNotNull(), S.decision_of(F.col("p_attack"))).alias("decision"))


def training_composition_study(spark: SparkSession, data_dir: str, num_trees: int = 300) -> DataFrame:
    """feature_store -> how flash-crowd minutes among the training rows change both retrained detectors' false alarms
    on the crowd and their catch of the unseen attack. All variants are fitted together, each as an experiment."""
    store = read_table(spark, data_dir, "feature_store")
    variant = lambda i: (F.col("experiment_id") * len(CROWD_ROWS) + i).alias("experiment_id")
    as_variant = lambda df, i: df.select(*(variant(i) if c == "experiment_id" else c for c in df.columns))
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    dataset = union([as_variant(D.training_dataset(store, c_head=n), i) for i, n in enumerate(CROWD_ROWS)])
    train = dataset.where(F.col("split") == "TRAIN").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_distinct("label").alias("labels")).where("labels = 2").drop("labels")
    train = materialize(train)
    dataset = materialize(dataset.where(F.col("split") != "TEST").join(train.select("experiment_id"), "experiment_id", "left_semi"))
    part = F.when((F.col("scenario") == "C") & (F.col("label") == 0), "crowd").when((F.col("scenario") == "D") & (F.col("label") == 1), "attack")
    judged = store.withColumn("split", part).where(F.col("split").isNotNull())
    minutes = union([as_variant(judged, i) for i in range(len(CROWD_ROWS))]).join(train.select("experiment_id"), "experiment_id", "left_semi")
    minutes = minutes.unionByName(dataset.where(F.col("split") == "VAL"))
    columns = ["experiment_id", "split", "label", "score"]
    forest = scored_and_saved(dataset, minutes, num_trees=num_trees).select(*columns, F.lit("rf").alias("detector"))
    logistic = M.logistic_score(M.model_inputs(minutes), raw_fit_of(dataset)).select(*columns, F.lit("lr").alias("detector"))
    scored = materialize(forest.unionByName(logistic))
    thresholds = E.threshold_grid(scored.where(F.col("split") == "VAL"), [*EXP, "detector"])
    alarms = scored.where(F.col("split") != "VAL").join(thresholds, [*EXP, "detector"], "left").where(
        F.col("score") >= F.coalesce("threshold", F.lit(0.5)))
    totals = minutes.where(F.col("split") != "VAL").groupBy("experiment_id").agg(
        F.count_if(F.col("split") == "crowd").alias("crowd_minutes"), F.count_if(F.col("split") == "attack").alias("attack_minutes"))
    found = alarms.groupBy("experiment_id").agg(*(
        F.count_if((F.col("detector") == d) & (F.col("split") == s)).alias(name)
        for d in ("lr", "rf") for s, name in (("crowd", f"{d}_false_alarms"), ("attack", f"{d}_detected"))))
    counts = ["crowd_minutes", "attack_minutes", *found.columns[1:]]
    rows = train.join(totals, "experiment_id", "left").join(found, "experiment_id", "left")
    number = F.pmod("experiment_id", F.lit(len(CROWD_ROWS)))
    return rows.select(((F.col("experiment_id") - number) / len(CROWD_ROWS)).cast("bigint").alias("experiment_id"),
                       F.get(F.array(*map(F.lit, CROWD_ROWS)), number.cast("int")).alias("crowd_rows"), "train_rows",
                       *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
