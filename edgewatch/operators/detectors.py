"""Logistic detectors kept as a table: one row each, with all that scoring needs.

A detector's row names the features it reads, how each is scaled and weighed, its threshold and how well
it did. Scoring looks features up by these names, so it needs neither the training rows nor the
feature list of the code that fitted it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .datasets import require_columns
from .models import feature_input


def newest_experiments(store: DataFrame, dataset: DataFrame) -> DataFrame:
    """``site_id`` and ``experiment_id`` of each site's newest experiment (latest minute, then highest id) whose TRAIN
    and VAL rows both hold quiet and attack minutes."""
    labels = dataset.where(F.col("split").isin("TRAIN", "VAL")).select("experiment_id", "split", "label").distinct()
    usable = labels.groupBy("experiment_id").count().where(F.col("count") == 4).select("experiment_id")
    last = store.groupBy("site_id", "experiment_id").agg(F.max("ts_min_utc").alias("last")).join(usable, "experiment_id")
    newest = last.groupBy("site_id").agg(F.max(F.struct("last", "experiment_id")).alias("newest"))
    return newest.select("site_id", "newest.experiment_id")


def detector_table(sites: DataFrame, coefs: DataFrame, scaling: DataFrame, best: DataFrame, report: DataFrame) -> DataFrame:
    """One row per site: ``experiment_id``, ``c``, ``threshold``, ``intercept``, ``features`` (name, mean, sd, weight) and
    ``metrics``, the rows of ``report``. ``coefs``, ``scaling``, ``best`` and ``report`` are those of the experiments."""
    chosen = coefs.join(best.select("experiment_id", "c", "threshold"), ["experiment_id", "c"])
    weights = chosen.withColumnRenamed("term", "feature").join(scaling, ["experiment_id", "feature"], "left")
    term = F.struct(F.col("feature").alias("name"), "mean", "sd", F.col("coef").alias("weight"))
    intercept = F.col("feature") == "intercept"
    models = weights.groupBy("experiment_id", "c", "threshold").agg(
        F.max(F.when(intercept, F.col("coef"))).alias("intercept"), F.sort_array(F.collect_list(F.when(~intercept, term))).alias("features"))
    metrics = report.groupBy("experiment_id").agg(F.collect_list(F.struct(*(c for c in report.columns if c != "experiment_id"))).alias("metrics"))
    return sites.join(models, "experiment_id").join(metrics, "experiment_id", "left")


def attack_probability(names: list[str]) -> Column:
    """The score of a row that has a detector's ``features`` and ``intercept``; ``names`` are all that detectors read."""
    values = F.create_map(*(part for name in names for part in (F.lit(name), feature_input(name))))
    margin = F.aggregate("features", F.col("intercept"), lambda sum_, f: sum_ + (values[f["name"]] - f["mean"]) / f["sd"] * f["weight"])
    return 1.0 / (1.0 + F.exp(-margin))


def score_by_site(rows: DataFrame, detectors: DataFrame) -> DataFrame:
    """``rows`` with ``experiment_id`` and ``p_attack`` of their site's detector, null where a site has none. Raises an
    error if a feature that a detector reads is missing."""
    read = detectors.select(F.explode("features.name").alias("name")).distinct().collect()
    names = sorted(r["name"] for r in read)
    require_columns(rows, names)
    score = attack_probability(names) if names else F.lit(None).cast("double")
    models = detectors.select("site_id", "experiment_id", "intercept", "features")
    return rows.join(models, "site_id", "left").withColumn("p_attack", score).drop("intercept", "features")


def numeric_features(table: DataFrame, without: tuple[str, ...] = ("experiment_id", "label"), prefixes: tuple[str, ...] = ("waf_",)) -> list[str]:
    """The table's numeric columns in their order, but for keys and labels and those whose source isn't there for all sites."""
    kinds = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [name for name, kind in table.dtypes if (kind in kinds or kind.startswith("decimal")) and name not in without and not name.startswith(prefixes)]
