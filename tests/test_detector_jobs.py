"""The jobs that train, store and apply forests, with few trees over a small table."""

import pytest
from pyspark.sql import functions as F

from edgewatch.plans import training
from edgewatch.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_every_minute_is_judged_by_every_detector(spark, tables):
    alarms = training.model_alarms_of(spark, tables, num_trees=3).persist()
    stored = read_table(spark, tables, "feature_store")
    fitted = training.splits_of(spark, tables).where("split = 'TRAIN'").select("experiment_id").distinct()
    trained = stored.join(fitted, "experiment_id", "left_semi").count()
    counts = {r["detector"]: r["count"] for r in alarms.groupBy("detector").count().collect()}
    assert counts == {"rate": stored.count(), "rf": trained, "lr": trained}
    fits = F.when(F.col("detector") == "rate", F.col("score") > 500).otherwise(F.col("score") >= F.col("threshold"))
    assert not alarms.where(fits.cast("int") != F.col("alarm")).count()


def test_saved_detectors_score_like_the_fitted_ones(spark, tables):
    bundles = training.model_bundle(spark, tables, num_trees=3).collect()
    assert {r["detector"] for r in bundles} == {"rf", "lr"}
    assert all(r["max_score_diff"] == 0 and r["n_minutes"] > 0 for r in bundles)


def test_training_reports_and_summaries(spark, tables):
    report = training.rf_detector_train(spark, tables, num_trees=3).collect()
    assert {r["split"] for r in report} == {"VAL", "TEST"} and all(0 <= r["f1"] <= 1 for r in report if r["f1"] is not None)
    forests = training.rf_fit(spark, tables, num_trees=3).collect()
    assert forests and all(r["num_trees"] == 3 and abs(sum(r["importances"].values()) - 1) < 1e-6 for r in forests)
