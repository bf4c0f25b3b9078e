"""Published detectors: scoring loads what was stored and never fits."""

import pytest

from edgewatch.operators import models as M
from edgewatch.operators.store import decision_of
from edgewatch.plans import training


def test_latest_decision_loads_the_newest_published_detector(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path / "detectors")
    with pytest.raises(FileNotFoundError):
        training.newest_detector(spark, folder)
    training.publish_detector(spark, sf001, folder, num_trees=3)
    first, _ = training.newest_detector(spark, folder)
    training.publish_detector(spark, sf001, folder, num_trees=5)
    newest, features = training.newest_detector(spark, folder)
    assert newest != first and features == training.SERVING_MODEL_FEATURES

    def no_fit(*args, **kwargs):
        raise AssertionError("scoring must not fit a model")

    monkeypatch.setattr(M, "forest_estimator", no_fit)
    decided = training.latest_decision(spark, sf001, folder)
    sites = spark.read.parquet(f"{sf001}/feature_store.parquet").select("site_id").distinct().count()
    assert decided.count() == sites
    assert decided.where(decision_of(decided.p_attack) != decided.decision).count() == 0


def test_logistic_bundle_gives_the_same_coefficients(spark, tmp_path):
    coefs = spark.createDataFrame([(1, 0.1, "rps", 0.25), (1, 0.1, "intercept", -3.0), (2, 0.1, "rps", 1e-9)], M.LR_COEF_SCHEMA)
    metrics = spark.createDataFrame([(1, 0.5, 0.9)], "experiment_id long, threshold double, f1 double")
    training.save_logistic(coefs, metrics, str(tmp_path))
    assert sorted(training.load_logistic(spark, str(tmp_path)).collect()) == sorted(coefs.collect())
