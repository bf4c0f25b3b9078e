"""Per-experiment forests: each experiment gets its own model, held-out minutes are classified
well, every row is scored by its own experiment's model, and a saved bundle reloads to the same
scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewatch.operators import models as M
from edgewatch.plans import training

FEATURES = training.SERVING_MODEL_FEATURES


def _minutes(rng, experiment_id, n, attack_high):
    """Made-up minute rows for the test: in experiment 1 attack minutes carry high traffic, in
    experiment 2 the rule is inverted, so a row scored by the wrong experiment's model fails."""
    rows = []
    for i in range(n):
        label = int(i % 4 == 0)
        high = (label == 1) == attack_high
        rps = float(rng.uniform(600, 1000) if high else rng.uniform(10, 120))
        rows.append({
            "experiment_id": experiment_id, "ts_min_utc": i, "label": label, "split": "TEST" if i % 3 == 0 else "TRAIN",
            "rps": rps, "cf_uniq_ip": int(rps / 4), "cnt_4xx": int(rps / 10), "cnt_5xx": int(rps / 50),
            # odd rows: a missing cf_rows falls back to rps
            "cf_rows": None if i % 7 == 0 else int(rps), "uri_entropy": float(rps / 200.0),
        })
    return rows


@pytest.fixture(scope="module")
def minutes(spark):
    rng = np.random.default_rng(7)
    rows = _minutes(rng, 1, 120, attack_high=True) + _minutes(rng, 2, 80, attack_high=False)
    rows += rows[:6]  # repeated rows
    schema = ("experiment_id long, ts_min_utc long, label int, split string, rps double, cf_uniq_ip long, "
              "cnt_4xx long, cnt_5xx long, cf_rows long, uri_entropy double")
    return spark.createDataFrame([tuple(r[k] for k in [
        "experiment_id", "ts_min_utc", "label", "split", "rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows",
        "uri_entropy"]) for r in rows], schema)


@pytest.fixture(scope="module")
def forests(minutes):
    return M.fit_forests(minutes.where("split = 'TRAIN'"), FEATURES, lambda experiment_id, forest: forest, num_trees=20)


def scored_by(rows, forests):
    scores = M.ForestScores(rows, FEATURES)
    for experiment_id, forest in forests.items():
        scores.add(experiment_id, forest)
    return scores.table()


def test_one_forest_per_experiment(forests):
    assert sorted(forests) == [1, 2]
    assert all(m.getNumTrees == 20 and m.numFeatures == len(FEATURES) for m in forests.values())


def test_held_out_minutes_scored_by_own_model(minutes, forests):
    held = minutes.where("split = 'TEST'")
    scored = scored_by(held, forests)
    assert scored.count() == held.count()
    # every feature column reads back, with a missing cf_rows filled from rps
    assert scored.select(*FEATURES).dropna().count() == held.count()
    acc = {r.experiment_id: r.acc for r in scored.groupBy("experiment_id").agg(
        F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double")).alias("acc")).collect()}
    assert acc[1] >= 0.95 and acc[2] >= 0.95


def test_bundle_round_trip_is_exact(spark, minutes, forests, tmp_path):
    metrics = spark.createDataFrame([(1, 0.5), (2, 0.5)], "experiment_id long, threshold double")
    root = training.new_bundle(str(tmp_path), "rf")
    a = training.scored_and_saved(minutes, minutes, root, num_trees=20).select("experiment_id", "ts_min_utc", "score")
    training.describe_bundle(root, metrics)
    b = training.score_with_bundle(minutes, root, forests).select("experiment_id", "ts_min_utc", F.col("score").alias("s2"))
    diff = a.join(b, ["experiment_id", "ts_min_utc"]).agg(F.max(F.abs(F.col("score") - F.col("s2")))).first()[0]
    assert diff == 0.0
    meta = spark.read.json(f"{root}/meta")
    assert sorted(r.experiment_id for r in meta.collect()) == [1, 2]


def test_experiment_without_rows_scores_nothing(minutes, forests):
    only_first = minutes.where("experiment_id = 1")
    scored = scored_by(only_first, forests)
    assert scored.count() == only_first.count()
    assert {r.experiment_id for r in scored.select("experiment_id").distinct().collect()} == {1}


def test_forests_are_dropped_once_used(minutes):
    """What is returned is what was made of each forest, not the forests."""
    made = M.fit_forests(minutes.where("split = 'TRAIN'"), FEATURES, lambda experiment_id, forest: forest.getNumTrees + experiment_id, num_trees=3)
    assert made == {1: 4, 2: 5}


def test_each_forest_is_fitted_once(minutes, tmp_path, monkeypatch):
    """A second job over the same rows fits nothing, in whatever order they come; a changed experiment costs one fit."""
    fits, estimator = [], M.forest_estimator
    monkeypatch.setattr(M, "forest_estimator", lambda *args, **options: fits.append(1) or estimator(*args, **options))
    train = minutes.where("split = 'TRAIN'")
    trees = lambda rows, **options: M.fit_forests(rows, FEATURES, lambda _, forest: forest.toDebugString, store=str(tmp_path), **{"num_trees": 3} | options)
    first = trees(train)
    assert len(fits) == 2
    assert trees(train.orderBy("rps")) == first and len(fits) == 2
    trees(train.where("experiment_id = 1 OR ts_min_utc > 4"))
    assert len(fits) == 3
    trees(train, num_trees=4)
    assert len(fits) == 5
