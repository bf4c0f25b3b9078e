"""Stored logistic detectors, what their training rows do to them, and batches that miss requests."""

import pytest
from pyspark.sql import functions as F

from edgewatch.operators import detectors, models
from edgewatch.plans import detection, logs, training
from edgewatch.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_scoring_a_log_day_trains_nothing(spark, tables, tmp_path, monkeypatch):
    folder = str(tmp_path / "detectors")
    detection.publish_site_detectors(spark, tables, folder)
    stored = {r["site_id"]: r for r in detection.site_detectors(spark, folder).collect()}
    best = {r["experiment_id"]: r for r in training.lr_grid_select(spark, tables).collect()}
    assert stored
    for row in stored.values():
        assert abs(row["threshold"] - best[row["experiment_id"]]["threshold"]) < 1e-6 and row["c"] == best[row["experiment_id"]]["c"]
        assert {f["name"] for f in row["features"]} == set(models.MODEL_FEATURES) and {m["split"] for m in row["metrics"]} == {"VAL", "TEST"}

    def no_fit(*_, **__):
        raise AssertionError("scoring must not train")

    monkeypatch.setattr(models, "fit_logistic", no_fit)
    first = detection.log_day_detection(spark, tables, folder).collect()
    again = detection.log_day_detection(spark, tables, folder).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert len(first) == logs.built_batches(spark, tables).count()
    for row in first:
        known = row["site_id"] in stored
        assert (row["p_attack"] is not None) == (row["decision"] is not None) == known
        assert not known or row["experiment_id"] == stored[row["site_id"]]["experiment_id"]


def test_detectors_read_the_features_they_list(spark):
    model = "site_id string, experiment_id long, intercept double, features array<struct<name: string, mean: double, sd: double, weight: double>>"
    table = spark.createDataFrame([("a", 7, 0.5, [("more", 2.0, 4.0, 3.0), ("cf_rows", 0.0, 1.0, 0.1)])], model)
    rows = spark.createDataFrame([("a", 10, None, 6.0), ("a", 10, 20, None), ("b", 1, 1, 1.0)], "site_id string, rps long, cf_rows long, more double")
    got = [r["p_attack"] for r in detectors.score_by_site(rows, table).orderBy("site_id", F.desc("more")).collect()]
    expected = [1 / (1 + 2.718281828459045 ** -m) for m in (0.5 + 3.0 + 1.0, 0.5 - 1.5 + 2.0)]
    assert got[:2] == pytest.approx(expected) and got[2] is None
    with pytest.raises(ValueError, match="more"):
        detectors.score_by_site(rows.drop("more"), table)
    with pytest.raises(ValueError, match="cnt_4xx"):
        models.model_inputs(rows)


def test_new_numeric_columns_become_features(spark, tables):
    store = read_table(spark, tables, "feature_store")
    known = detectors.numeric_features(store)
    assert known == ["rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows", "uri_entropy"]
    assert detectors.numeric_features(store.withColumn("bytes", F.lit(1.5)).withColumn("note", F.lit("x"))) == [*known, "bytes"]


def test_flash_crowd_rows_in_training(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = detection.training_composition_study(spark, tables, num_trees=3).collect()
    store = read_table(spark, tables, "feature_store")
    crowd = {r[0]: r[1] for r in store.where("scenario = 'C' AND label = 0").groupBy("experiment_id").count().collect()}
    by_key = {(r["experiment_id"], r["crowd_rows"]): r for r in rows}
    assert len(by_key) == len(rows) and rows
    for (experiment, crowd_rows), row in by_key.items():
        assert row["crowd_minutes"] == crowd.get(experiment, 0)
        assert all(0 <= row[f"{d}_false_alarms"] <= row["crowd_minutes"] and 0 <= row[f"{d}_detected"] <= row["attack_minutes"] for d in ("lr", "rf"))
        if crowd_rows and (experiment, 0) in by_key:
            assert 0 <= row["train_rows"] - by_key[experiment, 0]["train_rows"] <= 15


def test_missed_requests_complete_the_batches(spark, tables):
    audit = {r["batch_id"]: r for r in logs.batch_completeness_audit(spark, tables).collect()}
    built = {r[0]: r[1] for r in logs.built_batches(spark, tables).groupBy("batch_id").agg(F.sum("rps")).collect()}
    assert {b: r["requests_total"] - r["requests_missed"] for b, r in audit.items()} == built
    assert any(r["requests_missed"] for r in audit.values()) and all(
        (r["requests_missed"] > 0) == (r["files_missed"] > 0) == (r["minutes_changed"] > 0) for r in audit.values())
