"""The forest that all tasks grow together: right splits, every row used, stored and loaded whole."""

import numpy as np
import pytest
from pyspark.ml.util import DefaultParamsReader

from edgewatch.operators import models as M
from edgewatch.operators import shared_forest as S
from edgewatch.plans import training

FEATURES = ["rps", "uri_entropy"]


def made_up(spark, rows=4_000):
    """Invented minutes: an attack has many requests and few different paths. Every tenth row comes twice."""
    rng = np.random.default_rng(1)
    minutes = [(int(r), float(e), int(r > 600 and e < 2)) for r, e in zip(rng.integers(0, 1000, rows), rng.random(rows) * 5)]
    return spark.createDataFrame(minutes + minutes[::10], "rps int, uri_entropy double, label int")


@pytest.mark.parametrize("most", [200, 100_000])
def test_splits_over_all_tasks_and_in_one_find_the_rule(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(S, "GROWN_TOGETHER", most)
    rows = made_up(spark)
    forest = S.fit_shared(rows, FEATURES, num_trees=10)
    assert forest.trees == 10 and forest.feature.min() == -1
    forest.write().save(str(tmp_path / "forest"))
    scores = []
    for model in (forest, DefaultParamsReader.loadParamsInstance(str(tmp_path / "forest"), spark)):
        scored = model.transform(M.assemble(rows, FEATURES)).select("label", "probability").collect()
        scores.append([(r.label, r.probability[1]) for r in scored])
    assert scores[0] == scores[1]
    assert np.mean([(p >= 0.5) == label for label, p in scores[0]]) > 0.98


def test_copies_count_as_often_as_they_occur(spark):
    rows = spark.createDataFrame([(1, 0.0, 0)] * 900 + [(1, 0.0, 1)] * 100 + [(2, 0.0, 1)] * 800, "rps int, uri_entropy double, label int")
    cells = S.counted_cells(*(lambda x: (x, S.cut_points(x, 2)))(M.assemble(rows, FEATURES).select(
        S.vector_to_array("features").alias("features"), "label")))
    assert sorted((r.label, r.copies) for r in cells.collect()) == [(0, 900), (1, 100), (1, 800)]


def test_the_serving_forest_is_not_fitted_by_walking_all_rows_through_all_trees(spark, sf001, monkeypatch):
    def slow(*args, **kwargs):
        raise AssertionError("its time grows with the depth of the deepest tree")

    monkeypatch.setattr(M, "forest_estimator", slow)
    assert training.serving_model(spark, sf001, num_trees=5).trees == 5
