"""Forests of many experiments: fitted together in tasks, not by a Spark job for each."""

from timeit import repeat

import numpy as np
import pytest

from edgewatch.operators import forests as FO
from edgewatch.operators import models as M
from edgewatch.plans import training

FEATURES = training.SERVING_MODEL_FEATURES


@pytest.fixture
def no_single_fits(monkeypatch):
    def fit(*_, **__):
        raise AssertionError("a small experiment needs no job of its own")

    monkeypatch.setattr(M, "forest_estimator", fit)


@pytest.fixture(scope="module")
def minutes(spark):
    """Made-up minutes of two experiments: attacks have many requests in the first and few in the second."""
    rng, rows = np.random.default_rng(3), []
    for experiment in (1, 2):
        for i in range(240):
            label = int(i % 4 == 0)
            rps = float(rng.uniform(600, 1000) if (label == 1) == (experiment == 1) else rng.uniform(10, 120))
            rows.append((experiment, i, label, "TEST" if i % 3 == 0 else "TRAIN", rps, int(rps / 4), int(rng.integers(9)), 0, None if i % 7 == 0 else int(rps), float(rng.uniform(0, 5))))
    rows += rows[:6]
    return spark.createDataFrame(rows, "experiment_id long, ts_min_utc long, label int, split string, rps double, cf_uniq_ip long, "
                                       "cnt_4xx long, cnt_5xx long, cf_rows long, uri_entropy double").persist()


def test_forest_summaries(spark, data_root, no_single_fits):
    forests = training.rf_fit(spark, f"{data_root}/sf0.001", num_trees=4).collect()
    assert forests and all(f.num_trees == 4 and f.total_nodes >= 4 and abs(sum(f.importances.values()) - 1) < 1e-6 for f in forests)


def test_rows_are_scored_by_their_own_forest(minutes, no_single_fits, monkeypatch):
    monkeypatch.setattr(FO, "SCORED_TOGETHER", 50)
    held_out = minutes.where("split = 'TEST'")
    scored = training.scored_and_saved(minutes, held_out, num_trees=21).collect()
    assert len(scored) == held_out.count()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.95


def test_large_experiments_are_fitted_on_their_own(minutes, monkeypatch, tmp_path):
    fits, estimator = [], M.forest_estimator
    monkeypatch.setattr(M, "forest_estimator", lambda *args, **options: fits.append(1) or estimator(*args, **options))
    monkeypatch.setattr(FO, "MOST_ROWS", 162)  # the first has more training rows, with its copies
    scored = training.scored_and_saved(minutes, minutes, str(tmp_path), num_trees=5)
    again = training.score_with_bundle(minutes, str(tmp_path), [1, 2])
    columns = ["experiment_id", "ts_min_utc", "score"]
    assert len(fits) == 1 and scored.count() == minutes.count()
    assert sorted(scored.select(columns).collect()) == sorted(again.select(columns).collect())


def test_unchanged_forests_are_not_fitted_again(minutes, tmp_path):
    fit = lambda rows: FO.fit_table(rows, FEATURES, str(tmp_path), num_trees=3).drop("contents").orderBy("experiment_id").collect()
    runs = lambda: len(list((tmp_path / "tables").glob("*")))
    first = fit(minutes)
    assert fit(minutes.orderBy("rps")) == first and runs() == 1
    changed = fit(minutes.where("experiment_id = 1 OR ts_min_utc > 4"))
    assert changed[0] == first[0] and changed[1] != first[1] and runs() == 2


def test_forest_of_noise_fits_its_own_rows():
    """Trees grow until their leaves are pure, also in several goes."""
    rng = np.random.default_rng(5)
    x, label = rng.uniform(size=(60, 6)), rng.integers(0, 2, 60)
    forest = FO.grow_forest(x, label, np.ones(60), 50, 42)
    share = FO.attack_share(x, *(np.array(forest[c]) for c in ("roots", "feature", "value", "child")))
    assert ((share > 0.5) == (label == 1)).all() and forest["max_depth"] > 3


def test_purity_is_exact_and_quick():
    """Most of a fit goes into it, so it has to be quicker than numpy's sums over the short class axis, of which the plain formula has two."""
    weights = np.random.default_rng(1).uniform(0, 9, (2000, 3, 64, 2))
    assert (FO.purity(weights) == (weights**2).sum(-1) / weights.sum(-1)).all() and FO.purity(np.zeros((1, 2))) == 0
    quickest = lambda run: min(repeat(run, number=1, repeat=9))
    assert quickest(lambda: FO.purity(weights)) < 2.2 * quickest(lambda: weights.sum(-1))
