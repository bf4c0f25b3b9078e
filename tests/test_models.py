"""Logistic fits are the exact minimisers of their objectives (gradient vanishes); the z-scores
and class weights match a direct computation."""

import numpy as np
import pytest

from edgewatch.operators import datasets as D
from edgewatch.operators import models as M
from edgewatch.plans import training


def _train_arrays(spark, data_dir):
    ds = D.training_dataset(spark.read.parquet(f"{data_dir}/feature_store.parquet"))
    pdf = M.model_inputs(ds.where("split = 'TRAIN'")).toPandas()
    return pdf


def _grad(x, y, c, theta, strength, pen_b):
    xb = np.hstack([x, np.ones((len(x), 1))])
    reg = np.ones(xb.shape[1])
    reg[-1] = 1.0 if pen_b else 0.0
    m = y * (xb @ theta)
    p = 1 / (1 + np.exp(-m))
    return reg * theta + strength * xb.T @ (c * (p - 1) * y)


@pytest.fixture(scope="module")
def train_pdf(spark, sf001):
    return _train_arrays(spark, sf001)


def _weights(g):
    n = len(g)
    counts = g["label"].value_counts().to_dict()
    return g["label"].map(lambda v: n / (2 * counts[v])).to_numpy(float)


def test_raw_fit_is_optimal(spark, sf001, train_pdf):
    coefs = training.lr_raw_fit(spark, sf001).toPandas()
    for eid, g in train_pdf.groupby("experiment_id"):
        c = coefs[coefs.experiment_id == eid].set_index("term")["coef"]
        theta = np.array([c[f] for f in M.MODEL_FEATURES] + [c["intercept"]])
        x = g[M.MODEL_FEATURES].to_numpy(float)
        y = np.where(g["label"] == 1, 1.0, -1.0)
        gr = _grad(x, y, _weights(g), theta, 0.1, False)
        assert np.max(np.abs(gr)) < 1e-5 * max(1.0, np.max(np.abs(x)))


def test_standardized_fit_is_optimal(spark, sf001, train_pdf):
    coefs = training.lr_standardized_fit(spark, sf001).toPandas()
    for eid, g in train_pdf.groupby("experiment_id"):
        x = g[M.MODEL_FEATURES].to_numpy(float)
        sd = x.std(axis=0)
        sd[sd == 0] = 1.0
        z = (x - x.mean(axis=0)) / sd
        y = np.where(g["label"] == 1, 1.0, -1.0)
        for strength in M.LR_STRENGTHS:
            c = coefs[(coefs.experiment_id == eid) & (coefs.c == strength)].set_index("term")["coef"]
            theta = np.array([c[f] for f in M.MODEL_FEATURES] + [c["intercept"]])
            assert np.max(np.abs(_grad(z, y, _weights(g), theta, strength, True))) < 1e-6


def test_zscore_and_weights(spark, sf001, train_pdf):
    z = training.zscore_standardize(spark, sf001).toPandas()
    w = training.class_weights(spark, sf001).toPandas()
    for eid, g in train_pdf.groupby("experiment_id"):
        for f in M.MODEL_FEATURES:
            row = z[(z.experiment_id == eid) & (z.feature == f)].iloc[0]
            sd = g[f].std(ddof=0)
            assert row["mean"] == pytest.approx(g[f].mean())
            assert row["sd"] == pytest.approx(sd if sd != 0 else 1.0)
        for label, n_class in g["label"].value_counts().items():
            row = w[(w.experiment_id == eid) & (w.label == label)].iloc[0]
            assert row["weight"] == pytest.approx(len(g) / (2 * n_class))


def _linspace_best(scores, labels):
    lo, hi = scores.min(), scores.max()
    if lo == hi:
        return lo, 0.0
    step = (hi - lo) / 1000
    best = (-1.0, None)
    for k in range(1001):
        t = hi if k == 1000 else k * step + lo
        pred = scores >= t
        tp = np.sum(pred & (labels == 1))
        fp = np.sum(pred & (labels != 1))
        fn = np.sum(~pred & (labels == 1))
        d = 2 * tp + fp + fn
        f1 = 2 * tp / d if d else 0.0
        if f1 > best[0]:
            best = (f1, t)
    return best[1], best[0]


def test_grid_select_and_baseline_report(spark, sf001, tmp_path):
    ds = D.training_dataset(spark.read.parquet(f"{sf001}/feature_store.parquet"))
    pdf = M.model_inputs(ds).toPandas()
    coefs = training.lr_standardized_fit(spark, sf001).toPandas()
    chosen = {r.experiment_id: r for r in training.lr_grid_select(spark, sf001).collect()}
    report = {(r.experiment_id, r.split): r
              for r in training.lr_baseline_train(spark, sf001, out_dir=str(tmp_path / "lr")).collect()}
    for eid, g in pdf.groupby("experiment_id"):
        train, val, test = (g[g.split == s] for s in ("TRAIN", "VAL", "TEST"))
        x = train[M.MODEL_FEATURES].to_numpy(float)
        mu, sd = x.mean(axis=0), x.std(axis=0)
        sd[sd == 0] = 1.0

        def score(rows, c):
            w = coefs[(coefs.experiment_id == eid) & (coefs.c == c)].set_index("term")["coef"]
            z = (rows[M.MODEL_FEATURES].to_numpy(float) - mu) / sd
            return 1 / (1 + np.exp(-(z @ np.array([w[f] for f in M.MODEL_FEATURES]) + w["intercept"])))

        yv = val["label"].to_numpy()
        tuned = [(c, *_linspace_best(score(val, c), yv)) for c in M.LR_STRENGTHS]
        best_f1 = max(f for _, _, f in tuned)
        c, t, f = next(x for x in tuned if x[2] == best_f1)
        got = chosen[eid]
        assert got.c == c
        assert got.threshold == pytest.approx(t, rel=1e-9, abs=1e-12)
        assert got.val_f1 == pytest.approx(f)
        sv = score(val, c) >= t
        tp, fp, fn = np.sum(sv & (yv == 1)), np.sum(sv & (yv != 1)), np.sum(~sv & (yv == 1))
        r = report[(eid, "VAL")]
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
        ts = val["ts_min_utc"].to_numpy()
        if (yv == 1).any():
            start = ts[yv == 1].min()
            hits = ts[sv & (ts >= start)]
            exp_delay = None if len(hits) == 0 else int((hits.min() - start) / np.timedelta64(60, "s"))
            assert r.delay_min == exp_delay
        st = score(test, c) >= t
        yt = test["label"].to_numpy()
        rt = report[(eid, "TEST")]
        assert (rt.tp, rt.fp, rt.fn, rt.tn) == (np.sum(st & (yt == 1)), np.sum(st & (yt != 1)),
                                                 np.sum(~st & (yt == 1)), np.sum(~st & (yt != 1)))


def test_fit_that_does_not_converge_is_an_error(spark, sf001):
    train = M.model_inputs(M.with_weights(D.training_dataset(spark.read.parquet(f"{sf001}/feature_store.parquet")).where("split = 'TRAIN'")))
    with pytest.raises(RuntimeError, match="no convergence after 2 steps"):
        M.fit_logistic(train, [0.1], penalize_intercept=False, most_steps=2)
