"""Small hand-made inputs (made up for these tests) for the evaluation, dataset and label rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgewatch.operators import datasets as D
from edgewatch.operators import evaluation as E
from edgewatch.operators import labels as L
from edgewatch.operators import store as S

KEY = ["g"]


def scored(spark, neg, pos):
    rows = [("x", 0, s) for s in neg] + [("x", 1, s) for s in pos]
    return spark.createDataFrame(rows, "g string, label int, score double")


def one(df, col):
    return df.collect()[0][col]


def test_average_precision_and_auc(spark):
    df = scored(spark, [0.1, 0.4], [0.35, 0.8])
    assert one(E.average_precision(df, KEY), "pr_auc") == pytest.approx(0.833333, abs=1e-6)
    assert one(E.roc_auc(df, KEY), "roc_auc") == pytest.approx(0.75)


def test_three_tuners_break_ties_differently(spark):
    df = scored(spark, [0.2, 0.3], [0.7, 0.8])
    assert one(E.threshold_pr(df, KEY), "threshold") == pytest.approx(0.7)
    assert one(E.threshold_linspace(df, KEY), "threshold") == pytest.approx(0.3002, abs=1e-4)
    assert one(E.threshold_grid(df, KEY), "threshold") == pytest.approx(0.69, abs=1e-9)


def test_one_class_gives_half(spark):
    df = scored(spark, [0.2, 0.3], [])
    pr = E.threshold_pr(df, KEY).collect()[0]
    grid = E.threshold_grid(df, KEY).collect()[0]
    assert (pr.threshold, pr.f1) == (0.5, None)
    assert (grid.threshold, grid.f1) == (0.5, None)


def test_specificity_without_negatives(spark):
    df = scored(spark, [], [0.9, 0.1])
    assert one(E.confusion_metrics(df, KEY, 0.5), "specificity") == 1.0


def _timed(spark, alarms):
    base = dt.datetime(2026, 3, 2, 10, 0)
    rows = []
    for i in range(10):
        t = base + dt.timedelta(minutes=i)
        rows.append(("x", t, int(1 <= i <= 5), 1.0 if t in alarms else 0.0))
    return spark.createDataFrame(rows, "g string, ts_min_utc timestamp, label int, score double")


def test_detection_delays(spark):
    base = dt.datetime(2026, 3, 2, 10, 0)
    df = _timed(spark, {base + dt.timedelta(minutes=3)})
    assert one(E.detection_delay_open(df, KEY, 0.5), "delay_min") == 2
    assert one(E.detection_delay_bounded(df, KEY, 0.5), "delay_min") == pytest.approx(2.0)
    late = _timed(spark, {base + dt.timedelta(minutes=8)})
    assert one(E.detection_delay_open(late, KEY, 0.5), "delay_min") == 7
    assert one(E.detection_delay_bounded(late, KEY, 0.5), "delay_min") is None
    early = _timed(spark, {base})
    assert one(E.detection_delay_open(early, KEY, 0.5), "first_alarm") is None


def test_rate_rule_and_tiers(spark):
    df = spark.createDataFrame([(500, 0, 0), (501, 0, 0)], "rps bigint, cnt_4xx bigint, cnt_5xx bigint")
    assert [r[0] for r in df.select(S.rate_alarm_of()).collect()] == [0, 1]
    scores = spark.createDataFrame([(0.59,), (0.6,), (0.85,)], "s double")
    assert [r[0] for r in scores.select(S.decision_of(F.col("s"))).collect()] == ["NoAction", "Challenge", "Mitigate"]


def _store_rows(spark, values, scenario="A", label=0):
    base = dt.datetime(2026, 2, 23, 10, 0)
    rows = [("b", 1, "s", scenario, base + dt.timedelta(minutes=v), v, 0, 0, 0, v, None, None, None, label, "x", "y")
            for v in values]
    schema = ("batch_key string, experiment_id bigint, site_id string, scenario string, ts_min_utc timestamp, "
              "rps bigint, cf_uniq_ip bigint, cnt_4xx bigint, cnt_5xx bigint, cf_rows bigint, uri_entropy double, "
              "waf_uniq_ip bigint, waf_geo_entropy double, label int, batch_start_iso string, batch_end_iso string")
    return spark.createDataFrame(rows, schema)


def test_train_pool_drops_every_copy_of_a_repeated_row(spark):
    batch = _store_rows(spark, [1, 1, 2, 3])
    hold = _store_rows(spark, [3])
    assert sorted(r.rps for r in D.train_pool(batch, hold).collect()) == [2]
    empty = hold.where(F.lit(False))
    assert sorted(r.rps for r in D.train_pool(batch, empty).collect()) == [1, 1, 2, 3]


def test_interval_label_tests_the_minute_start(spark):
    grid = spark.createDataFrame(
        [("s", dt.datetime(2026, 3, 2, 10, m)) for m in range(4)], "site_id string, ts_min_utc timestamp")
    iv = spark.createDataFrame([
        ("s", dt.datetime(2026, 3, 2, 10, 0, 30), dt.datetime(2026, 3, 2, 10, 2), 1),
        ("s", dt.datetime(2026, 3, 2, 9, 0), dt.datetime(2026, 3, 2, 11, 0), 0),
    ], "site_id string, start_utc timestamp, end_utc timestamp, label int")
    lo, hi = F.lit(dt.datetime(2026, 3, 2, 10, 0)), F.lit(dt.datetime(2026, 3, 2, 10, 3))
    got = sorted((r.ts_min_utc.minute, r.label) for r in L.interval_label(grid, iv, lo, hi).collect())
    assert got == [(0, 0), (1, 1), (2, 1), (3, 0)]


def test_union_batches_and_csv_loading(spark, tmp_path):
    from edgewatch.sources.tables import load_table

    a = spark.createDataFrame([(1, "x")], "rps bigint, s string")
    b = spark.createDataFrame([(2,)], "rps bigint")
    u = D.union_batches(a, b, a)
    assert sorted((r.rps, r.s) for r in u.collect()) == [(1, "x"), (1, "x"), (2, None)]
    path = str(tmp_path / "METRICS.CSV")
    a.coalesce(1).write.option("header", True).csv(path)
    assert load_table(spark, path).columns == ["rps", "s"]
