"""Streams equal their batch counterparts once every window is closed; restarts add nothing."""

import datetime as dt
import gzip
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgewatch.plans import logs
from edgewatch.streaming import firewall as SF
from edgewatch.streaming import logs as SL

from . import brute


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_minute_features_equals_batch_and_restart_repeats_nothing(spark, request, which):
    sf001 = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = SL.stream_minute_features(spark, sf001, out)
    reqs = brute.parsed(spark, sf001)
    acc = {}
    for v in reqs.values():
        k = (v["site_id"], v["ts"].replace(second=0))
        a = acc.setdefault(k, [0, set(), 0, 0])
        a[0] += 1
        if v["c_ip"]:
            a[1].add(v["c_ip"])
        c = brute.status_class(v["status"])
        a[2] += c == "4xx"
        a[3] += c == "5xx"
    exp = {k: (a[0], len(a[1]), a[2], a[3], a[0]) for k, a in acc.items()}
    rows = {(r.site_id, naive(r.ts_min_utc)): (r.rps, r.cf_uniq_ip, r.cnt_4xx, r.cnt_5xx, r.cf_rows)
            for r in got.collect()}
    assert rows == exp
    again = SL.stream_minute_features(spark, sf001, out)
    assert again.count() == len(exp)


def test_stream_ip_rate_limit_matches_sliding_windows(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    limit = 10
    got = {(naive(r.window_start), r.c_ip): r.n
           for r in SL.stream_ip_rate_limit(spark, sf001, out, limit=limit).collect()}
    reqs = brute.parsed(spark, sf001)
    counts = Counter()
    for v in reqs.values():
        if v["c_ip"]:
            m = v["ts"].replace(second=0)
            for back in range(5):
                counts[(m - dt.timedelta(minutes=back), v["c_ip"])] += 1
    exp = {k: n for k, n in counts.items() if n > limit}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_waf_minute_features_equals_batch(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = SF.stream_waf_minute_features(spark, data_dir, out)
    batch = logs.waf_minute_features(spark, data_dir)
    cols = ["source_id", "ts_min_utc", "waf_uniq_ip", F.round("waf_geo_entropy", 9).alias("e")]
    assert sorted(got.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_waf_log_delivery_layout_and_redaction(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    delivered = SF.waf_log_delivery(spark, sf001, out)
    src = spark.read.parquet(f"{sf001}/waf_events.parquet")
    good = src.where(F.col("event_ms").isNotNull() & F.col("http_request").isNotNull())
    assert delivered.count() == good.count()
    leaked = delivered.select(F.explode("http_request.headers").alias("h")).where(
        F.lower("h.name").isin("authorization", "cookie") & (F.col("h.value") != "REDACTED"))
    assert leaked.count() == 0
    hours = [d for d, _, files in os.walk(f"{out}/delivered") if any(f.endswith(".json.gz") for f in files)]
    assert hours and all("year=" in d and "month=" in d and "day=" in d and "hour=" in d for d in hours)
    errors = [os.path.join(d, f) for d, _, fs in os.walk(f"{out}/errors") for f in fs if f.endswith(".json.gz")]
    n_bad = sum(1 for p in errors for _ in gzip.open(p, "rt"))
    assert n_bad == src.count() - good.count()
    first = next(iter(gzip.open(errors[0], "rt"))) if errors else "{}"
    assert isinstance(json.loads(first), dict)


def test_stream_rate_alarms_are_the_minutes_over_the_limit(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    limit = 30
    alarms = {(r.site_id, naive(r.ts_min_utc)): r.rps
              for r in SL.stream_rate_alarms(spark, sf001, out, limit=limit).collect()}
    minutes = SL.stream_minute_features(spark, sf001, out).where(F.col("rps") > limit)
    assert alarms == {(r.site_id, naive(r.ts_min_utc)): r.rps for r in minutes.collect()}
    assert alarms and all(n > limit for n in alarms.values())
    again = SL.stream_rate_alarms(spark, sf001, out, limit=limit)
    assert again.count() == len(alarms)


def test_approximate_minute_stream_stays_within_bounds(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SL.parse_stream(spark, sf001, out)
    approx = SL.minute_feature_stream(SL.request_stream(spark, out), exact=False)
    SL.run_sink(approx, f"{out}/approx", f"{out}/_ck/approx")
    exact = SL.minute_feature_stream(SL.request_stream(spark, out), exact=True)
    SL.run_sink(exact, f"{out}/exact", f"{out}/_ck/exact")
    a = {(r.site_id, r.ts_min_utc): r.cf_uniq_ip for r in spark.read.parquet(f"{out}/approx").collect()}
    e = {(r.site_id, r.ts_min_utc): r.cf_uniq_ip for r in spark.read.parquet(f"{out}/exact").collect()}
    assert a.keys() == e.keys()
    assert all(abs(a[k] - e[k]) <= max(0.15 * e[k], 3) for k in e)


def test_stream_decisions_equal_batch_scoring(spark, sf001):
    from edgewatch.operators.store import STORE_COLUMNS
    from edgewatch.plans.training import SERVING_MODEL_FEATURES, serving_model
    from edgewatch.streaming import decisions as SD

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = serving_model(spark, sf001, num_trees=20)
    model.write().overwrite().save(f"{out}/model")
    streamed = SD.stream_decisions(spark, sf001, out, f"{out}/model", SERVING_MODEL_FEATURES)
    batch = SD.decision_stream(spark.read.parquet(f"{sf001}/feature_store.parquet").select(*STORE_COLUMNS),
                               model, SERVING_MODEL_FEATURES)
    cols = ["batch_key", "site_id", "ts_min_utc", F.round("p_attack", 12).alias("p"), "decision"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_streams_read_folders_and_go_on_with_later_files(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    hour = F.regexp_extract("object_key", r"[.]([0-9-]{13})[.]", 1)
    for early in (True, False):
        part = lines.where((hour < "2026-03-02-12") if early else (hour >= "2026-03-02-12"))
        assert part.count()
        part.write.mode("append").parquet(f"{work}/log_lines.parquet")
        got = SL.stream_minute_features(spark, work, f"{work}/out").agg(F.sum("rps")).first()[0]
        assert got == logs.access_log_requests(spark, work).count()
    waf = spark.read.parquet(f"{sf001}/waf_events.parquet")
    waf.repartition(3).write.parquet(f"{work}/waf_events.parquet")
    good = waf.where(F.col("event_ms").isNotNull() & F.col("http_request").isNotNull())
    assert SF.waf_log_delivery(spark, work, f"{work}/waf").count() == good.count()


def test_rows_over_an_hour_late_never_appear(spark):
    # Log lines made up for the test, in three deliveries; the second brings one that is 65 minutes late.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliveries = [["12:00:05", "11:30:00"], ["12:05:00", "10:55:00", "11:30:30"], ["12:06:00"]]
    expected = set()
    for number, times in enumerate(deliveries):
        rows = [(f"cdn-logs/S.2026-03-02-12.{number}.gz", i, bytearray(f"2026-03-02\t{t}\t\t\t10.0.0.1\t\t\t/\t200".encode())) for i, t in enumerate(times, 1)]
        spark.createDataFrame(rows, "object_key string, line_no long, line binary").coalesce(1).write.mode("append").parquet(f"{work}/log_lines.parquet")
        expected |= {t[:5] for t in times} - {"10:55"}
        got = SL.stream_minute_features(spark, work, f"{work}/minutes").collect()
        assert {f"{r.ts_min_utc:%H:%M}" for r in got} == expected and len(got) == len(expected)
        clients = SL.stream_ip_rate_limit(spark, work, f"{work}/clients", limit=0).collect()
        assert min(f"{r.window_start:%H:%M}" for r in clients) == "11:26"
