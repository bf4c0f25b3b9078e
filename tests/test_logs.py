"""Log-side jobs against plain-Python restatements of their rules, on whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from edgewatch.plans import logs

from . import brute

DAY = dt.date(2026, 3, 2)


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.parsed(spark, data_dir)


def test_minute_features(spark, case):
    data_dir, reqs = case
    exp = brute.minute_features(reqs, DAY)
    got = {(r.site_id, naive(r.ts_min_utc)): (r.rps, r.cf_uniq_ip, r.cnt_4xx, r.cnt_5xx, r.cf_rows)
           for r in logs.minute_features(spark, data_dir).collect()}
    assert got == exp


def test_minute_uri_counts_and_entropy(spark, case):
    data_dir, reqs = case
    counts = Counter((v["site_id"], v["ts"].replace(second=0), v["uri"]) for v in reqs.values() if v["uri"])
    got = {(r.site_id, naive(r.ts_min_utc), r.uri): r.n for r in logs.minute_uri_counts(spark, data_dir).collect()}
    assert got == dict(counts)
    per_min = defaultdict(list)
    start = dt.datetime(2026, 3, 2)
    for (s, m, _), n in counts.items():
        if start <= m < start + dt.timedelta(days=1):
            per_min[(s, m)].append(n)
    for r in logs.minute_uri_entropy(spark, data_dir).collect():
        assert r.uri_entropy == pytest.approx(brute.entropy(per_min.get((r.site_id, naive(r.ts_min_utc)), [])), abs=1e-9)


def test_approx_unique_ips_within_bounds(spark, case):
    data_dir, reqs = case
    exact = brute.minute_features(reqs, DAY)
    for r in logs.approx_minute_unique_ips(spark, data_dir).collect():
        e = exact[(r.site_id, naive(r.ts_min_utc))][1]
        if e == 0:
            assert r.uniq_ip_est == 0
        else:
            assert abs(r.uniq_ip_est - e) <= max(0.15 * e, 3 if e < 100 else 0)


def test_interval_label(spark, case):
    data_dir, reqs = case
    iv = pq.read_table(f"{data_dir}/label_intervals.parquet").to_pylist()
    pos = [(i["site_id"], brute.iso(i["start_utc"]), brute.iso(i["end_utc"])) for i in iv if i["label"] == 1]
    got = logs.interval_label(spark, data_dir).collect()
    assert len(got) == 1440 * len({v["site_id"] for v in reqs.values()})
    for r in got:
        m = naive(r.ts_min_utc)
        assert r.label == int(any(s == r.site_id and a <= m <= b for s, a, b in pos))


def test_log_batch_build(spark, case):
    data_dir, reqs = case
    windows = pq.read_table(f"{data_dir}/batch_windows.parquet").to_pylist()
    objects = pq.read_table(f"{data_dir}/log_objects.parquet").to_pylist()
    iv = pq.read_table(f"{data_dir}/label_intervals.parquet").to_pylist()
    got = defaultdict(dict)
    for r in logs.log_batch_build(spark, data_dir).collect():
        got[r.batch_id][naive(r.ts_min_utc)] = (r.rps, r.cf_uniq_ip, r.cnt_4xx, r.cnt_5xx, r.label, r.coverage_flag)
    for w in windows:
        s, e = brute.iso(w["start_iso"]), brute.iso(w["end_iso"])
        if s > e:
            assert w["batch_id"] not in got
            continue
        hours = set()
        h = s.replace(minute=0, second=0)
        while h <= e:
            hours.add(h.strftime(".%Y-%m-%d-%H."))
            h += dt.timedelta(hours=1)
        keys = {o["object_key"] for o in objects
                if o["object_key"].startswith(f"cdn-logs/{w['site_id']}.") and any(x in o["object_key"] for x in hours)
                and s - dt.timedelta(hours=1) <= o["last_modified"].replace(tzinfo=None) <= e + dt.timedelta(hours=1)}
        rows = {}
        m = s.replace(second=0)
        while m <= e.replace(second=0):
            if m >= s:
                rows[m] = [0, set(), 0, 0]
            m += dt.timedelta(minutes=1)
        for (k, _), v in reqs.items():
            if k in keys and s <= v["ts"] <= e and v["ts"].replace(second=0) in rows:
                a = rows[v["ts"].replace(second=0)]
                a[0] += 1
                if v["c_ip"]:
                    a[1].add(v["c_ip"])
                c = brute.status_class(v["status"])
                a[2] += c == "4xx"
                a[3] += c == "5xx"
        pos = [(brute.iso(i["start_utc"]), brute.iso(i["end_utc"])) for i in iv
               if i["label"] == 1 and i["site_id"] == w["site_id"]]
        exp = {m: (a[0], len(a[1]), a[2], a[3], int(any(x <= m <= y for x, y in pos)), a[0] > 0)
               for m, a in rows.items()}
        assert got[w["batch_id"]] == exp, w["batch_id"]
