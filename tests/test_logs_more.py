"""More log-side and firewall jobs against plain-Python restatements, on whole tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from edgewatch.plans import logs

from . import brute


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.parsed(spark, data_dir)


def test_ip_rate_limit(spark, case):
    data_dir, reqs = case
    per_ip = defaultdict(Counter)
    for v in reqs.values():
        if v["c_ip"]:
            per_ip[v["c_ip"]][int(v["ts"].replace(tzinfo=dt.timezone.utc).timestamp())] += 1
    exp = {}
    for ip, secs in per_ip.items():
        peak, first = 0, None
        for s in sorted(secs):
            t = sum(n for x, n in secs.items() if s - 299 <= x <= s)
            peak = max(peak, t)
            if first is None and t > 2000:
                first = s
        exp[ip] = (peak, first)
    got = {r.c_ip: (r.peak, None if r.first_block is None else int(r.first_block.timestamp()))
           for r in logs.ip_rate_limit(spark, data_dir).collect()}
    assert got == exp


def test_attack_source_ips(spark, case):
    data_dir, reqs = case
    iv = {(i["site_id"], brute.iso(i["start_utc"]), brute.iso(i["end_utc"]))
          for i in pq.read_table(f"{data_dir}/label_intervals.parquet").to_pylist() if i["label"] == 1}
    exp = {}
    for site, a, b in iv:
        if a > b:
            continue
        c = Counter(v["c_ip"] for v in reqs.values() if v["site_id"] == site and v["c_ip"] and a <= v["ts"] <= b)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (ip, n) in enumerate(ranked, 1):
            exp[(site, a, b, i)] = (ip, n)
    got = {(r.site_id, naive(r.start_utc), naive(r.end_utc), r.rank): (r.c_ip, r.n)
           for r in logs.attack_source_ips(spark, data_dir).collect()}
    assert got == exp


def _ms(tt):
    return float(tt) * 1000 if tt is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", tt) else None


def test_slo_report(spark, case):
    data_dir, reqs = case
    kinds = {"A": "background", "C": "surge", "B": "attack", "D": "attack"}
    limits = {"background": (0.2, 0.1), "surge": (0.35, 0.25), "attack": (0.45, 0.25)}
    static = re.compile(r".*\.(css|js|png|jpg|jpeg|gif|ico|svg|webp|woff|woff2)$", re.I | re.S)
    got = {r.batch_id: r for r in logs.slo_report(spark, data_dir).collect()}
    for w in pq.read_table(f"{data_dir}/batch_windows.parquet").to_pylist():
        s, e = brute.iso(w["start_iso"]), brute.iso(w["end_iso"])
        if s > e:
            assert w["batch_id"] not in got
            continue
        rows = [v for v in reqs.values() if v["site_id"] == w["site_id"] and s <= v["ts"] <= e]
        fails = sum(1 for v in rows if not (v["status"] and re.fullmatch(r"[0-9]+", v["status"]))
                    or int(v["status"]) >= 400)
        rate = fails / len(rows) if rows else 0.0
        lat = [m for v in rows if (m := _ms(v["time_taken"])) is not None]
        st = [m for v in rows if (m := _ms(v["time_taken"])) is not None and v["uri"]
              and (static.match(v["uri"]) or v["uri"].startswith(("/assets", "/static")))]
        r = got[w["batch_id"]]
        kind = kinds[w["scenario"]]
        assert (r.kind, r.requests) == (kind, len(rows))
        assert r.failed_rate == pytest.approx(rate)
        for val, xs, q in ((r.p95_ms, lat, 95), (r.p99_ms, lat, 99), (r.static_p95_ms, st, 95)):
            assert (val is None) == (not xs)
            if xs:
                assert val == pytest.approx(float(np.percentile(xs, q)))
        assert r.fail_ok == (rate < limits[kind][0] and rate < limits[kind][1])


def test_approx_slo_latency(spark, case):
    data_dir, reqs = case
    groups = defaultdict(list)
    for v in reqs.values():
        m = _ms(v["time_taken"])
        if m is not None:
            groups[(v["site_id"], v["ts"].replace(minute=0, second=0))].append(m)
    got = {(r.site_id, naive(r.hour_start)): r for r in logs.approx_slo_latency(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, xs in groups.items():
        r = got[k]
        assert r.n == len(xs)
        for val, q in ((r.p95_ms, 0.95), (r.p99_ms, 0.99)):
            lo = np.quantile(xs, max(q - 0.01, 0), method="lower")
            hi = np.quantile(xs, min(q + 0.01, 1), method="higher")
            assert lo <= val <= hi


def test_log_manifest(spark, case):
    data_dir, _ = case
    objects = pq.read_table(f"{data_dir}/log_objects.parquet").to_pylist()
    got = defaultdict(list)
    for r in logs.log_manifest(spark, data_dir).collect():
        got[r.batch_id].append((r.seq, r.object_key))
    for w in pq.read_table(f"{data_dir}/batch_windows.parquet").to_pylist():
        s, e = brute.iso(w["start_iso"]), brute.iso(w["end_iso"])
        hours, h = set(), s.replace(minute=0, second=0)
        while h <= e:
            hours.add(h.strftime(".%Y-%m-%d-%H."))
            h += dt.timedelta(hours=1)
        sel = sorted(((o["last_modified"].replace(tzinfo=None), o["object_key"]) for o in objects
                      if o["object_key"].startswith(f"cdn-logs/{w['site_id']}.") and any(x in o["object_key"] for x in hours)
                      and s - dt.timedelta(hours=1) <= o["last_modified"].replace(tzinfo=None) <= e + dt.timedelta(hours=1)))
        assert sorted(got.get(w["batch_id"], [])) == [(i, k) for i, (_, k) in enumerate(sel, 1)]


def test_log_delivery_lateness(spark, case):
    data_dir, reqs = case
    lm = {o["object_key"]: o["last_modified"].replace(tzinfo=None)
          for o in pq.read_table(f"{data_dir}/log_objects.parquet").to_pylist()}
    per = defaultdict(list)
    for (k, _), v in reqs.items():
        per[k].append(v["ts"])
    got = {r.object_key: (r.n_requests, r.n_early, r.landed_late) for r in logs.log_delivery_lateness(spark, data_dir).collect()}
    exp = {}
    for k, tss in per.items():
        hour = dt.datetime.strptime(k.rsplit("/", 1)[-1].split(".")[1], "%Y-%m-%d-%H")
        exp[k] = (len(tss), sum(t < hour for t in tss), lm[k] > hour + dt.timedelta(hours=2))
    assert got == exp


def test_point_label_join(spark, case):
    data_dir, reqs = case
    pts = defaultdict(int)
    for p in pq.read_table(f"{data_dir}/point_labels.parquet").to_pylist():
        k = (p["site_id"], brute.iso(p["ts_min_utc"]))
        pts[k] = max(pts[k], p["label"])
    got = logs.point_label_join(spark, data_dir).collect()
    assert len(got) == 1440 * len({v["site_id"] for v in reqs.values()})
    for r in got:
        assert r.label == pts.get((r.site_id, naive(r.ts_min_utc)), 0)


def test_waf_minute_features_and_redaction(spark, case):
    data_dir, _ = case
    recs = pq.read_table(f"{data_dir}/waf_events.parquet").to_pylist()
    seen, ips, countries = set(), defaultdict(set), defaultdict(Counter)
    for r in recs:
        if r["event_ms"] is None or r["http_request"] is None or r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        m = dt.datetime.fromtimestamp(r["event_ms"] // 60000 * 60, dt.timezone.utc).replace(tzinfo=None)
        k = (r["source_id"], m)
        if r["http_request"]["client_ip"]:
            ips[k].add(r["http_request"]["client_ip"])
        countries[k]
        if r["http_request"]["country"] is not None:
            countries[k][r["http_request"]["country"]] += 1
    got = {(r.source_id, naive(r.ts_min_utc)): (r.waf_uniq_ip, r.waf_geo_entropy)
           for r in logs.waf_minute_features(spark, data_dir).collect()}
    assert set(got) == set(countries)
    for k, c in countries.items():
        assert got[k][0] == len(ips[k])
        assert got[k][1] == pytest.approx(brute.entropy(list(c.values())), abs=1e-9)
    red = logs.waf_header_redaction(spark, data_dir).collect()
    assert len(red) == len(recs)
    for r in red:
        for h in (r.http_request.headers or []) if r.http_request else []:
            if h.name.lower() in ("authorization", "cookie"):
                assert h.value == "REDACTED"


def test_static_asset_minutes(spark, case):
    data_dir, reqs = case
    suffix = re.compile(r".*\.(css|js|png|jpg|jpeg|gif|ico|svg|webp|woff|woff2)$", re.I | re.S)
    exp = defaultdict(lambda: [0, 0])
    for v in reqs.values():
        u = v["uri"]
        static = bool(u) and (bool(suffix.match(u)) or u.startswith(("/assets", "/static")))
        exp[(v["site_id"], v["ts"].replace(second=0))][0 if static else 1] += 1
    got = {(r.site_id, naive(r.ts_min_utc)): [r.n_static, r.n_dynamic]
           for r in logs.static_asset_minutes(spark, data_dir).collect()}
    assert got == dict(exp)
