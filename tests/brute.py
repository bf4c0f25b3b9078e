"""Plain-Python restatements of the log-side rules, row by row, used as test references."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

from edgewatch.plans import logs

UTC = dt.timezone.utc


def parsed(spark, data_dir: str) -> dict:
    """The parser's requests by (object_key, line_no), for tests of what is built on them."""
    return {(r.object_key, r.line_no): dict(site_id=r.site_id, ts=r.ts.replace(tzinfo=None), c_ip=r.c_ip, uri=r.cs_uri_stem,
                                            status=r.sc_status, time_taken=r.time_taken)
            for r in logs.access_log_requests(spark, data_dir).collect()}


def status_class(s):
    if s and re.fullmatch(r"[0-9]+", s):
        v = int(s)
        return "4xx" if 400 <= v <= 499 else "5xx" if 500 <= v <= 599 else None
    return None


def minute_features(reqs: dict, day: dt.date):
    sites = {r["site_id"] for r in reqs.values()}
    start = dt.datetime(day.year, day.month, day.day)
    acc = defaultdict(lambda: [0, set(), 0, 0])
    for r in reqs.values():
        if start <= r["ts"] <= start + dt.timedelta(seconds=86399):
            m = r["ts"].replace(second=0)
            a = acc[(r["site_id"], m)]
            a[0] += 1
            if r["c_ip"]:
                a[1].add(r["c_ip"])
            c = status_class(r["status"])
            a[2] += c == "4xx"
            a[3] += c == "5xx"
    out = {}
    for s in sites:
        for i in range(1440):
            m = start + dt.timedelta(minutes=i)
            a = acc.get((s, m), [0, set(), 0, 0])
            out[(s, m)] = (a[0], len(a[1]), a[2], a[3], a[0])
    return out


def entropy(counts):
    tot = sum(counts)
    return -sum(n / tot * math.log2(n / tot) for n in counts) if tot else 0.0


def iso(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
