"""Backfilling batches from late log files, and calibrating the firewall's client limit."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgewatch.plans import logs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_backfill_completes_batches_once(spark, tables, tmp_path, request):
    data = request.getfixturevalue(tables)
    first = logs.log_batch_build(spark, data, str(tmp_path)).drop("rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows", "coverage_flag")
    fixed = Counter(map(tuple, first.collect()))
    audit = {r.batch_id: r for r in logs.batch_completeness_audit(spark, data).collect()}
    changed = defaultdict(list)
    for row in logs.late_log_backfill(spark, data, str(tmp_path)).collect():
        changed[row.batch_id].append(row)
        assert row.rps > row.rps_before and row.cf_uniq_ip >= row.uniq_ip_before
        assert row.cnt_4xx >= row.cnt_4xx_before and row.cnt_5xx >= row.cnt_5xx_before
    assert set(changed) == {b for b, r in audit.items() if r.requests_missed}
    for batch, rows in changed.items():
        assert len(rows) == audit[batch].minutes_changed
        assert sum(r.rps - r.rps_before for r in rows) == audit[batch].requests_missed
    after = spark.read.parquet(f"{tmp_path}/batches")
    assert Counter(map(tuple, after.select(first.columns).collect())) == fixed
    sums = {r.batch_id: r.rps for r in after.groupBy("batch_id").agg(F.sum("rps").alias("rps")).collect()}
    assert sums == {b: r.requests_total for b, r in audit.items() if b in sums}
    files = sorted(tmp_path.glob("batches/*/*.parquet"))
    assert logs.late_log_backfill(spark, data, str(tmp_path)).count() == 0
    assert sorted(tmp_path.glob("batches/*/*.parquet")) == files


def test_client_limits_match_a_plain_count(spark, odd):
    requests = [r for r in logs.access_log_requests(spark, odd).select("site_id", "c_ip", F.unix_seconds("ts")).collect() if r[1]]
    attacks = [(r.site_id, r.a, r.b) for r in logs.label_intervals(spark, odd).where("label = 1 AND start_utc <= end_utc").select(
        "site_id", F.unix_seconds("start_utc").alias("a"), F.unix_seconds("end_utc").alias("b")).collect()]
    clients = defaultdict(Counter)
    for site, ip, second in requests:
        clients[site, ip][second] += 1
    during = lambda site, second: any(s == site and a <= second <= b for s, a, b in attacks)
    quiet, loads = Counter(), defaultdict(list)
    for (site, ip), seconds in clients.items():
        for end in seconds:
            inside = {s: n for s, n in seconds.items() if end - 299 <= s <= end}
            quiet[site] = max(quiet[site], sum(n for s, n in inside.items() if not during(site, s)))
            if during(site, end):
                loads[site] += [sum(inside.values())] * seconds[end]
    wanted = {}
    for site in quiet:
        stopped = sum(x > quiet[site] for x in loads[site])
        wanted[site] = (quiet[site], len(loads[site]), stopped, sum(x > 2000 for x in loads[site]),
                        stopped / len(loads[site]) if loads[site] else None)
    assert {r[0]: tuple(r)[1:] for r in logs.firewall_limit_calibration(spark, odd).collect()} == wanted
