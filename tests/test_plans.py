"""Plan shape: no job plans a nested-loop or cartesian join, and scans read only needed columns."""

import pytest

from edgewatch.plans import logs, store

JOBS = [
    logs.minute_features, logs.interval_label, logs.point_label_join, logs.batch_interval_overlap,
    logs.log_manifest, logs.rate_limit_slice, logs.slo_report, logs.attack_source_ips, logs.ip_rate_limit,
    logs.serving_feature_table, store.global_timeline, store.alarm_points, store.threshold_linspace,
    store.threshold_grid, store.detection_delay_open, store.classification_report, store.train_pool,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_nested_loop_or_cartesian_join(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_store_scan_is_pruned(spark, sf001):
    plan = store.confusion_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "batch_start_iso" not in schema and "waf_geo_entropy" not in schema
