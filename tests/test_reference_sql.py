"""Each feature-store job against its reference SQL, run by DuckDB on the same tables."""

import duckdb
import pytest

from edgewatch.plans import logs, store, training
from edgewatch.plans.store_sql import REFERENCE_SQL

from .compare import assert_same

JOBS = {
    "label_intervals_parse": logs.label_intervals,
    "batch_interval_overlap": logs.batch_interval_overlap,
    "waf_bad_records": logs.waf_bad_records,
    "waf_attack_response": logs.waf_attack_response,
    "zscore_standardize": training.zscore_standardize,
    "class_weights": training.class_weights,
}
for _name in REFERENCE_SQL:
    JOBS.setdefault(_name, getattr(store, _name, None))

TABLES = ["feature_store", "label_intervals", "batch_windows", "waf_events"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = JOBS[name](spark, data_dir)
    ref = duck(data_dir).execute(REFERENCE_SQL[name]).df()
    assert_same(got, ref, columns=[c for c in got.columns])
