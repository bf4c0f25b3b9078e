"""Rerunning publishing jobs on the same output gives the same tables."""

import tempfile

from edgewatch.plans import logs, store


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_rebuild_overwrites_only_its_batches(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(logs.log_batch_build(spark, sf001, out_dir=out))
    second = _rows(logs.log_batch_build(spark, sf001, out_dir=out))
    assert first == second
    docs = spark.read.json(f"{out}/manifests")
    assert docs.select("batch_id").distinct().count() == docs.count()


def test_upsert_rerun_leaves_table_unchanged(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    first = _rows(store.feature_store_upsert(spark, sf001, table_dir=out))
    again = _rows(store.feature_store_upsert(spark, sf001, table_dir=out))
    assert first == again


def test_upsert_in_rounds_equals_one_round(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_store.parquet")
    keys = sorted(r[0] for r in rows.select("batch_key").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        rows.where(rows["batch_key"].isin(keys[i::3])).write.parquet(f"{work}/{i}/feature_store.parquet")
    whole = _rows(store.feature_store_upsert(spark, sf001))
    for order in ((0, 1, 2), (2, 0, 1)):
        out = f"{work}/table-{order[0]}"
        for i in order:
            store.feature_store_upsert(spark, f"{work}/{i}", table_dir=out)
        assert _rows(store.current_features(spark, out)) == whole
