"""The written training tables: one file for each experiment, whatever number of tasks had its rows."""

from edgewatch.sources import sinks


def test_an_experiment_gets_one_file(spark, tmp_path):
    rows = spark.range(600).selectExpr("id % 3 AS experiment_id", "id").repartition(7)
    sinks.write_by_experiment(rows, str(tmp_path / "whole"))
    assert [len(list(f.glob("*.parquet"))) for f in (tmp_path / "whole").glob("experiment_id=*")] == [1, 1, 1]
    sinks.write_by_experiment(rows, str(tmp_path / "pieces"), most_rows=50)
    assert all(1 < len(list(f.glob("*.parquet"))) <= 4 for f in (tmp_path / "pieces").glob("experiment_id=*"))
    assert sorted(spark.read.parquet(str(tmp_path / "pieces")).select("experiment_id", "id").collect()) == sorted(rows.collect())
