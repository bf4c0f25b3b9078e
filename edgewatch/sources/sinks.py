"""Sinks: published feature batches, dataset splits, manifests and metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_batches(batches: DataFrame, prefix: str) -> str:
    """Write labelled batches under ``prefix`` partitioned by ``batch_id``. Only the batches present
    in ``batches`` are replaced, so rerunning a window overwrites exactly its own batch."""
    (batches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(prefix))
    return prefix


def write_manifests(documents: DataFrame, prefix: str) -> str:
    """One JSON manifest document per window under ``prefix/batch_id=<id>/``."""
    (documents.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").json(prefix))
    return prefix


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_by_experiment(df: DataFrame, path: str, most_rows: int = 1_000_000) -> str:
    """Write ``df`` partitioned by ``experiment_id``. An experiment's rows are brought together first, so that its folder
    gets one file for each ``most_rows`` rows and not one from every task. Creating small files takes longer
    than filling them, so the number of tasks doesn't shrink with the data."""
    pieces = df.groupBy("experiment_id").agg(F.ceil(F.count(F.lit(1)) / most_rows).alias("_pieces"))
    piece = F.pmod(F.xxhash64(*df.columns), "_pieces")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.join(pieces, "experiment_id", "left").repartition(tasks, "experiment_id", piece)
    dealt.select(*df.columns).write.mode("overwrite").partitionBy("experiment_id").parquet(path)
    return path


def write_report_csv(df: DataFrame, path: str) -> str:
    """A metrics table as CSV with a header (one small file: reports are one row per group)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/version={version:09d}"


def latest_version(spark, table_dir: str) -> int | None:
    """Number of the newest version whose write has finished; None if there is none. Storage errors
    are raised, never taken for an empty table."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or ()), default=None)


def finished_folders(spark, pattern: str) -> list[str]:
    """The folders that ``pattern`` matches and whose write has finished."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in found or ()]


def finished_folder(spark, pattern: str) -> str | None:
    """A folder that ``pattern`` matches and whose write has finished; None if there is none."""
    return next(iter(finished_folders(spark, pattern)), None)


def copy_folder(spark, source: str, target: str) -> None:
    """Copies a folder of files to a new place, also between file systems."""
    conf, hadoop = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    to = new.getFileSystem(conf)
    to.mkdirs(new.getParent())
    hadoop.FileUtil.copy(old.getFileSystem(conf), old, to, new, False, conf)
