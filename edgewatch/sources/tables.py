"""Table scans and the typed readers of the small hand-kept tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import iso_instant


def label_intervals_parse(label_intervals: DataFrame) -> DataFrame:
    """Hand-kept intervals with typed UTC bounds; rows, repeats and reversed bounds kept as given."""
    return label_intervals.select(
        "site_id",
        iso_instant(F.col("start_utc")).alias("start_utc"),
        iso_instant(F.col("end_utc")).alias("end_utc"),
        F.col("label").cast("int").alias("label"),
    )


def point_labels_parse(point_labels: DataFrame) -> DataFrame:
    return point_labels.select(
        "site_id",
        iso_instant(F.col("ts_min_utc")).alias("ts_min_utc"),
        F.col("label").cast("int").alias("label"),
    )


def batch_windows_parse(batch_windows: DataFrame) -> DataFrame:
    """Batch windows with their bounds as instants; ``start_iso``/``end_iso`` stay verbatim."""
    return batch_windows.select(
        "batch_id", "site_id", "scenario", "start_iso", "end_iso",
        iso_instant(F.col("start_iso")).alias("start_ts"),
        iso_instant(F.col("end_iso")).alias("end_ts"),
    )


def rejected_windows(windows: DataFrame) -> DataFrame:
    """Windows that cannot be built: start after end, or a bound that does not parse."""
    return windows.where(~F.coalesce(F.col("start_ts") <= F.col("end_ts"), F.lit(False))).select(
        "batch_id", "site_id", "start_iso", "end_iso",
        F.when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), "unreadable_bound")
        .otherwise("start_after_end").alias("reason"),
    )


def load_table(spark, path: str, schema=None) -> DataFrame:
    """Load a table from any Hadoop URI: CSV with a header when the path ends in '.csv' (any case),
    Parquet otherwise. CSV columns are read as text unless a schema is given."""
    if path.lower().endswith(".csv"):
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)
