"""Minute labels from hand-kept attack intervals and hand-noted attack minutes.

A minute is an attack minute when its *start instant* lies inside a label-1 interval, both ends
included. Rather than a range join of minutes against intervals (a nested loop), each positive
interval is clipped to the span being labelled and expanded to its whole minutes; the distinct
positive minutes are then an ordinary equi-join. Label-0 entries cannot override and are not
expanded at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import minute_ceil, minute_floor, minutes_between


def positive_minutes(intervals: DataFrame, keys: Sequence[str], lo: Column, hi: Column) -> DataFrame:
    """Distinct ``(keys, ts_min_utc)`` inside some label-1 interval, limited to ``[lo, hi]``.

    ``intervals`` carries typed ``start_utc``, ``end_utc``, ``label`` and the ``keys`` columns;
    ``lo``/``hi`` are columns of it (or literals) bounding what will be labelled."""
    pos = intervals.where((F.col("label") == 1) & (F.col("start_utc") <= F.col("end_utc")))
    first = F.greatest(minute_ceil(F.col("start_utc")), minute_ceil(lo))
    last = F.least(minute_floor(F.col("end_utc")), minute_floor(hi))
    return (
        pos.select(*keys, F.explode(minutes_between(first, last)).alias("ts_min_utc"))
        .distinct()
        .withColumn("_pos", F.lit(1))
    )


def label_grid(grid: DataFrame, positives: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``label`` (1 for a positive minute, else 0) to a minute grid; row count preserved."""
    return grid.join(positives, [*keys, "ts_min_utc"], "left").select(
        *grid.columns, F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("label")
    )


def interval_label(grid: DataFrame, intervals: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Label each ``(site_id, ts_min_utc)`` of ``grid`` (whose minutes lie in ``[lo, hi]``) from
    typed label intervals."""
    pos = positive_minutes(intervals, ["site_id"], lo, hi)
    return label_grid(grid.select("site_id", "ts_min_utc"), pos, ["site_id"])


def point_label_join(grid: DataFrame, points: DataFrame) -> DataFrame:
    """Label each grid minute with the largest point label noted for that site and instant, else 0."""
    best = points.groupBy("site_id", "ts_min_utc").agg(F.max("label").alias("_pl"))
    return grid.select("site_id", "ts_min_utc").join(best, ["site_id", "ts_min_utc"], "left").select(
        "site_id", "ts_min_utc", F.coalesce("_pl", F.lit(0)).cast("int").alias("label")
    )


def batch_interval_overlap(windows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per valid batch window, the label intervals of its site that intersect it (touching counts;
    both comparisons literal, so a reversed entry may match). Repeated entries repeat."""
    w = windows.where(F.col("start_ts") <= F.col("end_ts")).alias("w")
    i = intervals.alias("i")
    return w.join(
        i,
        (F.col("w.site_id") == F.col("i.site_id"))
        & (F.col("i.end_utc") >= F.col("w.start_ts"))
        & (F.col("i.start_utc") <= F.col("w.end_ts")),
    ).select("w.batch_id", "w.site_id", "i.start_utc", "i.end_utc", "i.label")
