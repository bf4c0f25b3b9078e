"""One minute timeline per experiment with scenarios laid out in the order A, B, C, D.

That order is not clock order (B is recorded first). Positions are computed per scenario
segment: the per-scenario row counts give each segment's offset (a running sum over at most
four rows per experiment), and a row number within the segment gives the position, so no
window ever spans a whole experiment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import error_score

SCENARIO_ORDER = ["A", "B", "C", "D"]


def scenario_rank() -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SCENARIO_ORDER]), F.col("scenario"))


def timeline_segments(store: DataFrame) -> DataFrame:
    """Per experiment and scenario: rows, offset on the timeline, end and midpoint."""
    counts = store.groupBy("experiment_id", "scenario").agg(F.count(F.lit(1)).alias("n"))
    before = (
        Window.partitionBy("experiment_id").orderBy(scenario_rank())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seg = counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint"))
    return seg.select(
        "experiment_id", "scenario", "n", "offset",
        (F.col("offset") + F.col("n")).alias("seg_end"),
        (F.col("offset") + F.col("n") / 2.0).alias("midpoint"),
    )


def global_timeline(store: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every row with its 1-based ``minute_global`` position on its experiment's timeline.

    Identical rows are counted first (combined map-side), positions are assigned to the distinct
    rows of each segment by a running sum, and each distinct row is expanded to its consecutive
    positions. A batch made mostly of copies of one row therefore never sorts those copies in
    one task; the window only sees distinct minutes."""
    cols = ["experiment_id", "scenario", "batch_key", "ts_min_utc", "rps", "label", *extra]
    distinct = store.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    seg = timeline_segments(store).select("experiment_id", "scenario", "offset")
    before = (
        Window.partitionBy("experiment_id", "scenario")
        .orderBy("ts_min_utc", "batch_key", "rps", "label", *extra)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = distinct.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(
        seg, ["experiment_id", "scenario"])
    first = (F.col("offset") + F.col("_before") + 1).cast("bigint")
    return placed.select(
        "experiment_id",
        F.explode(F.sequence(first, first + F.col("_n") - 1)).alias("minute_global"),
        "scenario", "batch_key", "ts_min_utc", "rps", "label", *extra,
    )


def alarm_points(store: DataFrame, threshold: float, limit: int) -> DataFrame:
    """Where on the timeline each detector alarms: 'score' (error score >= threshold) and 'rate'
    (requests > limit), with the request rate there."""
    timeline = global_timeline(store.withColumn("score", error_score()), extra=["score"])
    detectors = F.array(
        F.struct(F.lit("score").alias("detector"), (F.col("score") >= threshold).alias("alarm")),
        F.struct(F.lit("rate").alias("detector"), (F.col("rps") > limit).alias("alarm")),
    )
    return (
        timeline.select("*", F.inline(detectors))
        .where(F.col("alarm"))
        .select("experiment_id", "detector", "minute_global", "scenario", "ts_min_utc", "rps")
    )
