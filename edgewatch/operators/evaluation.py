"""Detector evaluation over scored tables ``(keys..., label, score)``.

A row is predicted positive when ``score >= threshold``; label 1 is positive. Curves and
threshold searches first collapse each group to one row per distinct score (map-side
combined), so every later step works on at most one row per distinct score, never on raw
rows; running sums then go over those points within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _div(num: Column, den: Column, default: float = 0.0) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(default))


def confusion_counts(scored: DataFrame, keys: Sequence[str], threshold: Column | float) -> DataFrame:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col("score") >= t
    pos = F.col("label") == 1
    return scored.groupBy(*keys).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def with_rates(counts: DataFrame, specificity_without_negatives: float = 1.0) -> DataFrame:
    """Precision, recall, F1, FP rate and specificity from tp/fp/fn/tn (0 on a zero denominator,
    specificity ``specificity_without_negatives`` when there are no negatives)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return counts.select(
        "*",
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0).alias("f1"),
        _div(fp, fp + tn).alias("fp_rate"),
        _div(tn, tn + fp, specificity_without_negatives).alias("specificity"),
    )


def confusion_metrics(scored: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    return with_rates(confusion_counts(scored, keys, threshold)).select(
        *keys, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fp_rate", "specificity"
    )


def score_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group and distinct score: positives and negatives at exactly that score, the
    running tp/fp at threshold = that score, and the group's totals."""
    pts = scored.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    down = Window.partitionBy(*keys).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return pts.select(
        "*",
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(whole).alias("n_pos"),
        F.sum("neg").over(whole).alias("n_neg"),
    )


def pr_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    pts = score_points(scored, keys)
    return pts.select(
        *keys, F.col("score").alias("threshold"), "tp", "fp",
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div(F.col("tp"), F.col("n_pos")).alias("recall"),
    )


def average_precision(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum over distinct scores (descending) of the recall step times the precision there."""
    pts = score_points(scored, keys)
    step = _div(F.col("pos"), F.col("n_pos")) * _div(F.col("tp"), F.col("tp") + F.col("fp"))
    return pts.groupBy(*keys).agg(F.sum(step).alias("pr_auc")).select(
        *keys, F.coalesce("pr_auc", F.lit(0.0)).alias("pr_auc")
    )


def roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties one half; null with one class."""
    pts = score_points(scored, keys)
    above = F.col("tp") - F.col("pos")
    return pts.groupBy(*keys).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_s"),
        F.first("n_pos").alias("_p"),
        F.first("n_neg").alias("_n"),
    ).select(
        *keys,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_s") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
    )


def threshold_pr(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed score maximising 2pr / (p + r + 1e-12); ties to the lowest score. With one class
    only: threshold 0.5 and null F1."""
    pts = score_points(scored, keys)
    p = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div(F.col("tp"), F.col("n_pos"))
    f = 2 * p * r / (p + r + 1e-12)
    best = pts.groupBy(*keys).agg(
        F.max(F.struct(f.alias("f1"), (-F.col("score")).alias("neg_t"))).alias("b"),
        F.first("n_pos").alias("_p"),
        F.first("n_neg").alias("_n"),
    )
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    return best.select(
        *keys,
        F.when(both, -F.col("b.neg_t")).otherwise(0.5).alias("threshold"),
        F.when(both, F.col("b.f1")).alias("f1"),
    )


def _grid_index(s: Column, origin: Column, step: Column, grid_point) -> Column:
    """The largest k with grid_point(k) <= s, from a floor estimate corrected by one either way so
    the answer agrees with comparing against the grid values themselves."""
    k0 = F.floor((s - origin) / step)
    k1 = F.when(grid_point(k0 + 1) <= s, k0 + 1).otherwise(k0)
    return F.when(grid_point(k1) > s, k1 - 1).otherwise(k1)


def _levels(scored: DataFrame, keys: Sequence[str], kmax: Column) -> DataFrame:
    """Distinct grid levels with running tp/fp from the top and the next lower level."""
    lv = scored.groupBy(*keys, kmax.alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    down = Window.partitionBy(*keys).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    order = Window.partitionBy(*keys).orderBy(F.desc("k"))
    return lv.select(
        "*",
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(whole).alias("n_pos"),
        F.lead("k").over(order).alias("k_below"),
    )


def threshold_linspace(scored: DataFrame, keys: Sequence[str], resolution: int = 1001) -> DataFrame:
    """Best F1 over ``resolution`` evenly spaced thresholds from the lowest to the highest score
    (last point exactly the highest); ties to the lowest threshold. Constant scores give that
    score and F1 0.

    Each score is mapped to the highest grid point it reaches, so the search costs one pass over
    the distinct levels instead of one per grid point: between two adjacent levels the counts
    are constant and the lowest grid point of that stretch is the candidate."""
    last = resolution - 1
    rng = scored.groupBy(*keys).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    s = scored.join(rng, list(keys))
    step = (F.col("_hi") - F.col("_lo")) / last

    def point(k: Column) -> Column:
        return F.when(k >= last, F.col("_hi")).otherwise(k * step + F.col("_lo"))

    kmax = F.when(F.col("_hi") == F.col("_lo"), F.lit(last)).otherwise(
        F.least(F.lit(last), _grid_index(F.col("score"), F.col("_lo"), step, point))
    )
    lv = _levels(s.select(*keys, "label", "score", "_lo", "_hi"), [*keys, "_lo", "_hi"], kmax.cast("bigint"))
    k_cand = F.coalesce(F.col("k_below") + 1, F.lit(0))
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    f1 = _div(2 * tp, 2 * tp + fp + fn)
    best = lv.groupBy(*keys, "_lo", "_hi").agg(F.max(F.struct(f1.alias("f1"), (-k_cand).alias("neg_k"))).alias("b"))
    k = -F.col("b.neg_k")
    constant = F.col("_hi") == F.col("_lo")
    t = F.when(k >= last, F.col("_hi")).otherwise(
        k * ((F.col("_hi") - F.col("_lo")) / last) + F.col("_lo"))
    return best.select(
        *keys,
        F.when(constant, F.col("_lo")).otherwise(t).alias("threshold"),
        F.when(constant, F.lit(0.0)).otherwise(F.col("b.f1")).alias("f1"),
    )


def threshold_grid(scored: DataFrame, keys: Sequence[str], points: int = 99, first: float = 0.01,
                   step: float = 0.01) -> DataFrame:
    """Best F1 over the fixed grid ``first + i * step`` (i = 0..points-1, double arithmetic),
    skipping points with no predicted or no actual positive; ties to the highest threshold;
    0.5 and null F1 when every point is skipped."""
    def point(k: Column) -> Column:
        return F.lit(first) + k.cast("double") * F.lit(step)

    kmax = F.least(
        F.lit(points - 1),
        F.greatest(F.lit(-1), _grid_index(F.col("score"), F.lit(first), F.lit(step), point)),
    ).cast("bigint")
    lv = _levels(scored, keys, kmax)
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    usable = (F.col("k") >= 0) & (tp + fp > 0) & (F.col("n_pos") > 0)
    f1 = _div(2 * tp, 2 * tp + fp + fn)
    cand = F.when(usable, F.struct(f1.alias("f1"), F.col("k").alias("k")))
    best = lv.groupBy(*keys).agg(F.max(cand).alias("b"))
    return best.select(
        *keys,
        F.when(F.col("b").isNull(), F.lit(0.5)).otherwise(point(F.col("b.k"))).alias("threshold"),
        F.col("b.f1").alias("f1"),
    )


def _alarm_minutes(scored: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Distinct alarmed minutes per group (copies combined before any shuffle)."""
    return scored.where(F.col("score") >= threshold).select(*keys, "ts_min_utc").distinct()


def detection_delay_open(scored: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Whole minutes (truncated) from the first label-1 minute to the first alarm at or after it,
    with no end bound; groups without a label-1 row give no row."""
    start = scored.where(F.col("label") == 1).groupBy(*keys).agg(F.min("ts_min_utc").alias("attack_start"))
    alarms = _alarm_minutes(scored, keys, threshold)
    after = F.when(F.col("ts_min_utc") >= F.col("attack_start"), F.col("ts_min_utc"))
    first = start.join(alarms, list(keys), "left").groupBy(*keys, "attack_start").agg(
        F.min(after).alias("first_alarm")
    )
    secs = F.unix_seconds("first_alarm") - F.unix_seconds("attack_start")
    return first.select(*keys, "attack_start", "first_alarm", F.floor(secs / 60).cast("bigint").alias("delay_min"))


def detection_delay_bounded(scored: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Fractional minutes from the first label-1 minute to the earliest alarm between the first
    and last label-1 minutes; null without such an alarm."""
    span = scored.where(F.col("label") == 1).groupBy(*keys).agg(
        F.min("ts_min_utc").alias("attack_start"), F.max("ts_min_utc").alias("attack_end")
    )
    alarms = _alarm_minutes(scored, keys, threshold)
    inside = F.col("ts_min_utc").between(F.col("attack_start"), F.col("attack_end"))
    first = span.join(alarms, list(keys), "left").groupBy(*keys, "attack_start", "attack_end").agg(
        F.min(F.when(inside, F.col("ts_min_utc"))).alias("first_alarm")
    )
    secs = F.unix_seconds("first_alarm") - F.unix_seconds("attack_start")
    return first.select(*keys, "attack_start", "attack_end", "first_alarm", (secs / 60.0).alias("delay_min"))


def detector_alarms(store: DataFrame, detectors: dict[str, Column], keys: Sequence[str]) -> DataFrame:
    """Unpivot per-detector alarms: one row per input row and detector with 0/1 ``alarm``."""
    arr = F.array(*[F.struct(F.lit(n).alias("detector"), c.cast("int").alias("alarm"))
                    for n, c in detectors.items()])
    return store.select(*keys, "label", F.inline(arr))


def scenario_metrics(alarms: DataFrame, keys: Sequence[str]) -> DataFrame:
    pos = F.col("label") == 1
    on = F.col("alarm") == 1
    return alarms.groupBy(*keys, "detector").agg(
        F.count_if(~pos & on).alias("false_alarms"),
        F.count_if(pos & on).alias("true_alarms"),
        F.count_if(pos).alias("attack_minutes"),
    )


def detector_comparison(metrics: DataFrame) -> DataFrame:
    """Per experiment and detector: false alarms over A and C, and 'TP / total' for B and D."""
    def of(s: str, c: str) -> Column:
        return F.sum(F.when(F.col("scenario") == s, F.col(c)).otherwise(0))

    agg = metrics.groupBy("experiment_id", "detector").agg(
        (of("A", "false_alarms") + of("C", "false_alarms")).cast("bigint").alias("fp_benign"),
        of("B", "true_alarms").alias("_btp"), of("B", "attack_minutes").alias("_bn"),
        of("D", "true_alarms").alias("_dtp"), of("D", "attack_minutes").alias("_dn"),
    )
    return agg.select(
        "experiment_id", "detector", "fp_benign",
        F.format_string("%d / %d", "_btp", "_bn").alias("b_detected"),
        F.format_string("%d / %d", "_dtp", "_dn").alias("d_detected"),
    )
