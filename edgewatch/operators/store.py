"""Views over stored feature batches: previews, profiles, latest rows, upserts and detectors
that need no model (rate rule, error score, action tiers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORE_COLUMNS = [
    "batch_key", "experiment_id", "site_id", "scenario", "ts_min_utc",
    "rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows",
    "uri_entropy", "waf_uniq_ip", "waf_geo_entropy", "label",
    "batch_start_iso", "batch_end_iso",
]
SERVING_FEATURES = ["rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "uri_entropy", "waf_uniq_ip", "waf_geo_entropy"]

# Frozen policy threshold for the error score, and the per-minute request limit of the rate rule.
FROZEN_THRESHOLD = 0.343
RATE_LIMIT = 500
# Action tiers of a score: below 0.6 no action, below 0.85 challenge, else mitigate.
CHALLENGE_FROM = 0.6
MITIGATE_FROM = 0.85


def error_score() -> Column:
    """Share of error responses with add-one smoothing: (4xx + 5xx + 1) / (requests + 2)."""
    return ((F.col("cnt_4xx") + F.col("cnt_5xx") + 1).cast("double") / (F.col("rps") + 2).cast("double"))


def rate_alarm_of(limit: int = RATE_LIMIT) -> Column:
    return (F.col("rps") > limit).cast("int")


def score_alarm_of(threshold: float = FROZEN_THRESHOLD) -> Column:
    return (error_score() >= threshold).cast("int")


def decision_of(score: Column) -> Column:
    return (
        F.when(score < CHALLENGE_FROM, "NoAction")
        .when(score < MITIGATE_FROM, "Challenge")
        .otherwise("Mitigate")
    )


def rate_alarm(store: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    return store.select("batch_key", "site_id", "ts_min_utc", "rps", "label",
                        rate_alarm_of(limit).alias("rate_alarm"))


def decision_tiers(store: DataFrame) -> DataFrame:
    score = error_score()
    return store.select("batch_key", "site_id", "ts_min_utc", score.alias("score"),
                        decision_of(score).alias("decision"))


def alarm_table(store: DataFrame, threshold: float = FROZEN_THRESHOLD, limits=(400, 500, 600)) -> DataFrame:
    return store.select(
        "batch_key", "ts_min_utc", "rps", "label",
        score_alarm_of(threshold).alias("score_alarm"),
        *[rate_alarm_of(x).alias(f"rps{x}_alarm") for x in limits],
    )


def serving_features(store: DataFrame) -> DataFrame:
    """The seven serving features of every stored minute, nulls as zero."""
    return store.select(
        "batch_key", "site_id", "ts_min_utc",
        *[F.coalesce(F.col(c), F.lit(0).cast(store.schema[c].dataType)).alias(c) for c in SERVING_FEATURES],
    )


def feature_preview(store: DataFrame, n: int = 10) -> DataFrame:
    """Per batch: its ``n`` earliest minutes, ranked, with the batch's row count and time range."""
    stats = store.groupBy("batch_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts_min_utc").alias("first_minute"),
        F.max("ts_min_utc").alias("last_minute"),
    )
    order = Window.partitionBy("batch_key").orderBy("ts_min_utc")
    head = store.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return head.join(stats, "batch_key").select(
        "batch_key", F.col("rank").cast("int"), "ts_min_utc", "rps", "cf_uniq_ip", "cnt_4xx",
        "cnt_5xx", "cf_rows", "label", "n_rows", "first_minute", "last_minute",
    )


def batch_profile(store: DataFrame) -> DataFrame:
    """Per batch sanity profile: rows, rate range, labels present, share of 5xx responses."""
    requests = F.coalesce(F.col("cf_rows"), F.col("rps"))
    return store.groupBy("batch_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("rps").alias("rps_min"),
        F.max("rps").alias("rps_max"),
        F.sort_array(F.collect_set(F.col("label").cast("int"))).alias("labels"),
        F.bool_and(F.col("label") == 0).alias("only_zero_labels"),
        (F.sum("cnt_5xx").cast("double") / F.greatest(F.sum(requests), F.lit(1)).cast("double")).alias("share_5xx"),
    )


def attack_profile(store: DataFrame) -> DataFrame:
    """Per batch: positive and negative minutes and, over attack minutes, the rate spread, peak
    clients and first/last attack minute (null without attack minutes)."""
    pos = F.col("label") == 1

    def over_pos(c: str) -> Column:
        return F.when(pos, F.col(c))

    return store.groupBy("batch_key").agg(
        F.count_if(pos).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
        F.min(over_pos("rps")).alias("rps_min"),
        F.median(over_pos("rps")).cast("double").alias("rps_median"),
        F.max(over_pos("rps")).alias("rps_max"),
        F.max(over_pos("cf_uniq_ip")).alias("uniq_ip_max"),
        F.min(over_pos("ts_min_utc")).alias("first_attack"),
        F.max(over_pos("ts_min_utc")).alias("last_attack"),
    )


def latest_features_scan(store: DataFrame) -> DataFrame:
    """Per site, every row of the batch whose key sorts last (keys compared as whole names)."""
    last = store.groupBy("site_id").agg(F.max("batch_key").alias("batch_key"))
    return store.join(last, ["site_id", "batch_key"], "left_semi").select(*STORE_COLUMNS)


def latest_minute(store: DataFrame) -> DataFrame:
    """Per site, the newest stored minute (ties between batches: greatest key)."""
    best = store.groupBy("site_id").agg(
        F.max_by(F.struct(*STORE_COLUMNS), F.struct("ts_min_utc", "batch_key")).alias("r")
    )
    return best.select("r.*")


UPSERT_COLUMNS = [
    "site_id", "ts_min_utc", "batch_key", "rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows",
    "uri_entropy", "waf_uniq_ip", "waf_geo_entropy", "label",
]


def upsert_features(current: DataFrame | None, batches: DataFrame) -> DataFrame:
    """Merge batches into a current table keyed by (site_id, ts_min_utc): the row of the greatest
    batch key wins. Greatest-wins is order-free and idempotent, so merging in any order, in
    several rounds, or again with the same batches gives the same table."""
    incoming = batches.select(*UPSERT_COLUMNS)
    rows = incoming if current is None else current.select(*UPSERT_COLUMNS).unionByName(incoming)
    merged = rows.groupBy("site_id", "ts_min_utc").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS[2:]), F.col("batch_key")).alias("r")
    )
    return merged.select("site_id", "ts_min_utc", *[F.col("r." + c).alias(c) for c in UPSERT_COLUMNS[2:]])
