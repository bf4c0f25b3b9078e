"""Batch windows to manifests and labelled, gap-free per-minute feature batches.

One lazy plan per call covers every window at once: the listing is matched to windows with an
equi-join on the site (windows are few, the listing is large, so AQE broadcasts the windows), the
requests of the selected files with an equi-join on the object key, and the per-minute counts
use the same two-level aggregation as the day features, keyed by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import hour_floor, hours_between, minute_ceil, minute_floor
from .labels import label_grid, positive_minutes
from .traffic import FEATURE_COLUMNS, densify, minute_counts, minute_grid, per_client_counts

LOG_PREFIX = "cdn-logs/"

# An hour token ".YYYY-MM-DD-HH." anywhere in a key; the lookahead lets adjacent tokens share a dot.
_HOUR_TOKEN = "(?=\\.([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\\.)"


def listing_hours(log_objects: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """Each listed object under ``prefix`` with its site (from the key) and every hour its key names."""
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    keyed = log_objects.where(F.col("object_key").startswith(prefix) & rest.contains(".")).select(
        "object_key", "last_modified", "size_bytes",
        F.substring_index(rest, ".", 1).alias("key_site"),
        F.regexp_extract_all(F.col("object_key"), F.lit(_HOUR_TOKEN), 1).alias("tokens"),
    )
    return keyed.select(
        "object_key", "last_modified", "size_bytes", "key_site",
        F.explode("tokens").alias("token"),
    ).select(
        "object_key", "last_modified", "size_bytes", "key_site",
        F.try_to_timestamp(F.col("token"), F.lit("yyyy-MM-dd-HH")).alias("key_hour"),
    ).where(F.col("key_hour").isNotNull())


def log_manifest(windows: DataFrame, log_objects: DataFrame, slack_hours: int = 1,
                 prefix: str = LOG_PREFIX) -> DataFrame:
    """Files each valid window selects: a key hour between the window's first hour and its end,
    and a modification time within ``slack_hours`` of the window. Numbered by modification time."""
    w = windows.where(F.col("start_ts") <= F.col("end_ts")).alias("w")
    o = listing_hours(log_objects, prefix).alias("o")
    slack = F.expr(f"INTERVAL {slack_hours} HOURS")
    matched = w.join(
        o,
        (F.col("o.key_site") == F.col("w.site_id"))
        & (F.col("o.key_hour") >= hour_floor(F.col("w.start_ts")))
        & (F.col("o.key_hour") <= F.col("w.end_ts"))
        & (F.col("o.last_modified") >= F.col("w.start_ts") - slack)
        & (F.col("o.last_modified") <= F.col("w.end_ts") + slack),
    ).select("w.batch_id", "o.object_key", "o.last_modified", "o.size_bytes").dropDuplicates(
        ["batch_id", "object_key"]
    )
    order = Window.partitionBy("batch_id").orderBy("last_modified", "object_key")
    return matched.select(
        "batch_id", "object_key", "last_modified", "size_bytes",
        F.row_number().over(order).cast("int").alias("seq"),
    )


def manifest_documents(windows: DataFrame, manifest: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """One manifest document per valid window: its strings, the listing prefix, the collection time
    and its files in modification order. A window's file list is bounded by its hours."""
    objects = manifest.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("seq"),
            F.col("object_key").alias("Key"),
            F.date_format("last_modified", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("LastModified"),
            F.col("size_bytes").alias("Size"),
        ))).alias("_objs")
    )
    valid = windows.where(F.col("start_ts") <= F.col("end_ts"))
    return valid.join(objects, "batch_id", "left").select(
        "batch_id", "site_id", "start_iso", "end_iso",
        F.lit(prefix).alias("cf_prefix"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("collected_at"),
        F.transform(
            F.coalesce("_objs", F.array().cast(objects.schema["_objs"].dataType)),
            lambda o: F.struct(o["Key"].alias("Key"), o["LastModified"].alias("LastModified"),
                               o["Size"].alias("Size")),
        ).alias("objects"),
    )


def batch_requests(requests: DataFrame, windows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests of each window's manifest files whose time is in the window, from the first whole
    minute on (a partial first minute is not part of the batch)."""
    files = manifest.select("batch_id", "object_key")
    w = windows.where(F.col("start_ts") <= F.col("end_ts")).select("batch_id", "start_ts", "end_ts")
    return (
        requests.join(files, "object_key")
        .join(w, "batch_id")
        .where((F.col("ts") >= minute_ceil(F.col("start_ts"))) & (F.col("ts") <= F.col("end_ts")))
    )


def window_requests(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Requests of each valid window's site whose time is in the window, from the first whole minute on, whichever
    file they lie in. Windows are found by site and hour."""
    valid = windows.where(F.col("start_ts") <= F.col("end_ts")).select("batch_id", "site_id", "start_ts", "end_ts")
    hours = valid.withColumn("hour", F.explode(hours_between(F.col("start_ts"), F.col("end_ts"))))
    return requests.withColumn("hour", hour_floor(F.col("ts"))).join(hours, ["site_id", "hour"]).where(
        F.col("ts").between(minute_ceil(F.col("start_ts")), F.col("end_ts"))).drop("hour")


def log_batch_build(requests: DataFrame, windows: DataFrame, manifest: DataFrame,
                    intervals: DataFrame) -> DataFrame:
    """Labelled minute batches of the requests in each window's manifest files."""
    return labelled_batches(batch_requests(requests, windows, manifest), windows, intervals)


def labelled_batches(reqs: DataFrame, windows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Labelled, gap-free minute batches: one row per whole minute from the window's first whole
    minute to the minute of its end, with counts, label, coverage flag and the window strings.
    ``reqs`` are requests with the ``batch_id`` they belong to."""
    valid = windows.where(F.col("start_ts") <= F.col("end_ts"))
    sparse = minute_counts(per_client_counts(reqs, ["batch_id"]), ["batch_id"])
    grid = minute_grid(
        valid.select("batch_id", "site_id", "start_iso", "end_iso", "start_ts", "end_ts"),
        minute_ceil(F.col("start_ts")), minute_floor(F.col("end_ts")),
    ).drop("start_ts", "end_ts")
    dense = densify(sparse, grid, ["batch_id"], FEATURE_COLUMNS)
    bounds = valid.select("batch_id", F.col("site_id").alias("site"), "start_ts", "end_ts")
    overlap = (F.col("site_id") == F.col("site")) & (F.col("start_utc") <= F.col("end_ts")) & (F.col("end_utc") >= F.col("start_ts"))
    win_intervals = intervals.join(bounds, overlap)
    positives = positive_minutes(win_intervals, ["batch_id"], F.col("start_ts"), F.col("end_ts"))
    labelled = label_grid(dense, positives, ["batch_id"])
    return labelled.select(
        "batch_id", "site_id", "ts_min_utc", *FEATURE_COLUMNS,
        "label",
        (F.col("cf_rows") > 0).alias("coverage_flag"),
        F.col("start_iso").alias("batch_start_iso"),
        F.col("end_iso").alias("batch_end_iso"),
    )


def batch_completeness_audit(requests: DataFrame, windows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per valid window: the requests of its site and time from any log file, and how many of them, from how
    many files and in how many minutes, the batch misses because its manifest doesn't list their file.

    Requests are counted per file and second first, so a flood collapses before it meets the windows, and
    windows are found by site and hour."""
    valid = windows.where(F.col("start_ts") <= F.col("end_ts")).select("batch_id", "site_id")
    inside = window_requests(requests.groupBy("site_id", "object_key", "ts").agg(F.count(F.lit(1)).alias("n")), windows)
    minutes = inside.groupBy("batch_id", "object_key", minute_floor(F.col("ts")).alias("minute")).agg(F.sum("n").alias("n"))
    found = minutes.join(manifest.select("batch_id", "object_key", F.lit(True).alias("listed")), ["batch_id", "object_key"], "left")
    missed = F.col("listed").isNull()
    sums = found.groupBy("batch_id").agg(
        F.sum("n").alias("requests_total"), F.sum(F.when(missed, F.col("n"))).alias("requests_missed"),
        F.count_distinct(F.when(missed, F.col("object_key"))).alias("files_missed"),
        F.count_distinct(F.when(missed, F.col("minute"))).alias("minutes_changed"))
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests_total", "requests_missed", "files_missed", "minutes_changed")]
    return valid.join(sums, "batch_id", "left").select("batch_id", "site_id", *zero).withColumn(
        "missed_share", F.when(F.col("requests_total") > 0, F.col("requests_missed") / F.col("requests_total")).otherwise(0.0))


def changed_minutes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The minutes of rebuilt batches whose request count changed, with their features before and after."""
    old = before.select("batch_id", "ts_min_utc", F.col("rps").alias("rps_before"), F.col("cf_uniq_ip").alias("uniq_ip_before"),
                        F.col("cnt_4xx").alias("cnt_4xx_before"), F.col("cnt_5xx").alias("cnt_5xx_before"))
    return after.join(old, ["batch_id", "ts_min_utc"]).where(F.col("rps") != F.col("rps_before")).select(
        "batch_id", "site_id", "ts_min_utc", "rps_before", "rps", "uniq_ip_before", "cf_uniq_ip",
        "cnt_4xx_before", "cnt_4xx", "cnt_5xx_before", "cnt_5xx", "label")


def rate_limit_slice(batches: DataFrame, windows: DataFrame, limit: int = 500) -> DataFrame:
    """Per batch: requests, minutes, attack minutes, and the rate rule's caught attack minutes
    and false alarms (``rps > limit``, strictly)."""
    alarm = F.col("rps") > limit
    per_batch = batches.groupBy("batch_id").agg(
        F.sum("rps").alias("requests"),
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(F.col("label") == 1).alias("attack_minutes"),
        F.count_if((F.col("label") == 1) & alarm).alias("true_alarms"),
        F.count_if((F.col("label") == 0) & alarm).alias("false_alarms"),
    )
    return per_batch.join(windows.select("batch_id", "site_id", "scenario"), "batch_id").select(
        "batch_id", "site_id", "scenario", "requests", "minutes", "attack_minutes",
        "true_alarms", "false_alarms",
    )
