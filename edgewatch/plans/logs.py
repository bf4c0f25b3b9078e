"""Jobs over the raw access logs, the bucket listing, the label tables and the firewall log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batches as B
from ..operators import firewall as W
from ..operators import labels as L
from ..operators import ratelimit as R
from ..operators import slo as SLO
from ..operators import traffic as T
from ..operators.traffic import day_bounds
from ..session import materialize, new_run_dir, read_table
from ..sources import access_log as A
from ..sources import sinks
from ..sources.tables import (
    batch_windows_parse, label_intervals_parse, point_labels_parse, rejected_windows,
)

# The UTC day the bundled log tables cover; the per-day jobs take another day as an argument.
LOG_DAY = "2026-03-02"


def requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.access_log_requests(read_table(spark, data_dir, "log_lines"))


def requests_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the gzip log files under ``folder``, whose paths in it are their object keys."""
    return A.access_log_requests(A.read_log_files(spark, folder))


def access_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> one request row per readable data line."""
    return requests_of(spark, data_dir)


def log_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> data lines that give no request, with the reason."""
    return A.log_parse_quarantine(read_table(spark, data_dir, "log_lines"))


def windows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_windows_parse(read_table(spark, data_dir, "batch_windows"))


def intervals_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_intervals_parse(read_table(spark, data_dir, "label_intervals"))


def log_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_windows, log_objects -> the files each valid window selects, numbered."""
    return B.log_manifest(windows_of(spark, data_dir), read_table(spark, data_dir, "log_objects"))


def log_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines, log_objects -> per file: requests, requests of earlier hours, landed late."""
    return T.log_delivery_lateness(requests_of(spark, data_dir), read_table(spark, data_dir, "log_objects"))


def minute_features(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines -> dense per-site, per-minute features over ``day``."""
    return T.minute_features(requests_of(spark, data_dir), day)


def minute_uri_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> requests per site, minute and path, over all parsed requests."""
    return T.minute_uri_counts(requests_of(spark, data_dir))


def minute_uri_entropy(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines -> path entropy per site-minute of ``day``."""
    return T.minute_uri_entropy(requests_of(spark, data_dir), day)


def approx_minute_unique_ips(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines -> estimated distinct clients per site-minute of ``day``."""
    return T.approx_minute_unique_ips(requests_of(spark, data_dir), day)


def label_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """label_intervals -> typed UTC bounds."""
    return intervals_of(spark, data_dir)


def interval_label(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines, label_intervals -> label of every site-minute of ``day``."""
    reqs = requests_of(spark, data_dir)
    lo, hi = day_bounds(day)
    return L.interval_label(T.site_day_grid(reqs, day), intervals_of(spark, data_dir), lo, hi)


def point_label_join(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines, point_labels -> label of every site-minute of ``day`` from noted minutes."""
    grid = T.site_day_grid(requests_of(spark, data_dir), day)
    points = point_labels_parse(read_table(spark, data_dir, "point_labels"))
    return L.point_label_join(grid, points)


def batch_interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_windows, label_intervals -> intervals intersecting each valid window."""
    return L.batch_interval_overlap(windows_of(spark, data_dir), intervals_of(spark, data_dir))


def stored_manifest(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The files that each window selects, written to ``path`` first: joins to the log lines then know how
    small the list is."""
    manifest = log_manifest(spark, data_dir)
    sinks.write_table(manifest, path)
    return spark.read.schema(manifest.schema).parquet(path)


def listed_requests(spark: SparkSession, data_dir: str, manifest: DataFrame) -> DataFrame:
    """Requests of the files in ``manifest``; lines of other files are not parsed."""
    lines = read_table(spark, data_dir, "log_lines").join(manifest.select("object_key"), "object_key", "left_semi")
    return A.access_log_requests(lines)


def built_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = stored_manifest(spark, data_dir, new_run_dir(spark, "log_manifest"))
    return B.log_batch_build(listed_requests(spark, data_dir, manifest), windows_of(spark, data_dir), manifest, intervals_of(spark, data_dir))


def log_batch_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """batch_windows, log_objects, log_lines, label_intervals -> labelled minute batches.

    Writes, under ``out_dir`` (default: a fresh folder under the shared checkpoint root), one
    manifest document per window (``manifests/``), the batches partitioned by ``batch_id``
    (``batches/``, rerunning a window replaces only its batch) and the rejected windows
    (``rejected/``); returns the published batches."""
    out = out_dir or new_run_dir(spark, "log_batch_build")
    windows = windows_of(spark, data_dir)
    manifest = stored_manifest(spark, data_dir, f"{out}/files")
    sinks.write_manifests(B.manifest_documents(windows, manifest), f"{out}/manifests")
    sinks.write_table(rejected_windows(windows), f"{out}/rejected")
    batches = B.log_batch_build(listed_requests(spark, data_dir, manifest), windows, manifest, intervals_of(spark, data_dir))
    sinks.publish_batches(batches, f"{out}/batches")
    written = spark.read.schema(batches.schema).parquet(f"{out}/batches")
    return written.select(*batches.columns)


def rate_limit_slice(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Per batch window: requests, minutes, attack minutes, rate-rule hits and false alarms."""
    return B.rate_limit_slice(built_batches(spark, data_dir), windows_of(spark, data_dir), limit)


def batch_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_windows, log_objects, log_lines -> per batch window, the requests it misses because their log file
    landed late or under a later hour, so that the batch can be rebuilt."""
    manifest = stored_manifest(spark, data_dir, new_run_dir(spark, "log_manifest"))
    return B.batch_completeness_audit(requests_of(spark, data_dir), windows_of(spark, data_dir), manifest)


def late_log_backfill(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """batch_windows, log_objects, log_lines, label_intervals -> every minute whose features changed when published
    batches got the requests of late and misfiled log files.

    ``published``: folder that ``log_batch_build`` wrote; by default it first writes a fresh one. Only batches with
    fewer requests than the logs hold for them are rebuilt and replaced, so a second run rewrites nothing."""
    if published is None:
        published = new_run_dir(spark, "log_batch_build")
        log_batch_build(spark, data_dir, published)
    windows, requests, run = windows_of(spark, data_dir), requests_of(spark, data_dir), new_run_dir(spark, "backfill")
    schema = B.labelled_batches(B.window_requests(requests, windows), windows, intervals_of(spark, data_dir)).schema
    before = spark.read.schema(schema).parquet(f"{published}/batches")
    held = before.groupBy("batch_id").agg(F.sum("rps").alias("held"))
    per_second = requests.groupBy("site_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    logged = B.window_requests(per_second, windows).groupBy("batch_id").agg(F.sum("n").alias("logged"))
    incomplete = materialize(logged.join(held, "batch_id").where(F.col("logged") > F.col("held")).select("batch_id"))
    due = windows.join(incomplete, "batch_id", "left_semi")
    sinks.write_table(B.labelled_batches(B.window_requests(requests, due), due, intervals_of(spark, data_dir)), f"{run}/rebuilt")
    rebuilt = spark.read.schema(schema).parquet(f"{run}/rebuilt")
    changed = B.changed_minutes(before, rebuilt)
    sinks.write_table(changed, f"{run}/changed")
    sinks.publish_batches(rebuilt, f"{published}/batches")
    return spark.read.schema(changed.schema).parquet(f"{run}/changed")


def waf_attack_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """waf_events, label_intervals -> how much of each attack the firewall blocked, and how soon."""
    return W.waf_attack_response(read_table(spark, data_dir, "waf_events"), intervals_of(spark, data_dir))


def waf_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """waf_events -> records lacking a time or a request."""
    return W.waf_bad_records(read_table(spark, data_dir, "waf_events"))


def waf_header_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """waf_events -> every record with sensitive header values redacted."""
    return W.redact_headers(read_table(spark, data_dir, "waf_events"))


def waf_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """waf_events -> distinct client IPs and country entropy per site-minute."""
    return W.waf_minute_features(read_table(spark, data_dir, "waf_events"))


def serving_feature_table(spark: SparkSession, data_dir: str, day: str = LOG_DAY) -> DataFrame:
    """log_lines, waf_events -> the seven serving features per site-minute of ``day``."""
    reqs = requests_of(spark, data_dir)
    waf = W.waf_minute_features(read_table(spark, data_dir, "waf_events"))
    return T.serving_feature_table(T.minute_features(reqs, day), T.minute_uri_entropy(reqs, day), waf)


def manifest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = windows_of(spark, data_dir)
    return B.manifest_documents(windows, B.log_manifest(windows, read_table(spark, data_dir, "log_objects")))



def slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_windows, log_lines -> each window's traffic against the load-test objectives."""
    return SLO.slo_report(requests_of(spark, data_dir), windows_of(spark, data_dir))


def approx_slo_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> approximate p95/p99 latency per site and hour."""
    return SLO.approx_slo_latency(requests_of(spark, data_dir))


def ip_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> each client's peak five-minute count and first block time."""
    return R.ip_rate_limit(requests_of(spark, data_dir))


def firewall_limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines, label_intervals -> per site, the lowest client limit that spares quiet traffic and what it stops."""
    return R.firewall_limit_calibration(requests_of(spark, data_dir), intervals_of(spark, data_dir))


def attack_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """label_intervals, log_lines -> top ten clients of each labelled attack interval."""
    return R.attack_source_ips(requests_of(spark, data_dir), intervals_of(spark, data_dir))


def static_asset_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines -> static-asset and other requests per site and minute (all parsed requests)."""
    return SLO.static_asset_minutes(requests_of(spark, data_dir))
