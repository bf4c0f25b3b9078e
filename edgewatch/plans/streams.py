"""Bounded runs of the streaming jobs: each consumes the table as a stream into a fresh run
folder under the shared root, closes its input, and returns the sink's final content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..streaming import decisions as SD
from ..streaming import firewall as SF
from ..streaming import logs as SL
from .training import detector_folder, newest_detector


def stream_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.stream_minute_features(spark, data_dir, new_run_dir(spark, "stream_minute_features"))


def stream_minute_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute features with estimated distinct clients (``uniq_ip_est``), whose state doesn't grow in a flood."""
    minutes = SL.stream_minute_features(spark, data_dir, new_run_dir(spark, "stream_minute_features_approx"), exact=False)
    return minutes.select("site_id", "ts_min_utc", "rps", F.col("cf_uniq_ip").cast("double").alias("uniq_ip_est"), "cnt_4xx", "cnt_5xx", "cf_rows")


def stream_rate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.stream_rate_alarms(spark, data_dir, new_run_dir(spark, "stream_rate_alarms"))


def stream_ip_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.stream_ip_rate_limit(spark, data_dir, new_run_dir(spark, "stream_ip_rate_limit"))


def waf_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.waf_log_delivery(spark, data_dir, new_run_dir(spark, "waf_log_delivery"))


def stream_waf_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SF.stream_waf_minute_features(spark, data_dir, new_run_dir(spark, "stream_waf_minute_features"))


def stream_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature store as a stream with the published detector."""
    model, features = newest_detector(spark, detector_folder(spark, data_dir))
    return SD.stream_decisions(spark, data_dir, new_run_dir(spark, "stream_decisions"), model, features).orderBy(
        F.col("ts_min_utc"))
