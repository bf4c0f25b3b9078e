"""Streams over the firewall log: delivery into hourly folders, and per-minute features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import present
from ..operators.firewall import is_bad_record, redact_headers
from ..operators.traffic import entropy_bits, entropy_from
from ..session import read_table
from .common import LATENESS, reached_watermark, run_sink, since_watermark, table_stream, with_open_windows


def partition_columns() -> list[Column]:
    ts = F.timestamp_millis(F.col("event_ms"))
    return [
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"),
    ]


def waf_log_delivery(spark: SparkSession, data_dir: str, out: str, once: bool = True,
                     interval: str = "60 seconds") -> DataFrame:
    """Land arriving records as gzip JSON under ``year=/month=/day=/hour=`` of event time, sensitive
    headers redacted; records without a time or a request go unchanged to ``errors/``. Redelivered
    copies are kept as delivered. Returns the good records as written."""
    records = table_stream(spark, data_dir, "waf_events")
    good = redact_headers(records.where(~is_bad_record())).select("*", *partition_columns())
    bad = records.where(is_bad_record())
    gz = {"compression": "gzip"}
    run_sink(good, f"{out}/delivered", f"{out}/_ck/delivered", fmt="json", once=once, interval=interval,
             partition_by=("year", "month", "day", "hour"), options=gz)
    run_sink(bad, f"{out}/errors", f"{out}/_ck/errors", fmt="json", once=once, interval=interval, options=gz)
    schema = good.schema
    for c in ("year", "month", "day", "hour"):
        assert schema[c].dataType.typeName() == "string"
    return spark.read.schema(schema).json(f"{out}/delivered")


def waf_feature_stream(records: DataFrame) -> DataFrame:
    """Per site and one-minute window: distinct client IPs and country entropy (bits), each
    request_id counted once within the lateness bound.

    Two chained windowed aggregations: records are first counted per (site, window) and client, and per country.
    The second level only adds these counts up, so no state row lists a minute's clients or countries."""
    good = records.where(~is_bad_record()).withColumn("ts", F.timestamp_millis(F.col("event_ms")))
    if records.isStreaming:
        deduped = good.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    else:
        deduped = good.dropDuplicates(["request_id"])
    values = deduped.select("source_id", "ts", F.explode(F.create_map(
        F.lit("client"), F.col("http_request.client_ip"), F.lit("country"), F.col("http_request.country"))).alias("kind", "value"))
    counts = values.groupBy("source_id", F.window("ts", "1 minute"), "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    total, nlogn = entropy_bits(F.when((F.col("kind") == "country") & F.col("value").isNotNull(), F.col("n").cast("double")))
    agg = counts.groupBy("source_id", "window").agg(
        F.count_if((F.col("kind") == "client") & present(F.col("value"))).alias("waf_uniq_ip"), total, nlogn)
    return agg.select("source_id", F.col("window.start").alias("ts_min_utc"), "waf_uniq_ip",
                      entropy_from(F.col("_t"), F.col("_nlogn")).alias("waf_geo_entropy"))


def stream_waf_minute_features(spark: SparkSession, data_dir: str, out: str, once: bool = True) -> DataFrame:
    """Firewall features as their minutes close, appended to ``out/minutes``. A bounded run also returns
    the minutes that are still open; the next run goes on with them."""
    minutes = waf_feature_stream(table_stream(spark, data_dir, "waf_events"))
    run_sink(minutes, f"{out}/minutes", f"{out}/_ck/minutes", once=once)
    closed = spark.read.schema(minutes.schema).parquet(f"{out}/minutes")
    if not once:
        return closed
    landed = read_table(spark, data_dir, "waf_events").withColumn("_at", F.timestamp_millis(F.col("event_ms")))
    recent = waf_feature_stream(since_watermark(landed, "_at").drop("_at"))
    still_open = F.col("ts_min_utc") + F.expr("INTERVAL 1 MINUTE") > reached_watermark(spark, f"{out}/_ck/minutes")
    return with_open_windows(closed, recent.where(still_open), ["source_id", "ts_min_utc"])
