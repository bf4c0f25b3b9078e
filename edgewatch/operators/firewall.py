"""Firewall (WAF) log records: quarantine, header redaction and per-minute features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import present
from ..functions.timeparse import hour_floor, hours_between
from .traffic import entropy_bits, entropy_from

# Header names whose values are replaced before storage (compared ignoring case, untrimmed).
SENSITIVE_HEADERS = ("authorization", "cookie")
REDACTED = "REDACTED"


def is_bad_record() -> Column:
    return F.col("event_ms").isNull() | F.col("http_request").isNull()


def waf_bad_records(waf: DataFrame) -> DataFrame:
    """Records that lack an event time or a request, copies kept, with the reason."""
    return waf.where(is_bad_record()).select(
        "request_id", "source_id", "delivered_at",
        F.when(F.col("event_ms").isNull(), "no_time").otherwise("no_request").alias("reason"),
    )


def redact_headers(waf: DataFrame, names: Sequence[str] = SENSITIVE_HEADERS) -> DataFrame:
    """Replace the values of sensitive headers; header order, count and other columns unchanged."""
    lowered = [n.lower() for n in names]
    redacted = F.transform(
        F.col("http_request.headers"),
        lambda h: F.when(
            F.lower(h["name"]).isin(lowered),
            F.struct(h["name"].alias("name"), F.lit(REDACTED).alias("value")),
        ).otherwise(h),
    )
    return waf.withColumn(
        "http_request",
        F.when(F.col("http_request").isNotNull(), F.col("http_request").withField("headers", redacted)),
    )


def event_minute() -> Column:
    return F.date_trunc("minute", F.timestamp_millis(F.col("event_ms")))


def waf_minute_features(waf: DataFrame) -> DataFrame:
    """Per (source_id, minute): distinct non-empty client IPs and country entropy in bits.

    Redelivered copies are identical, so one record of each request_id counts. Only the fields that
    matter are shuffled. Records are counted per client and country first, then per value, so neither
    a hot client nor a hot minute gathers records in one task."""
    minute = ["source_id", "ts_min_utc"]
    records = waf.where(~is_bad_record()).select(
        "request_id", "source_id", event_minute().alias("ts_min_utc"),
        F.col("http_request.client_ip").alias("client_ip"), F.col("http_request.country").alias("country"),
    ).dropDuplicates(["request_id"])
    counted = records.groupBy(*minute, "client_ip", "country").agg(F.count(F.lit(1)).alias("n"))
    values = counted.select(*minute, "n", F.explode(F.create_map(F.lit("client"), "client_ip", F.lit("country"), "country")).alias("kind", "value"))
    per_value = values.groupBy(*minute, "kind", "value").agg(F.sum("n").alias("n"))
    total, nlogn = entropy_bits(F.when((F.col("kind") == "country") & F.col("value").isNotNull(), F.col("n").cast("double")))
    return per_value.groupBy(*minute).agg(
        F.count_if((F.col("kind") == "client") & present(F.col("value"))).alias("waf_uniq_ip"), total, nlogn,
    ).select(*minute, "waf_uniq_ip", entropy_from(F.col("_t"), F.col("_nlogn")).alias("waf_geo_entropy"))


def waf_attack_response(waf: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each labelled attack on a site with firewall records: its requests, those blocked and their share, the
    first block and the seconds until then. Nested attacks each count all their own records.

    Records are counted per site and instant first; attacks are found by site and hour."""
    keys = ["site_id", "start_utc", "end_utc"]
    records = waf.where(~is_bad_record()).select(
        "request_id", F.col("source_id").alias("site_id"), F.timestamp_millis("event_ms").alias("at"), (F.col("action") == "BLOCK").alias("block"),
    ).dropDuplicates(["request_id"])
    moments = records.groupBy("site_id", "at").agg(F.count(F.lit(1)).alias("n"), F.count_if("block").alias("n_block"))
    attacks = intervals.where((F.col("label") == 1) & (F.col("start_utc") <= F.col("end_utc"))).select(*keys).distinct()
    protected = attacks.join(waf.where(~is_bad_record()).select(F.col("source_id").alias("site_id")), "site_id", "left_semi")
    hours = protected.withColumn("hour", F.explode(hours_between(F.col("start_utc"), F.col("end_utc"))))
    met = moments.withColumn("hour", hour_floor(F.col("at"))).join(hours, ["site_id", "hour"]).where(F.col("at").between(F.col("start_utc"), F.col("end_utc")))
    sums = met.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("n_block").alias("n_block"), F.min(F.when(F.col("n_block") > 0, F.col("at"))).alias("first_block"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return protected.join(sums, keys, "left").select(
        *keys, count("n").alias("requests"), count("n_block").alias("blocked"), (F.col("n_block") / F.col("n")).alias("blocked_share"), "first_block",
        ((F.unix_micros("first_block") - F.unix_micros("start_utc")) / 1e6).alias("delay_s"))
