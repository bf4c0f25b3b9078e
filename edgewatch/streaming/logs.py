"""Streams over raw access-log lines: parsed requests, minute features, rate alarms, per-IP limits.

Stage 1 turns arriving lines into request rows micro-batch by micro-batch. A ``#Fields:`` line
governs the later lines of its own file even when they arrive in a later micro-batch, so the
header lines seen so far are kept in a small table next to the output and joined in. Each
micro-batch writes its own folder (``batch=<id>``), replaced on retry, so replays are exact.
Stage 2 and later read the request folder as a stream and aggregate with watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_4xx, is_5xx, present
from ..sources.access_log import access_log_requests
from .common import LATENESS, folder_stream, reached_watermark, run_sink, since_watermark, table_stream, with_open_windows

REQUEST_SCHEMA = (
    "object_key string, line_no bigint, site_id string, ts timestamp, ts_min_utc timestamp, "
    "c_ip string, cs_uri_stem string, sc_status string, time_taken string"
)

FIELDS = bytearray(b"#Fields:")


def _parse_batch(out: str):
    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        headers = lines.where(F.substring("line", 1, len(FIELDS)) == F.lit(FIELDS))
        headers.write.mode("overwrite").parquet(f"{out}/headers/batch={batch_id}")
        if batch_id > 0:
            seen = spark.read.parquet(f"{out}/headers").where(F.col("batch") < batch_id).drop("batch")
            # only the headers of files that have lines in this micro-batch matter
            lines = lines.unionByName(seen.join(lines.select("object_key").distinct(), "object_key", "left_semi"))
        access_log_requests(lines).write.mode("overwrite").parquet(f"{out}/requests/batch={batch_id}")
    return handle


def parse_stream(spark: SparkSession, data_dir: str, out: str, once: bool = True) -> None:
    """Stage 1: arriving ``log_lines`` -> request rows under ``out/requests``."""
    lines = table_stream(spark, data_dir, "log_lines")
    # later stages may start before the first micro-batch is parsed
    spark.createDataFrame([], REQUEST_SCHEMA).write.mode("ignore").parquet(f"{out}/requests/batch=start")
    q = (lines.writeStream.foreachBatch(_parse_batch(out))
         .option("checkpointLocation", f"{out}/_ck/parse"))
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="60 seconds")
    started = q.start()
    if once:
        started.awaitTermination()


def request_stream(spark: SparkSession, out: str) -> DataFrame:
    return folder_stream(spark, f"{out}/requests", REQUEST_SCHEMA + ", batch string").drop("batch")


def minute_feature_stream(requests: DataFrame, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Per site and one-minute window: requests, distinct clients, 4xx and 5xx counts.

    Exact mode chains two windowed aggregations: per (site, window, client) first, then per
    window, where each distinct client is one row -- so no state row ever holds a minute's whole
    client set, and a flooding client is one counter. ``exact=False`` keeps one fixed-size
    HyperLogLog sketch per window instead of the per-client rows."""
    timed = requests.withWatermark("ts", LATENESS)
    if exact:
        per_client = timed.groupBy("site_id", F.window("ts", "1 minute"), "c_ip").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_4xx(F.col("sc_status"))).alias("n4"),
            F.count_if(is_5xx(F.col("sc_status"))).alias("n5"),
        )
        agg = per_client.groupBy("site_id", "window").agg(
            F.sum("n").alias("rps"),
            F.count_if(present(F.col("c_ip"))).alias("cf_uniq_ip"),
            F.sum("n4").alias("cnt_4xx"),
            F.sum("n5").alias("cnt_5xx"),
        )
    else:
        agg = timed.groupBy("site_id", F.window("ts", "1 minute")).agg(
            F.count(F.lit(1)).alias("rps"),
            F.approx_count_distinct(F.when(present(F.col("c_ip")), F.col("c_ip")), rsd).alias("cf_uniq_ip"),
            F.count_if(is_4xx(F.col("sc_status"))).alias("cnt_4xx"),
            F.count_if(is_5xx(F.col("sc_status"))).alias("cnt_5xx"),
        )
    return agg.select(
        "site_id", F.col("window.start").alias("ts_min_utc"),
        F.col("rps").cast("bigint"), F.col("cf_uniq_ip").cast("bigint"),
        F.col("cnt_4xx").cast("bigint"), F.col("cnt_5xx").cast("bigint"),
        F.col("rps").cast("bigint").alias("cf_rows"),
    )


def ip_limit_stream(requests: DataFrame, limit: int = 2000) -> DataFrame:
    """Clients over ``limit`` requests in five-minute windows sliding by one minute (all sites)."""
    agg = (
        requests.withWatermark("ts", LATENESS)
        .where(present(F.col("c_ip")))
        .groupBy(F.window("ts", "5 minutes", "1 minute"), "c_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return agg.where(F.col("n") > limit).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "c_ip", "n"
    )


def _landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{out}/requests").select(*request_columns())


def request_columns() -> list[str]:
    return [c.split()[0] for c in REQUEST_SCHEMA.split(", ")]


def stream_minute_features(spark: SparkSession, data_dir: str, out: str, once: bool = True, exact: bool = True) -> DataFrame:
    """Minute features as their windows close, appended to ``out/minutes``. A bounded run also returns
    the windows that are still open; the next run goes on with them. ``exact=False`` estimates distinct
    clients in state of a fixed size."""
    parse_stream(spark, data_dir, out, once)
    minutes = minute_feature_stream(request_stream(spark, out), exact)
    run_sink(minutes, f"{out}/minutes", f"{out}/_ck/minutes", once=once)
    closed = spark.read.schema(minutes.schema).parquet(f"{out}/minutes")
    if not once:
        return closed
    recent = minute_feature_stream(since_watermark(_landed(spark, out)), exact)
    still_open = F.col("ts_min_utc") + F.expr("INTERVAL 1 MINUTE") > reached_watermark(spark, f"{out}/_ck/minutes")
    return with_open_windows(closed, recent.where(still_open), ["site_id", "ts_min_utc"])


def stream_rate_alarms(spark: SparkSession, data_dir: str, out: str, limit: int = 500,
                       once: bool = True) -> DataFrame:
    """Alarms for streamed site-minutes with more than ``limit`` requests, appended to ``out/alarms`` as
    the minute windows close (a stateless filter over the minute-feature sink)."""
    over = lambda minutes: minutes.where(F.col("rps") > limit).select("site_id", "ts_min_utc", "rps")
    minutes = stream_minute_features(spark, data_dir, out, once)
    alarms = over(folder_stream(spark, f"{out}/minutes", minutes.schema))
    run_sink(alarms, f"{out}/alarms", f"{out}/_ck/alarms", once=once)
    delivered = spark.read.schema(alarms.schema).parquet(f"{out}/alarms")
    return with_open_windows(delivered, over(minutes), ["site_id", "ts_min_utc"]) if once else delivered


def stream_ip_rate_limit(spark: SparkSession, data_dir: str, out: str, limit: int = 2000,
                         once: bool = True) -> DataFrame:
    """Clients over the limit as their windows close, appended to ``out/offenders``. A bounded run also
    returns those of the windows that are still open."""
    parse_stream(spark, data_dir, out, once)
    offenders = ip_limit_stream(request_stream(spark, out), limit)
    run_sink(offenders, f"{out}/offenders", f"{out}/_ck/offenders", once=once)
    closed = spark.read.schema(offenders.schema).parquet(f"{out}/offenders")
    if not once:
        return closed
    recent = ip_limit_stream(since_watermark(_landed(spark, out)), limit)
    still_open = F.col("window_end") > reached_watermark(spark, f"{out}/_ck/offenders")
    return with_open_windows(closed, recent.where(still_open), ["window_start", "c_ip"])
