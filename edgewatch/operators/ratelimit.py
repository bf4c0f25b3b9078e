"""Per-client request rates: the firewall's trailing-window rate rule and top attack sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import present

# Firewall rate rule: block a client with more than LIMIT requests in a trailing WINDOW_S seconds.
IP_LIMIT = 2000
WINDOW_S = 300


def ip_rate_limit(requests: DataFrame, limit: int = IP_LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """Per client: peak trailing-window count and the first second it exceeds ``limit``.

    Requests are first counted per (client, second); the running window then walks at most one
    row per second in which the client was active, so even the heaviest client's partition is
    bounded by the time span, not by its request volume."""
    per_sec = requests.where(present(F.col("c_ip"))).groupBy(
        "c_ip", F.unix_seconds("ts").alias("sec")).agg(F.count(F.lit(1)).alias("n"))
    trailing = Window.partitionBy("c_ip").orderBy("sec").rangeBetween(-(window_s - 1), 0)
    t = per_sec.withColumn("trailing", F.sum("n").over(trailing))
    return t.groupBy("c_ip").agg(
        F.max("trailing").alias("peak"),
        F.min(F.when(F.col("trailing") > limit, F.col("sec"))).alias("_first"),
    ).select(
        "c_ip", F.col("peak").cast("bigint"),
        F.timestamp_seconds("_first").alias("first_block"),
        F.when(F.col("_first").isNotNull(), "Block").otherwise("Allow").alias("action"),
    )


def firewall_limit_calibration(requests: DataFrame, intervals: DataFrame, today: int = IP_LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """Per site: the most quiet requests that one client sent in any window (``quiet_limit``), and how many attack
    requests a limit there and today's limit would stop. A request is stopped if its client's requests in the
    window that ends with it exceed the limit. Requests inside a label-1 interval of their site are attack requests.

    Requests are counted per client and second first, and each site's loads are summed up per distinct load
    before the limit is applied. The attack intervals of a site are a short list kept by hand."""
    attacks = intervals.where((F.col("label") == 1) & (F.col("start_utc") <= F.col("end_utc"))).groupBy("site_id").agg(
        F.collect_set(F.struct("start_utc", "end_utc")).alias("attacks"))
    per_sec = requests.where(present(F.col("c_ip"))).groupBy("site_id", "c_ip", "ts").agg(F.count(F.lit(1)).alias("n"))
    during = F.coalesce(F.exists("attacks", lambda a: F.col("ts").between(a["start_utc"], a["end_utc"])), F.lit(False))
    told = per_sec.join(attacks, "site_id", "left").select(
        "site_id", "c_ip", F.unix_seconds("ts").alias("sec"), "n", F.when(during, F.col("n")).otherwise(0).alias("attack"))
    trailing = Window.partitionBy("site_id", "c_ip").orderBy("sec").rangeBetween(-(window_s - 1), 0)
    loads = told.select("site_id", "attack", F.sum("n").over(trailing).alias("load"), F.sum(F.col("n") - F.col("attack")).over(trailing).alias("quiet"))
    per_load = loads.groupBy("site_id", "load").agg(F.sum("attack").alias("attack"), F.max("quiet").alias("quiet"))
    limited = per_load.withColumn("quiet_limit", F.max("quiet").over(Window.partitionBy("site_id")))
    stopped = lambda limit: F.sum(F.when(F.col("load") > limit, F.col("attack")).otherwise(0))
    return limited.groupBy("site_id", "quiet_limit").agg(
        F.sum("attack").alias("attack_requests"), stopped(F.col("quiet_limit")).alias("stopped"), stopped(today).alias("stopped_today"),
    ).withColumn("stopped_share", F.when(F.col("attack_requests") > 0, F.col("stopped") / F.col("attack_requests")))


def attack_source_ips(requests: DataFrame, intervals: DataFrame, top: int = 10) -> DataFrame:
    """For each distinct label-1 interval, the ``top`` clients by requests to its site inside it
    (ties by client text). Counted per client first; the top-k runs on those counts."""
    iv = intervals.where((F.col("label") == 1) & (F.col("start_utc") <= F.col("end_utc"))).select(
        "site_id", "start_utc", "end_utc").distinct()
    # Requests per (site, client, second) first: a flooding client collapses map-side before the
    # range join with the intervals.
    r = requests.where(present(F.col("c_ip"))).groupBy("site_id", "c_ip", "ts").agg(
        F.count(F.lit(1)).alias("_k"))
    j = iv.join(r, (r.site_id == iv.site_id) & r.ts.between(iv.start_utc, iv.end_utc)).drop(r.site_id)
    counts = j.groupBy("site_id", "start_utc", "end_utc", "c_ip").agg(F.sum("_k").alias("n"))
    order = Window.partitionBy("site_id", "start_utc", "end_utc").orderBy(F.desc("n"), "c_ip")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "site_id", "start_utc", "end_utc", F.col("rank").cast("int"), "c_ip", "n")
