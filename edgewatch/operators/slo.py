"""Load-test objectives checked against request tables: latency percentiles, static-asset
latency and failure rate per traffic kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import status_code
from ..session import materialize

# Latency objectives in milliseconds: overall p95 and p99, and p95 of static assets.
P95_LIMIT_MS = 3000
P99_LIMIT_MS = 5000
STATIC_P95_LIMIT_MS = 1500
# Failure-rate limits per traffic kind (both must hold).
FAILURE_LIMITS = {"background": (0.20, 0.10), "surge": (0.35, 0.25), "attack": (0.45, 0.25)}
# Scenario of a batch window -> traffic kind.
KIND_OF_SCENARIO = {"A": "background", "C": "surge", "B": "attack", "D": "attack"}
# A request path is a static asset when it ends with one of these (any case) ...
STATIC_SUFFIXES = (".css", ".js", ".png", ".jpg", ".jpeg", ".gif", ".ico", ".svg", ".webp", ".woff", ".woff2")
# ... or starts with one of these (case kept).
STATIC_PREFIXES = ("/assets", "/static")


def is_static(uri: Column) -> Column:
    low = F.lower(uri)
    ends = F.lit(False)
    for s in STATIC_SUFFIXES:
        ends = ends | low.endswith(s)
    starts = F.lit(False)
    for p in STATIC_PREFIXES:
        starts = starts | uri.startswith(p)
    return F.coalesce(ends | starts, F.lit(False))


def tag_static_assets(requests: DataFrame) -> DataFrame:
    """Add ``static_asset``: whether each request fetches a static asset."""
    return requests.withColumn("static_asset", is_static(F.col("cs_uri_stem")))


def static_asset_minutes(requests: DataFrame) -> DataFrame:
    """Per site and minute with requests: static-asset and other requests. Floods hit dynamic
    pages; a flash crowd also pulls the page's assets, so the split helps tell them apart."""
    tagged = tag_static_assets(requests)
    return tagged.groupBy("site_id", "ts_min_utc").agg(
        F.count_if(F.col("static_asset")).alias("n_static"),
        F.count_if(~F.col("static_asset")).alias("n_dynamic"),
    )


def latency_ms(time_taken: Column) -> Column:
    """1000 x time-taken seconds, when it is a plain decimal number; else null."""
    return F.when(time_taken.rlike("^[0-9]+(\\.[0-9]+)?\\z"), time_taken.try_cast("double") * 1000.0)


def failed(status: Column) -> Column:
    """Not an all-digit status, or a status of 400 and above."""
    code = status_code(status)
    return code.isNull() | (code >= 400)


def exact_percentiles(counted: DataFrame, keys: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """``keys``, ``quantile`` and ``value``: interpolated percentiles of ``ms``, where each row counts ``n`` times.

    Values are counted per range of about 1.5 % first. Only the ranges that hold a wanted rank are
    then ordered value by value, so no task holds all values of a key."""
    ranged = counted.where(F.col("ms").isNotNull()).withColumn("range", F.floor(F.log1p("ms") * 64))
    so_far = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("held")).select(
        *keys, "range", "held", (F.sum("held").over(so_far) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy(*keys)).alias("total"))
    place = F.col("quantile") * (F.col("total") - 1)
    wanted = ranges.withColumn("quantile", F.explode(F.array(*map(F.lit, quantiles)))).withColumn("place", place).withColumn(
        "rank", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place"))))
    ).where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("held")))
    in_range = Window.partitionBy(*keys, "range").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    values = ranged.groupBy(*keys, "range", "ms").agg(F.sum("n").alias("n")).join(
        wanted.select(*keys, "range").distinct(), [*keys, "range"], "left_semi").withColumn("upto", F.sum("n").over(in_range))
    inside = F.col("rank") - F.col("before")
    found = wanted.join(values, [*keys, "range"]).where((inside < F.col("upto")) & (inside >= F.col("upto") - F.col("n")))
    # Each of the two ranks next to the place weighs the more the nearer it is.
    return found.groupBy(*keys, "quantile").agg(F.sum((1 - F.abs(F.col("place") - F.col("rank"))) * F.col("ms")).alias("value"))


def slo_report(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Per valid batch window: requests of its site in the window against the objectives."""
    kinds = F.create_map(*[F.lit(x) for kv in KIND_OF_SCENARIO.items() for x in kv])
    w = windows.where(F.col("start_ts") <= F.col("end_ts"))
    # Identical (site, second, outcome, asset kind, latency) requests are counted first, so a
    # flood collapses map-side. What is stored has one row per outcome, asset kind and latency of a window.
    r = requests.groupBy(
        "site_id", "ts", failed(F.col("sc_status")).alias("failed"),
        is_static(F.col("cs_uri_stem")).alias("static"), latency_ms(F.col("time_taken")).alias("ms"),
    ).agg(F.count(F.lit(1)).alias("n"))
    hits = r.join(w.select("batch_id", "site_id", "start_ts", "end_ts"), "site_id").where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    counted = materialize(hits.groupBy("batch_id", "failed", "static", "ms").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("batch_id").agg(F.sum("n").alias("requests"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("_failed"))
    every = exact_percentiles(counted, ["batch_id"], [0.95, 0.99]).groupBy("batch_id").agg(
        F.max(F.when(F.col("quantile") == 0.95, F.col("value"))).alias("p95_ms"),
        F.max(F.when(F.col("quantile") == 0.99, F.col("value"))).alias("p99_ms"))
    static = exact_percentiles(counted.where("static"), ["batch_id"], [0.95]).select("batch_id", F.col("value").alias("static_p95_ms"))
    agg = w.select("batch_id", kinds[F.col("scenario")].alias("kind")).join(totals, "batch_id", "left").join(
        every, "batch_id", "left").join(static, "batch_id", "left").fillna(0, ["requests", "_failed"])
    rate = F.when(F.col("requests") > 0, F.col("_failed") / F.col("requests")).otherwise(0.0)
    ok = (F.coalesce(F.col("p95_ms") < P95_LIMIT_MS, F.lit(True))
          & F.coalesce(F.col("p99_ms") < P99_LIMIT_MS, F.lit(True))
          & F.coalesce(F.col("static_p95_ms") < STATIC_P95_LIMIT_MS, F.lit(True)))
    limit_a = F.create_map(*[F.lit(x) for k, v in FAILURE_LIMITS.items() for x in (k, v[0])])
    limit_b = F.create_map(*[F.lit(x) for k, v in FAILURE_LIMITS.items() for x in (k, v[1])])
    return agg.select(
        "batch_id", "kind", "requests", rate.alias("failed_rate"), "p95_ms", "p99_ms", "static_p95_ms",
        ok.alias("latency_ok"),
        ((rate < limit_a[F.col("kind")]) & (rate < limit_b[F.col("kind")])).alias("fail_ok"),
    )


def approx_slo_latency(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per site and UTC hour: exact count and approximate p95/p99 latency (rank error about
    1/accuracy), with a fixed-size sketch per group however much traffic an hour holds."""
    r = requests.select("site_id", F.date_trunc("hour", "ts").alias("hour_start"),
                        latency_ms(F.col("time_taken")).alias("ms")).where(F.col("ms").isNotNull())
    return r.groupBy("site_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ms", [0.95, 0.99], accuracy).alias("_q"),
    ).select("site_id", "hour_start", "n", F.col("_q")[0].alias("p95_ms"), F.col("_q")[1].alias("p99_ms"))
