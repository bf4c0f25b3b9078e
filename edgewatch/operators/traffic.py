"""Per-minute traffic features from request rows.

Distinct client counts are done in two levels: first group by ``(keys, minute, client)`` (map-side
combined, shuffled on the client too, so one hot client or one flooded minute is spread over
many tasks), then sum per ``(keys, minute)``. Exactly the rows of a set-based count, without
ever holding one minute's client set in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_4xx, is_5xx, present
from ..functions.timeparse import minute_floor, minutes_between
from ..session import materialize

FEATURE_COLUMNS = ["rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx", "cf_rows"]


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def per_client_counts(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests, 4xx and 5xx per ``(keys, ts_min_utc, c_ip)``; null and empty clients kept as a
    group of their own so every request is counted."""
    return requests.groupBy(*keys, "ts_min_utc", "c_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_4xx(F.col("sc_status"))).alias("n_4xx"),
        F.count_if(is_5xx(F.col("sc_status"))).alias("n_5xx"),
    )


def minute_counts(per_client: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sparse minute features (only minutes with requests) from :func:`per_client_counts`."""
    return per_client.groupBy(*keys, "ts_min_utc").agg(
        F.sum("n").alias("rps"),
        F.count_if(present(F.col("c_ip"))).alias("cf_uniq_ip"),
        F.sum("n_4xx").alias("cnt_4xx"),
        F.sum("n_5xx").alias("cnt_5xx"),
        F.sum("n").alias("cf_rows"),
    )


def minute_grid(key_rows: DataFrame, start, end) -> DataFrame:
    """Every whole minute from ``start`` to ``end`` (minute-aligned instants or columns) for each
    row of ``key_rows``. A generator, not a join: each key row expands on its own task."""
    return key_rows.select(
        "*", F.explode(minutes_between(_ts(start), _ts(end))).alias("ts_min_utc")
    )


def densify(sparse: DataFrame, grid: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Left-join sparse per-minute values onto the grid; missing minutes get zeros."""
    joined = grid.join(sparse, [*keys, "ts_min_utc"], "left")
    return joined.select(
        *grid.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols]
    )


def day_bounds(day: str) -> tuple[Column, Column]:
    start = F.lit(f"{day} 00:00:00").cast("timestamp")
    return start, start + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 SECOND")


def site_day_grid(requests: DataFrame, day: str) -> DataFrame:
    """(site_id, minute) for every site with any request and every minute of ``day``."""
    start, end = day_bounds(day)
    sites = requests.select("site_id").distinct()
    return minute_grid(sites, start, minute_floor(end))


def only_day(requests: DataFrame, day: str) -> DataFrame:
    """Requests with minute, client and path left out where they are not of ``day``. Counted per minute, those
    become one row a site without a minute, which still tells that the site exists."""
    inside = F.col("ts").between(*day_bounds(day))
    return requests.select("site_id", "sc_status", *(F.when(inside, F.col(c)).alias(c) for c in ("ts_min_utc", "c_ip", "cs_uri_stem")))


def on_day_grid(sparse: DataFrame, day: str, columns: Sequence[str]) -> DataFrame:
    """Minute values from ``only_day`` requests with zeros in silent minutes. The values are stored first, so
    that the raw lines are read once for both them and the list of sites."""
    sparse = materialize(sparse)
    return densify(sparse, site_day_grid(sparse, day), ["site_id"], columns).select("site_id", "ts_min_utc", *columns)


def minute_features(requests: DataFrame, day: str) -> DataFrame:
    """Dense per-site, per-minute features over one UTC day; silent minutes are zeros."""
    return on_day_grid(minute_counts(per_client_counts(only_day(requests, day), ["site_id"]), ["site_id"]), day, FEATURE_COLUMNS)


def minute_uri_counts(requests: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Requests per key, minute and URI path (paths compared byte for byte, empty/null skipped)."""
    return (
        requests.where(present(F.col("cs_uri_stem")))
        .groupBy(*keys, "ts_min_utc", F.col("cs_uri_stem").alias("uri"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def entropy_bits(n: Column) -> tuple[Column, Column]:
    """Aggregates whose combination gives Shannon entropy in bits of the counts ``n``:
    H = log2(T) - sum(n log2 n) / T, with T = sum(n). Combine with :func:`entropy_from`."""
    return F.sum(n).alias("_t"), F.sum(n * F.log2(n)).alias("_nlogn")


def entropy_from(total: Column, nlogn: Column) -> Column:
    h = F.log2(total) - nlogn / total
    # guard against a tiny negative from rounding when one value holds all the mass
    return F.when(total > 0, F.greatest(h, F.lit(0.0))).otherwise(F.lit(0.0))


def minute_uri_entropy(requests: DataFrame, day: str) -> DataFrame:
    """Path entropy on the dense site-day grid; 0 where a minute has no counted path."""
    counts = only_day(requests, day).groupBy("site_id", "ts_min_utc", "cs_uri_stem").agg(F.count(F.lit(1)).alias("n"))
    total, nlogn = entropy_bits(F.when(present(F.col("cs_uri_stem")), F.col("n").cast("double")))
    sparse = counts.groupBy("site_id", "ts_min_utc").agg(total, nlogn).select(
        "site_id", "ts_min_utc", entropy_from(F.col("_t"), F.col("_nlogn")).alias("uri_entropy"))
    return on_day_grid(sparse, day, ["uri_entropy"])


def approx_minute_unique_ips(requests: DataFrame, day: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per site-minute; fixed-size state per minute
    however large a flood's client set grows."""
    sparse = only_day(requests, day).groupBy("site_id", "ts_min_utc").agg(
        F.approx_count_distinct(F.when(present(F.col("c_ip")), F.col("c_ip")), rsd).cast("double").alias("uniq_ip_est"))
    return on_day_grid(sparse, day, ["uniq_ip_est"])


def serving_feature_table(features: DataFrame, entropy: DataFrame, waf_features: DataFrame) -> DataFrame:
    """Seven serving features per site-minute: traffic counts, path entropy and firewall features
    (0 where the firewall saw nothing). All three inputs are keyed by (site, minute)."""
    waf = waf_features.select(
        F.col("source_id").alias("site_id"), "ts_min_utc", "waf_uniq_ip", "waf_geo_entropy"
    )
    joined = features.join(entropy, ["site_id", "ts_min_utc"], "left").join(
        waf, ["site_id", "ts_min_utc"], "left"
    )
    return joined.select(
        "site_id", "ts_min_utc", "rps", "cf_uniq_ip", "cnt_4xx", "cnt_5xx",
        F.coalesce("uri_entropy", F.lit(0.0)).alias("uri_entropy"),
        F.coalesce("waf_uniq_ip", F.lit(0)).cast("bigint").alias("waf_uniq_ip"),
        F.coalesce("waf_geo_entropy", F.lit(0.0)).alias("waf_geo_entropy"),
    )


def key_hour(object_key: Column) -> Column:
    """The delivery hour named in a log key ``<prefix>/<site>.<YYYY-MM-DD-HH>.<id>.gz``."""
    name = F.substring_index(object_key, "/", -1)
    token = F.substring_index(F.substring_index(name, ".", 2), ".", -1)
    return F.when(
        token.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\z"),
        F.try_to_timestamp(token, F.lit("yyyy-MM-dd-HH")),
    )


def log_delivery_lateness(requests: DataFrame, log_objects: DataFrame, slack_hours: int = 1) -> DataFrame:
    """Per log file with requests: how many belong to hours before the file's own hour, and
    whether the file landed later than ``slack_hours`` after its hour ended."""
    hour = key_hour(F.col("object_key"))
    per_file = requests.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("ts") < hour).alias("n_early"),
    )
    return per_file.join(log_objects.select("object_key", "last_modified"), "object_key").select(
        "object_key",
        F.substring_index(F.substring_index("object_key", "/", -1), ".", 1).alias("site_id"),
        hour.alias("hour_start"),
        "n_requests",
        "n_early",
        (F.col("last_modified") > hour + F.expr(f"INTERVAL {slack_hours + 1} HOURS")).alias("landed_late"),
    )
