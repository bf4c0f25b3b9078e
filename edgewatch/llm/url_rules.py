"""Applies block and allow lists of hosts and path prefixes to URLs.

Every URL has a few listed forms it could match: each parent domain with each listed length of path.
A blocked Bloom filter of the listed forms drops nearly all that aren't listed, at the cost of one
memory access each. An exact hash join then removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that a listed form sets in its 64-bit block.
_BITS = 4
#: Largest filter: 2 MB, which suits a few million rules. A longer list only lets more false positives
#: reach the join.
_MOST_BLOCKS = 1 << 18


def _mask(host: Column, path: Column) -> Column:
    bits = F.xxhash64(F.lit(1), host, path)
    mask = F.lit(0).cast("long")
    for i in range(_BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def _bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with an array of 64-bit blocks."""
    filled = rules.groupBy(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).alias("id")).agg(F.bit_or(_mask(F.col("host"), F.col("path"))).alias("bits"))
    every = rules.sparkSession.range(blocks).join(filled, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda b: b["bits"]))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (host and path of the rule that decides, or null) and
    ``verdict`` (the rule's, or ``otherwise``). Columns of these names in ``pages`` are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. The longest rule wins; of equal ones that differ in verdict, ``block``.
    Null URLs have an empty host and path.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    blocks = min(_MOST_BLOCKS, rules.count() // 4 + 1)
    bloom = _bloom_filter(rules, blocks).scalar()
    lengths = rules.agg(F.collect_set(F.length("path"))).scalar()
    host, path = host_and_path(F.col("url"))
    split_up = pages.withColumn("host", host).withColumn("path", path)

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    forms = (split_up.select("host", "path").distinct().withColumn("size", F.explode(lengths)).where("size <= length(path)")
             .select("host", "path", F.explode(parents).alias("parent"), F.expr("substring(path, 1, size)").alias("start")))
    block = F.get(bloom, F.pmod(F.xxhash64("parent", "start"), F.lit(blocks)).cast("int"))
    mask = _mask(F.col("parent"), F.col("start"))
    possible = forms.where(block.bitwiseAND(mask) == mask).select("host", "path", F.struct(F.col("parent").alias("host"), F.col("start").alias("path")).alias("form"))
    exact = rules.select(F.struct("host", "path").alias("form"), F.concat("host", "path").alias("rule"), "verdict")
    decided = possible.join(exact, "form").groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    return (split_up.drop("rule", "verdict").join(decided, ["host", "path"], "left")
            .withColumn("rule", F.col("best.rule")).withColumn("verdict", F.coalesce("best.verdict", F.lit(otherwise))).drop("best"))
