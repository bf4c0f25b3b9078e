"""Turns raw documents into packed training sequences.

Every stage takes the documents that the one before has kept, as ``(spark, docs, data_dir)``, and its
decisions take effect. ``run`` writes each stage's result to the shared folder before the next one
reads it, so a lost executor never costs more than one stage. All stages accept empty tables and null
or empty texts, and pass further columns on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.contamination import benchmark_hits
from edgewatch.llm.language import UNKNOWN, fit_languages, has_letter, language
from edgewatch.llm.packing import pack
from edgewatch.llm.secrets import masked
from edgewatch.llm.simhash import near_groups
from edgewatch.session import new_run_dir, read_table


#: Benchmark items of fewer words are too common to tell of a copied passage.
LEAST_ITEM = 5


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't use yet."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents in no language: null texts and those without a letter. The language found
    is filled in where ``lang`` is null; it stays null if no document tells of any language."""
    name = _free(docs, "found")
    found = docs.withColumn(name, F.nullif(language(docs, fit_languages(docs))["lang"], F.lit(UNKNOWN)))
    return found.where(has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", name)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest ``doc_id``, and where
    several share it or none has one, the text with the lowest hash. A repeated row stays once."""
    row = _free(docs, "row")
    marked = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("hash")))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), row)
    firsts = near_groups(marked, shingle=3, distance=2, keep=[row]).groupBy("root").agg(F.min(rank).alias("first"))
    return marked.join(firsts.select(f"first.{row}"), row, "left_semi").dropDuplicates([row]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents with a passage of a benchmark item."""
    name = _free(docs, "found")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), name=name, least=LEAST_ITEM)
    return hits.where(F.size(f"{name}.hits") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks credentials in the texts; all documents stay. ``n_chars`` is the new length."""
    text = docs.withColumn("text", F.when(F.col("text").isNotNull(), masked(F.col("text"))))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 ids."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
