"""Corpus jobs over a folder of tables (``documents``, ``benchmark``, ``pages``). Each runs one operator over
the whole table and sums up its result in a few columns per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, read_table
from .contamination import benchmark_hits
from .infill import fill_in_middle, restored
from .language import fit_languages, language
from .licenses import license_places
from .packing import pack
from .pieces import piece_round_trip
from .repeats import repeated_passages
from .secrets import secret_spans
from .simhash import near_groups
from .spots import compare_with_next
from .text import sha256_hex
from .token_files import ids_crc32, read_tokens, write_tokens
from .url_rules import judge_urls

#: Licence phrases that are reported by place; the others only add labels.
PHRASES = ("mit license", "apache license", "general public license")
#: Rules for sites whose pages are left out or always kept: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 ids: where every piece of a document went."""
    pieces = pack(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts of those that stand in plain text, and where all of them are."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("all"))
    found = found.withColumn("plain", F.filter("all", lambda s: ~s["decoded"]))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), _sha256(listed("plain")).alias("base_sha256"), listed("all").alias("spans"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    found = F.col("contamination")
    return hits.select("doc_id", found["n_words"].alias("n_words"), F.size(found["hits"]).cast("long").alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
                       _sha256(F.array_join(F.array_sort(F.transform(found["items"], lambda i: i.cast("string"))), ",")).alias("items_sha256"),
                       (F.size(found["hits"]) > 0).alias("contaminated"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document: places of the main phrases and labels of all notices."""
    found = read_table(spark, data_dir, "documents").select("doc_id", license_places(F.col("text")).alias("found"))
    found = found.select("doc_id", "found.*").withColumn("main", F.filter("places", lambda p: p["key"].isin(*PHRASES)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("main", lambda p: p["start"])
    return found.select("doc_id", "n_words", F.size("main").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("main").alias("base_labels"), labels("places").alias("labels"), F.coalesce(F.array_max(F.transform("places", lambda p: p["likeness"])), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out for testing."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(documents, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to ORC files and sums up what is read back."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit and tell neighbours apart."""
    return compare_with_next(read_table(spark, data_dir, "documents"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that also begin earlier in the corpus."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("cuts", F.lit(0).cast("long"), lambda total, cut: total + cut["end"] - cut["start"])
    return found.select("doc_id", F.length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("cuts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with hashes of the result and of the text rebuilt from it."""
    documents = read_table(spark, data_dir, "documents")
    made = documents.select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha256_hex(F.col("output")).alias("output_sha256"),
                       sha256_hex(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with their number, and the text decoded from them."""
    made = read_table(spark, data_dir, "documents").select("doc_id", piece_round_trip(F.col("text")).alias("made"))
    return made.select("doc_id", (F.length("made.ids") / 4).cast("long").alias("n_tokens"), F.sha2("made.ids", 256).alias("ids_sha256"),
                       _sha256(F.col("made.text")).alias("decoded_sha256"))
