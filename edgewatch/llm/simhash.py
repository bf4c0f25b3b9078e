"""Groups near-identical documents by SimHash fingerprints that differ in at most two bits.

Fingerprints are looked up by Golay codes instead of pair by pair. A fingerprint has three segments, and
two differing bits leave one segment untouched and another with one error at most. Such a pair of
segments makes a key: the first as it is, the second as the index of a nearby codeword of the binary
Golay code (23, 12). Every 23-bit word has exactly one codeword within three errors, its home. A word
one error away has the same home, or its home is among the word's codewords at four errors. So each
fingerprint stands under its home keys and visits those of the others. Pairs that meet are verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from ..session import new_run_dir
from .text import per_text, spaced_words

#: Widths of a fingerprint's segments, lowest bits first, and which is taken exactly with which decoded.
_WIDTHS = (22, 21, 21)
_KEY_SEGMENTS = ((0, 1), (1, 2), (2, 0))
#: Generator polynomial of the Golay code.
_GENERATOR = 0b110001110101
#: Keys with more fingerprints at home are linked by their neighbourhoods.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), "u1").reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; 0 for codewords."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - 11)), words)
    return words


def _nearby_errors() -> np.ndarray:
    """For each syndrome, the errors that lead to a codeword: at most three bits first, then, for words
    that are three bits from home, the five of four bits. Missing ones are -1."""
    table = np.full((1 << 11, 6), -1)
    for size in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)])
        for syndrome, error in zip(_syndromes(errors).tolist(), errors.tolist(), strict=True):
            if size < 4:
                table[syndrome, 0] = error
            elif table[syndrome, 0].item().bit_count() == 3:
                table[syndrome, np.argmax(table[syndrome] < 0)] = error
    return table


_ERRORS = _nearby_errors()


def codeword_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, by pair of segments: the home key first, -1 where there is no further."""
    values, at, segments = fingerprints.astype("i8").view("u8"), 0, []
    for width in _WIDTHS:
        segments.append((values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype("i8"))
        at += width
    keys = []
    for number, (exact, decoded) in enumerate(_KEY_SEGMENTS):
        errors = _ERRORS[_syndromes(segments[decoded])]
        found = (segments[decoded][:, None] ^ errors) >> 11 | segments[exact][:, None] << 12 | number << 34
        keys.append(np.where(errors < 0, -1, found))
    return np.stack(keys, 1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        keys = codeword_keys(values)
        row, _, rank = np.nonzero(keys >= 0)
        yield pa.record_batch([pa.array(keys[keys >= 0]), pa.array(values[row]), pa.array(rank == 0)], ["key", "fp", "home"])


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint with itself and all that differ in one bit."""
    flips = np.concatenate([[0], np.left_shift(np.uint64(1), np.arange(64, dtype="u8"))]).astype("u8")
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            values = batch.column(0).slice(at, 10_000).to_numpy(zero_copy_only=False).astype("i8")
            near = (values.view("u8")[:, None] ^ flips).view("i8").ravel()
            yield pa.record_batch([pa.array(near), pa.array(np.repeat(values, 65))], ["near", "fp"])


def links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct ``fp`` differing in ``distance`` bits or fewer.

    Under a key where many are at home, pairs would grow with the square of their number. Those
    fingerprints are linked through their neighbourhoods instead: two that differ in at most two bits
    share one that differs from each in at most one, and no more than 65 can share it.
    """
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints can be linked at 0 to 2 differing bits")
    keys = fingerprints.select("fp").mapInArrow(_keys, "key long, fp long, home boolean")
    crowded = keys.where("home").groupBy("key").count().where(F.col("count") > CROWDED).select("key")
    quiet = keys.join(crowded, "key", "left_anti")
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    met = (quiet.withColumnRenamed("fp", "a").join(quiet.where("home").select("key", F.col("fp").alias("b")), "key")
           .where(F.when(F.col("home"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b")) & close("a", "b")).select("a", "b"))
    packed = keys.join(crowded, "key", "left_semi").select("fp").distinct().mapInArrow(_neighbourhood, "near long, fp long")
    shared = packed.groupBy("near").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    if distance == 2:
        through = shared.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    else:  # only those that are near enough themselves
        through = shared.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b"))
    return met.union(through.where((F.col("a") != F.col("b")) & close("a", "b"))).distinct()


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Cuts lineage through a Parquet table in the shared folder."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes of ``a``-``b`` edges.

    Each round links all larger neighbours of a node to its smallest one, then all smaller ones, until
    nothing changes. Paths shorten quickly, and no node's neighbours are gathered in one place.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before, turn = _stored(edges.select(*larger), folder, "links-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(near.union(lowest).distinct(), folder, f"links-{turn}")


def near_groups(documents: DataFrame, shingle: int = 3, distance: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep``, ``fp``, ``root`` and ``component_id``, the smallest ``doc_id`` that
    can be reached over links. ``root``, the smallest fingerprint of a group, also tells apart groups that
    share a ``doc_id`` or have none.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows without a
    ``doc_id`` belong to groups but never name them. Other columns are ignored.
    """
    folder = new_run_dir(documents.sparkSession, "near-groups")
    prints = per_text(lambda text: fingerprint(text, shingle), T.LongType())
    marked = _stored(documents.select("doc_id", *keep, prints(F.col("text")).alias("fp")), folder, "fingerprints")
    firsts = _stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), folder, "distinct")
    roots = connected(links(firsts, distance), folder)
    rooted = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = _stored(rooted.join(lowest, "root").select("fp", "root", "component_id"), folder, "members")
    return marked.join(members, "fp").select("doc_id", *keep, "fp", "root", "component_id")
