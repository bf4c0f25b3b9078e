"""Fingerprints texts by their spot signatures.

A spot is a common word such as "the" or "de" with the chain of content words that follows it. Spots
hang on the prose of a text, not on menus or layout. Where no common word has come for a while, as in
tables and other languages, every chain of content words is a spot. A fingerprint is the set of a text's spots. Two
fingerprints are as alike as their sets (Jaccard). Sets of very different sizes can't be alike, so
they are parted by size and most comparisons end early.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import plain_words

#: Common words of English, French, German and Spanish that start a spot.
ANCHORS = frozenset(w.encode() for w in (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux dans de des du en et est la le les pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "als con del el las los no para por se su y").split())
#: Content words in a spot.
CHAIN = 2
#: Words after a common word in which chains of their own are no spots.
_REACH = 4
#: Longer words that aren't ASCII are taken as writing without blanks, such as Chinese.
_LONGEST = 20
#: Hex digits of a spot in a fingerprint.
_DIGITS = 10


def _words(text: str | None) -> Iterator[bytes]:
    """The words of the text; writing without blanks as pairs of characters."""
    for word in plain_words(text):
        if len(word) > _LONGEST and not word.isascii() and len(letters := word.decode()) > _LONGEST:
            yield from (letters[i : i + 2].encode() for i in range(len(letters) - 1))
        else:
            yield word


def spots(text: str | None) -> str:
    """The fingerprint: the distinct spots of the text as hex digits, ascending. What makes a spot stands
    close to it, so an edit leaves the others. A text with too few words for any has one spot made of all
    its characters."""
    words = list(_words(text))
    content = [w for w in words if w not in ANCHORS]
    found, following, last = set(), 0, -_REACH - 1
    for at, word in enumerate(words):
        if following + CHAIN > len(content):
            break
        if word in ANCHORS:
            found.add(b" ".join([word, *content[following : following + CHAIN]]))
            last = at
        else:
            if at - last > _REACH:
                found.add(b" ".join(content[following : following + CHAIN]))
            following += 1
    found = found or {(text or "").encode()}
    return "".join(sorted({blake2b(s, digest_size=_DIGITS // 2).hexdigest() for s in found}))


def _set(fingerprint: str) -> set[str]:
    return {fingerprint[i : i + _DIGITS] for i in range(0, len(fingerprint), _DIGITS)}


def likeness(one: str, other: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 if it is under ``least``, which their sizes often show."""
    if one == other:
        return 1.0
    small, large = sorted((len(one), len(other)))
    if small < least * large:
        return 0.0
    a, b = _set(one), _set(other)
    shared = len(a & b)
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def edited(text: str, following: str) -> str:
    """The text with its last third (of code points, rounded down) replaced by the beginning of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints every document and its edited form, and compares it with both that form and the next
    document. Documents stand in descending order of ``doc_id``; after the last comes the first. The
    edited form has its last third replaced by the beginning of the next document.

    Null text counts as empty; a single document is its own next. Documents without a ``doc_id`` come last; those
    that share one stand in order of their texts.
    The texts are shuffled once, to ranges of ``doc_id``; the first document of each range goes to its
    neighbour as well.
    """
    place_of = F.coalesce("doc_id", F.lit(-(1 << 63)))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place_of.alias("at"))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(texts.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts)))
    place = F.lit(0)
    if cuts:
        bounds = F.array(*(F.lit(int(c)) for c in cuts))
        place = F.size(F.filter(bounds, lambda c: c <= F.col("at")))
    placed = texts.withColumn("part", place)
    # The highest doc_id of each range is what the lowest of the range above looks for next.
    tops = sorted((r["part"], r["top"]) for r in placed.groupBy("part").agg(F.max("at").alias("top")).collect())
    if not tops:
        return placed.mapInArrow(lambda batches: iter(()), _COLUMNS)
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    guests = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))
    both = placed.select("doc_id", "text", "at", F.explode(F.when(F.col("at").isin(*above), F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")), F.struct(guests[F.col("at")].alias("part"), F.lit(True).alias("guest")),
    )).otherwise(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))))).alias("to"))
    # In each range, descending; the guest, which follows the lowest document, comes last.
    in_order = both.select("doc_id", "text", "at", "to.*").repartition("part").sortWithinPartitions("part", "guest", F.desc("at"), "text")
    return in_order.mapInArrow(_compared, _COLUMNS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest")), strict=True):
            fingerprint = spots(text)
            if before:
                last_id, last_text, last_fingerprint = before
                other = edited(last_text, text)
                other_fingerprint = spots(other)
                rows.append((last_id, len(last_text), sha256(other.encode()).hexdigest(), last_fingerprint, other_fingerprint,
                             likeness(last_fingerprint, other_fingerprint), likeness(last_fingerprint, fingerprint)))
            before = None if guest else (doc_id, text, fingerprint)
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
