"""Finds passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

A pattern is a window of consecutive item words. The search looks at the last two words of the place
where a window could end. A shift table says how far the next possible end is when they stand in no
window or only further ahead, so most words are never looked at. Where they end a window, the windows
with that ending are compared with the text.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import per_text, plain_words

#: Characters of benchmark text that are searched for at once; more items take more passes.
BLOCK_CHARS = 2_000_000
RESULT = "struct<n_words: bigint, hits: array<int>, items: array<bigint>>"
_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.int64()))])


class WuManber:
    """Windows of one length, each with the items it comes from."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], tuple[int | None, ...]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], tuple[int | None, ...]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.furthest), length - end)
            self.endings[window[-self.block :]][window] = items

    def search(self, words: list[bytes], hits: set[int], items: set[int | None]) -> None:
        """Adds the positions of all words inside occurrences, and the items that occur."""
        length, block, shifts, furthest = self.length, self.block, self.shifts, self.furthest
        end = length
        while end <= len(words):
            ending = tuple(words[end - block : end])
            if shift := shifts.get(ending, furthest):
                end += shift
                continue
            if found := self.endings[ending].get(tuple(words[end - length : end])):
                hits.update(range(end - length, end))
                items.update(found)
            end += 1


def matchers(items: Iterable[tuple[int | None, str | None]], length: int, least: int = 1) -> list[WuManber]:
    """A matcher for windows of ``length`` words, and one for each length of shorter items of ``least`` words or more."""
    by_length: dict[int, dict[tuple[bytes, ...], tuple[int | None, ...]]] = defaultdict(dict)
    for item_id, text in items:
        words = plain_words(text)
        size = min(length, len(words))
        for at in range(len(words) - size + 1 if size >= max(least, 1) else 0):
            window, windows = tuple(words[at : at + size]), by_length[size]
            if item_id not in (known := windows.get(window, ())):
                windows[window] = (*known, item_id)
    return [WuManber(size, windows) for size, windows in by_length.items()]


_built: dict[str, list[WuManber]] = {}


def _matchers(shared: Broadcast, length: int, least: int) -> list[WuManber]:
    """Built once by each Python worker, which keeps those of one block at a time."""
    key, items = shared.value
    if key not in _built:
        _built.clear()
        _built[key] = matchers(items, length, least)
    return _built[key]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, length: int = 10, name: str = "contamination",
                   block_chars: int = BLOCK_CHARS, least: int = 1) -> DataFrame:
    """The documents with a column ``name``: ``n_words``, ``hits`` (positions of the words inside any
    occurrence of a window, ascending) and ``items`` (ids of the items with occurring windows, ascending).

    An item with fewer words than ``length`` is one window; one with fewer than ``least`` never occurs. A document
    without words has no hits. Items without an id count as hits but are not listed. A benchmark of over
    ``block_chars`` characters is searched for in blocks, each in a pass of its own over the documents, so what a
    task holds doesn't grow with it; only the texts with hits are then joined back.
    """
    spark = documents.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    shared = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        shared.append(spark.sparkContext.broadcast((uuid.uuid4().hex, [tuple(r) for r in rows.collect()])))
    if blocks == 1:
        return documents.withColumn(name, _searched(shared[0], length, least))
    # A text's hits depend on nothing else, so the blocks' results meet by text.
    text = F.struct(F.xxhash64("text"), F.hash("text"), F.length("text"))
    found = reduce(DataFrame.unionByName, (
        documents.select(text.alias("of"), _searched(block, length, least).alias("found")).where(F.size("found.hits") > 0) for block in shared))
    merged = found.distinct().groupBy("of").agg(F.collect_list("found").alias("all")).select("of", *(
        F.array_sort(F.array_distinct(F.flatten(f"all.{part}"))).alias(part) for part in ("hits", "items")))
    merged = merged.select("of", F.struct("hits", "items").alias("more"))
    count = per_text(lambda t: len(plain_words(t)), T.LongType())(F.col("text"))
    none = F.array()
    joined = documents.select(F.struct(*documents.columns).alias("document"), text.alias("of")).join(merged, "of", "left").select("document.*", "more")
    return joined.select(*documents.columns, F.struct(
        count.alias("n_words"), F.coalesce("more.hits", none.cast("array<int>")).alias("hits"), F.coalesce("more.items", none.cast("array<bigint>")).alias("items")).alias(name))


def _searched(shared: Broadcast, length: int, least: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        tables = _matchers(shared, length, least)
        return pa.array((_search(tables, t) for t in texts.to_pylist()), _TYPE, size=len(texts))

    return F.arrow_udf(run, RESULT)(F.col("text"))


def _search(tables: list[WuManber], text: str | None) -> dict:
    words, hits, items = plain_words(text), set(), set()
    for table in tables:
        table.search(words, hits, items)
    return {"n_words": len(words), "hits": sorted(hits), "items": sorted(items - {None})}

