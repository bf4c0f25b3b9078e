"""Removes every passage of 100 or more bytes that also begins earlier in the corpus.

Documents count as UTF-8 bytes in order of ``doc_id``. A window is a string of ``length`` bytes. To bring
equal windows together without moving them all, each is filed under its anchor: the string of 24 bytes
in it with the lowest hash, which equal windows share. Windows whose anchor occurs nowhere else can't
repeat and are left out. The others are compared in two steps, first within a batch of documents, then
what was first in its batch among all batches. Both sort the suffixes and find, for each window, the
longest factor that begins earlier: among suffixes in order, with equal ones by position, it is shared
with the nearest smaller position before or after. Where it covers the window, the window is a later copy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Bytes in an anchor.
_ANCHOR = 24
#: Bytes of text that are sorted at once.
_BLOCK = 1 << 20
#: Bytes of text that are hashed at once; their hashes stay in a core's cache.
_HASHED = 1 << 15
#: Anchors that occur more often have their windows filed one by one, each under its own hash and with
#: another instead of its text, so that no task gets all documents that share a passage.
CROWDED = 2_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], "u8")


class Stretch(NamedTuple):
    """Consecutive windows of a document: their anchor and text, and the first one's place."""

    key: int
    doc_id: int
    start: int
    text: bytes
    crowded: bool = False


def _hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, put together from halves."""
    hashed, width = (raw.astype("u8") + np.uint64(1)) * _FACTORS[0], 1
    while width < size:
        step = min(width, size - width)
        left = hashed[:-step] * _FACTORS[1]
        left ^= left >> np.uint64(32)
        left *= _FACTORS[0]
        hashed, width = left + (hashed[step:] ^ hashed[step:] >> np.uint64(29)), width + step
    return hashed


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the anchor hash of each run of windows that share an anchor, and where the runs
    begin, with the number of windows at the end.

    The texts are hashed as one string, because most are short. Windows across their borders are left out.
    """
    raw = np.frombuffer(b"".join(texts), "u1")
    runs, begins, last = [np.zeros(0, "i8")], [np.zeros(0, "i8")], -1
    for at in range(0, len(raw) - length + 1, _HASHED):  # positions fit into the low bits
        part = _hashes(raw[at : at + _HASHED + length - 1], _ANCHOR)
        least, width = part >> np.uint64(24) << np.uint64(24) | np.arange(len(part), dtype="u8"), 1
        while width < length - _ANCHOR + 1:
            step = min(width, length - _ANCHOR + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        chosen = (least & np.uint64((1 << 24) - 1)).astype("i8")
        changes = np.flatnonzero(np.diff(chosen, prepend=last - at))
        runs.append(part[chosen[changes]].view("i8"))
        begins.append(changes + at)
        last = at + int(chosen[-1])
    hashes, starts = np.concatenate(runs), np.concatenate(begins)
    sizes = np.array([len(t) for t in texts], "i8")
    offsets, counts = np.cumsum(sizes) - sizes, np.maximum(sizes - length + 1, 0)
    firsts = np.searchsorted(starts, offsets, "right") - 1
    ends = np.searchsorted(starts, offsets + counts)
    for offset, count, first, end in zip(offsets.tolist(), counts.tolist(), firsts.tolist(), ends.tolist()):
        if count:
            own = np.append(starts[first:end] - offset, count)
            own[0] = 0
            yield hashes[first:end], own
        else:
            yield hashes[:0], np.zeros(1, "i8")


def later_copies(stretches: list[Stretch], length: int) -> list[list[tuple[int, int]]]:
    """For each stretch, the runs of its windows that begin earlier too. Stretches stand in order of place."""
    sizes = np.array([len(s.text) for s in stretches])
    added, last = [], (None, 0)
    for s in stretches:  # the next windows of a document share most of their text with the last
        added.append(s.text[length - 1 :] if (s.doc_id, s.start) == last else s.text)
        last = s.doc_id, s.start + len(s.text) - length + 1
    ends = np.cumsum([len(t) for t in added])
    raw = np.frombuffer(b"".join(added) + bytes(length), "u1")
    ranks = raw.astype("u8")
    for width in (1, 2, 4):  # the first 8 bytes are a number
        ranks = ranks[:-width] << np.uint64(8 * width) | ranks[width:]
    width, bits = 8, int(len(raw)).bit_length()
    # Suffixes are then ranked by as many ranks of what follows as fit into a number.
    while width < length:
        ranks = np.unique(ranks, return_inverse=True)[1].astype("u8")
        wider = min(length, width * (64 // bits))
        steps = [min(at, wider - width) for at in range(0, wider, width)]
        count = len(ranks) - steps[-1]
        ranks = sum((ranks[at : at + count] << np.uint64(i * bits) for i, at in enumerate(reversed(steps))), np.zeros(count, "u8"))
        width = wider
    counts = sizes - length + 1
    firsts = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(firsts, counts)
    ranks = ranks[np.repeat(ends - sizes, counts) + within]
    order = np.argsort(ranks, kind="stable")
    places = np.repeat([s.start for s in stretches], counts) + within
    documents = np.repeat([s.doc_id for s in stretches], counts)
    # Of equal suffixes the one before is the nearest smaller position. The same place isn't earlier.
    before, after = order[:-1], order[1:]
    same = (ranks[before] == ranks[after]) & ((documents[before] != documents[after]) | (places[before] != places[after]))
    copy = np.zeros(len(ranks), bool)
    copy[after[same]] = True
    border = np.zeros(len(copy) + 1, bool)
    border[firsts] = border[-1] = True
    begins = np.flatnonzero(copy & (border[:-1] | ~np.append(False, copy[:-1])))
    stops = np.flatnonzero(copy & (border[1:] | ~np.append(copy[1:], False))) + 1
    owners = np.searchsorted(firsts, begins, "right") - 1
    runs: list[list[tuple[int, int]]] = [[] for _ in stretches]
    for owner, begin, stop in zip(owners.tolist(), (begins - firsts[owners]).tolist(), (stops - firsts[owners]).tolist()):
        runs[owner].append((begin, stop))
    return runs


def _compared(stretches: list[Stretch], length: int) -> Iterator[tuple[Stretch, list[tuple[int, int]]]]:
    """Each stretch with the runs of its windows that begin earlier too. Stretches stand in order of place.

    The same text under the same anchor is a later copy as a whole. Suffixes are only sorted where an
    anchor has several texts, at the edges of what was copied.
    """
    firsts: dict[tuple[int, bytes], Stretch] = {}
    for s in stretches:
        first = firsts.setdefault((s.key, s.text), s)
        if first is not s:
            yield s, [(0, len(s.text) - length + 1)] if first[1:3] != s[1:3] else []
    texts = Counter(key for key, _ in firsts)
    yield from ((s, []) for s in firsts.values() if texts[s.key] == 1)
    if edges := [s for s in firsts.values() if texts[s.key] > 1]:
        yield from zip(edges, later_copies(edges, length))


_FILED = "key long, doc_id long, start long, windows int, text binary, other long"
_CUTS = "doc_id long, start long, end long"


def _table(rows: list[tuple], names: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in names.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _blocks(stretches: Iterable[Stretch], size: int, whole_keys: bool = False) -> Iterator[list[Stretch]]:
    """Lists of stretches with about ``size`` bytes of text."""
    block, held = [], 0
    for s in stretches:
        if held > size and not (whole_keys and s.key == block[-1].key):
            yield block
            block, held = [], 0
        block.append(s)
        held += len(s.text)
    if block:
        yield block


def repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``text`` (UTF-8, null as empty), ``cuts`` (runs of bytes that a later copy covers, from
    start to end) and ``kept`` (the other bytes) of every document.

    A window is later if an equal one has a smaller ``doc_id``, or begins earlier in the same document.
    What is judged is the corpus as it stands. Rows that share a ``doc_id`` share their places, so none of
    them is earlier; rows without one are kept whole. Texts under ``length`` bytes never lose anything.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"passages must have {2 * _ANCHOR} bytes at least")
    folder = new_run_dir(documents.sparkSession, "repeats")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, times = [], [], []
            doc_ids, documents = (c.to_pylist() for c in batch.columns)
            for doc_id, (runs, _) in zip(doc_ids, anchors(documents, length)):
                hashes, counts = np.unique(runs, return_counts=True)
                found.append(hashes)
                times.append(counts)
                ids.append(np.full(len(hashes), doc_id, "i8"))
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in (found, ids, times)], ["anchor", "doc_id", "times"])

    held = texts.where("doc_id IS NOT NULL").mapInArrow(anchored, "anchor long, doc_id long, times long")
    held.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").write.parquet(f"{folder}/anchors")
    repeated = documents.sparkSession.read.schema("anchor long, times long").parquet(f"{folder}/anchors")
    shared = held.select("anchor", "doc_id").join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", (F.col("times") > CROWDED).alias("crowded"))).alias("anchors"))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches whose anchors repeat, without the windows that are later copies in this batch."""
        for batch in batches:
            rows = [r for r in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "anchors"))) if r[2]]
            for block in _blocks(_stretches(sorted(rows, key=itemgetter(0)), length), 8 * _BLOCK):
                times = Counter(s.key for s in block)
                still_open = [s for s in block if times[s.key] == 1]
                cuts: list[tuple[int, int, int]] = []
                for s, copies in _compared([s for s in block if times[s.key] > 1], length):
                    _cut(cuts, s, copies, length)
                    edges = [0, *(e for run in copies for e in run), len(s.text) - length + 1]
                    for a, b in zip(edges[::2], edges[1::2]):
                        if a < b:
                            still_open.append(s._replace(start=s.start + a, text=s.text[a : b + length - 1]))
                out = [(s.key, s.doc_id, s.start, len(s.text) - length + 1, s.text, None) for s in still_open if not s.crowded]
                out += [(doc_id, doc_id, start, end - start, None, None) for doc_id, start, end in cuts]
                yield _table(out, _FILED)
                for crowded in _blocks((s for s in still_open if s.crowded), _BLOCK):
                    yield _single_windows(crowded, length)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts: list[tuple[int, int, int]] = []

        def open_cases() -> Iterator[Stretch]:
            met, at = {}, None
            for batch in batches:
                for key, doc_id, start, size, text, other in zip(*(c.to_pylist() for c in batch.columns)):
                    if text is not None:
                        yield Stretch(key, doc_id, start, text)
                    elif other is None:  # settled before
                        cuts.append((doc_id, start, start + size))
                    else:  # single windows by two hashes; the earliest so far stays
                        if key != at:
                            met, at = {}, key
                        first = met.setdefault(other, (doc_id, start))
                        met[other] = min(first, (doc_id, start))
                        if first != (doc_id, start):
                            later = max(first, (doc_id, start))
                            cuts.append((*later, later[1] + length))

        for block in _blocks(open_cases(), _BLOCK, whole_keys=True):
            block.sort(key=lambda s: (s.doc_id, s.start))
            for s, copies in _compared(block, length):
                _cut(cuts, s, copies, length)
            yield _table(cuts, _CUTS)
            cuts.clear()
        yield _table(cuts, _CUTS)

    cuts = (texts.join(shared, "doc_id", "left").mapInArrow(filed, _FILED).repartition("key").sortWithinPartitions("key")
            .mapInArrow(settled, _CUTS).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))
    return texts.join(cuts, "doc_id", "left").mapInArrow(_without_cuts, "doc_id long, text binary, cuts array<struct<start: bigint, end: bigint>>, kept binary")


def _stretches(rows: list[tuple], length: int) -> Iterator[Stretch]:
    """Runs of windows whose anchor repeats; without a key where it is crowded."""
    for (doc_id, text, listed), (hashes, begins) in zip(rows, anchors([r[1] for r in rows], length)):
        crowded = {a["anchor"]: a["crowded"] for a in listed}
        for i, anchor in enumerate(hashes.tolist()):
            if (many := crowded.get(anchor)) is not None:
                yield Stretch(anchor, doc_id, int(begins[i]), text[begins[i] : begins[i + 1] + length - 1], many)


def _single_windows(stretches: list[Stretch], length: int) -> pa.RecordBatch:
    """Rows that file every window under its own hash, with another instead of its text."""
    raw = np.frombuffer(b"".join(s.text for s in stretches), "u1")
    sizes = np.array([len(s.text) for s in stretches])
    counts = sizes - length + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    keys, others = (_hashes(r, length)[windows].view("i8") for r in (raw, raw ^ np.uint8(0x5A)))
    doc_ids, starts = (np.repeat([getattr(s, name) for s in stretches], counts) for name in ("doc_id", "start"))
    columns = [pa.array(keys), pa.array(doc_ids), pa.array(starts + within), pa.array(np.ones(len(keys), "i4")),
               pa.nulls(len(keys), pa.binary()), pa.array(others)]
    return pa.record_batch(columns, ["key", "doc_id", "start", "windows", "text", "other"])


def _cut(cuts: list[tuple[int, int, int]], s: Stretch, copies: list[tuple[int, int]], length: int) -> None:
    """Adds the bytes that later copies cover, joined with the last ones where they meet. Copies come in any
    order, so the last ones may reach further."""
    for a, b in copies:
        start, end = s.start + a, s.start + b + length - 1
        if cuts and cuts[-1][0] == s.doc_id and cuts[-1][1] <= start <= cuts[-1][2]:
            _, start, reached = cuts.pop()
            end = max(end, reached)
        cuts.append((s.doc_id, start, end))


def _without_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, merged, kept = batch.column("text").to_pylist(), [], []
        for text, cuts in zip(texts, batch.column("cuts").to_pylist()):
            runs: list[dict] = []
            for cut in cuts or ():
                if runs and cut["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], cut["end"])
                else:
                    runs.append(cut)
            edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(text)]
            merged.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(merged, spans), pa.array(kept, pa.binary())],
                              ["doc_id", "text", "cuts", "kept"])
