"""Packs tokenized documents into training sequences of one length, with hardly any padding.

Each Spark partition packs its own documents, so nothing is shuffled and no task holds more than one
group of windows. Full sequences are cut from long documents first. The rests are spread over the
windows of a group by Karmarkar-Karp multiway differencing, which merges partial partitions with
opposing imbalances into windows of nearly equal size. There are as many windows as the group's ids
fill; what one holds beyond its capacity is cut off and fills those that fell short.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import encoder, vocabulary_text

PIECE_COLUMNS = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: Bytes of an id.
_WIDE = 4


class Piece(NamedTuple):
    """A run of a document's ids, as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // _WIDE

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: at * _WIDE], self.ids[at * _WIDE :]
        return self._replace(ids=head), self._replace(start=self.start + at, ids=tail)


def balanced_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Indices of ``sizes`` dealt to ``count`` windows of nearly equal sums (Karmarkar-Karp)."""
    # A partial partition lists its filled windows, smallest first; the others are empty.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        meet = max(0, len(one) + len(other) - count)
        windows = one[meet:] + other[meet:]
        windows += [(a + b, x + y) for (a, x), (b, y) in zip(one[:meet], reversed(other[:meet]), strict=True)]
        windows.sort(key=itemgetter(0))
        least = windows[0][0] if len(windows) == count else 0
        heapq.heappush(heap, (least - windows[-1][0], made, windows))
        made += 1
    filled = [members for _, members in heap[0][2]] if heap else []
    return filled + [[] for _ in range(count - len(filled))]


def level_windows(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Windows of exactly ``length`` ids from pieces whose ids add up to a multiple of it."""
    count = sum(p.size for p in pieces) // length
    short, spare = [], []
    for members in balanced_windows([p.size for p in pieces], count):
        window, room = [], length
        for piece in (pieces[i] for i in members):
            if piece.size > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            if piece.size:
                window.append(piece)
                room -= piece.size
        if room:
            short.append((window, room))
        else:
            yield window
    for window, room in short:
        while room:
            piece = spare.pop()
            if piece.size > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            window.append(piece)
            room -= piece.size
        yield window


def take(pieces: list[Piece], count: int) -> list[Piece]:
    """Removes the last ``count`` ids from ``pieces`` and returns them."""
    taken = []
    while count:
        piece = pieces.pop()
        if piece.size > count:
            rest, piece = piece.cut(piece.size - count)
            pieces.append(rest)
        taken.append(piece)
        count -= piece.size
    return taken


def sequences(documents: Iterable[Piece], length: int, windows: int) -> Iterator[list[Piece]]:
    """Packs whole documents, ``windows`` sequences at a time. What is left in the end and doesn't fill
    a sequence becomes sequences whose lengths are powers of two, which need no padding."""
    rests: list[Piece] = []
    held = 0
    for document in documents:
        whole = document.size - document.size % length
        for at in range(0, whole, length):
            yield [document._replace(start=document.start + at, ids=document.ids[at * _WIDE : (at + length) * _WIDE])]
        document = document.cut(whole)[1]
        if document.size:
            rests.append(document)
            held += document.size
        if held >= windows * length:
            later = take(rests, held - windows * length)
            yield from level_windows(rests, length)
            rests, held = later, sum(p.size for p in later)
    last = take(rests, held % length)
    if rests:
        yield from level_windows(rests, length)
    left = held % length
    while left:
        size = 1 << (left.bit_length() - 1)
        yield take(last, size)
        left -= size


def pack(documents: DataFrame, vocabulary: str | None = None, end_id: int = 1, length: int = 2048,
         windows: int = 64) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before the piece), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every document is its text's ids and ``end_id``; null or empty text gives ``end_id`` alone, and
    repeated rows are packed as often as they occur. Sequences hold ``length`` ids, apart from the last
    of a partition, whose lengths are powers of two. Columns beside ``doc_id`` and ``text`` are ignored.
    ``vocabulary``: path of a ``tokenizers`` file, word_bpe_49k.json in TOKENIZER_DIR by default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary, "word_bpe_49k.json"))
    end = end_id.to_bytes(_WIDE, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode

        def tokenized() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    ids = encode(text or "") + end
                    yield Piece(doc_id, 0, ids, len(ids) // _WIDE)

        number = TaskContext.get().partitionId() << 33
        rows, held = [], 0
        for sequence in sequences(tokenized(), length, windows):
            offset = 0
            for piece in sequence:
                rows.append((*piece, number, offset))
                offset += piece.size
            number += 1
            held += offset
            if held > 1 << 20:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
                rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    return documents.select("doc_id", "text").mapInArrow(run, PIECE_COLUMNS)
