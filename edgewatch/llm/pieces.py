"""Encodes texts to SentencePiece ids, and back, through a table of last tokens.

Byte-pair merging gives every prefix of a string one encoding, so one token that comes last. An automaton
finds all tokens that end at a place. The last token of the prefix is the one that may follow the last
token of what stands before it: merging the two tokens' characters must give these two again. The table
needs one pass over the string however long it is, and the ids are read from it backwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from math import inf
from operator import add
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How the library writes a blank.
_BLANK = "▁"
#: Blanks and what follows up to the next ones.
_RUN = re.compile(f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+")
#: Runs whose ids a worker remembers before it starts afresh, and the longest it does so for.
REMEMBERED, _LONGEST = 400_000, 64


class PieceEncoder(dict):
    """Encodes like a SentencePiece model of the byte-pair kind that has all bytes and no pieces of a user's
    own; maps runs of characters to their ids (little-endian unsigned 32-bit)."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=model)
        p = self.processor
        self.ids = {p.id_to_piece(i): i for i in range(p.get_piece_size())
                    if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.packed = {p.id_to_piece(i): pack("<I", i) for i in range(p.get_piece_size())}
        # Texts can be parted before blanks unless a token reaches from a word over the blank after it.
        self.apart = not any(pair[1] == _BLANK != pair[0] for pair in self.pairs)
        self.begin, self.end = pack("<I", p.bos_id()), pack("<I", p.eos_id())
        self.may_follow = lru_cache(1 << 17)(self._may_follow)

    def encode(self, text: str) -> bytes:
        """The ids of a text with those of its begin and end."""
        if len(self) > REMEMBERED:
            self.clear()
        shown = self.processor.normalize(text)
        runs = _RUN.findall(shown) if self.apart else [shown] * bool(shown)
        return b"".join((self.begin, *map(self.__getitem__, runs), self.end))

    def __missing__(self, run: str) -> bytes:
        # No token holds the two characters around a seam, so nothing merges over it.
        if not self.pairs.issuperset(map(add, run, run[1:])):
            seams = [i for i, pair in enumerate(map(add, run, run[1:]), 1) if pair not in self.pairs]
            raw = b"".join([self[run[i:j]] for i, j in zip([0, *seams], [*seams, len(run)])])
        elif run in self.ids or len(run) > 1:
            raw = b"".join([self.packed[t] for t in self.tokens(run)])
        else:
            raw = b"".join([self.packed[f"<0x{b:02X}>"] for b in run.encode()])
        if len(run) <= _LONGEST:
            self[run] = raw
        return raw

    def tokens(self, text: str) -> list[str]:
        """The tokens of characters that are all in the vocabulary."""
        last, may_follow = [""] * (len(text) + 1), self.may_follow
        for at, (token, size) in self.automaton.iter(text):
            end = at + 1
            if not last[end] and (size == end or may_follow(last[end - size], token)):
                last[end] = token
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _may_follow(self, one: str, other: str) -> bool:
        """Whether merging the characters of two tokens, best score first and then leftmost, keeps them apart."""
        if one + other in self.scores:
            return False
        parts = [*one, *other]
        scores = [self.scores.get(pair, -inf) for pair in map(add, parts, parts[1:])]
        while len(parts) > 2:
            at = scores.index(max(scores))
            parts[at : at + 2] = [merged := parts[at] + parts[at + 1]]
            if merged not in self.scores:
                return False
            del scores[at]
            for i in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[i] = self.scores.get(parts[i] + parts[i + 1], -inf)
        return parts == [one, other]


@lru_cache(1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model; later tasks of a worker find its runs again."""
    return PieceEncoder(model)


@lru_cache(1)
def piece_decoder(model: bytes) -> SentencePieceProcessor:
    """This process's decoder for a model. It needs none of an encoder's tables."""
    return SentencePieceProcessor(model_proto=model)


def _shared(model: str | None):
    """The model file at ``model``, piece_bpe_32k.model in TOKENIZER_DIR by default, for all executors."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return SparkContext.getOrCreate().broadcast(file.read())


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Each text's ids as little-endian unsigned 32-bit integers, with those of its begin and end. Null counts
    as empty: begin and end alone. Spark takes the column for non-deterministic, so that it encodes a text once
    however many other columns use the ids."""
    shared = _shared(model)

    def run(texts: pa.Array) -> pa.Array:
        encode = piece_encoder(shared.value).encode
        return pa.array((encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def piece_round_trip(text: Column, model: str | None = None) -> Column:
    """Struct of each text's ``ids``, as ``piece_ids`` gives them, and the ``text`` that they decode to. One Python
    worker a task does both, which takes less memory than two columns in a row."""
    shared = _shared(model)

    def run(texts: pa.Array) -> pa.Array:
        encode, decode = piece_encoder(shared.value).encode, piece_encoder(shared.value).processor.decode
        ids = pa.array((encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))
        again = pa.array((decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) for i in ids), pa.string(), size=len(texts))
        return pa.StructArray.from_arrays([ids, again], ["ids", "text"])

    return F.arrow_udf(run, "struct<ids: binary, text: string>").asNondeterministic()(text)


def piece_text(ids: Column, model: str | None = None) -> Column:
    """The text that ids stand for; null stays null. Begin and end marks give nothing. It differs from the text
    that was encoded only where the model's own clean-up changes texts."""
    shared = _shared(model)

    def run(rows: pa.Array) -> pa.Array:
        decode = piece_decoder(shared.value).decode
        return pa.array((decode(np.frombuffer(r.as_buffer(), "<u4").tolist()) if r.is_valid else None for r in rows), pa.string(), size=len(rows))

    return F.arrow_udf(run, "string")(ids)
